"""WARC archives of web pages, and a merged index of their captures.

Pages are written as WARC 1.1 records: a page whose payload another page repeats
later is a revisit record that refers to the response kept. The archives are read
back into index entries. Each archive file gives a run sorted by URL key and time;
the runs of each key range are merged by a loser tree, so that the ranges, taken
in turn, are one globally ordered capture history.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.session import checkpoint_root, ship_library

RECORDS_PER_FILE = 1_000
RANGE_CAPTURES = 50_000
END = "\r\n\r\n"  # after a header, and after a record

ENTRY = ("url_key string, captured string, page_id long, url string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, offset long")


def _base32(sha1_hex: Column) -> Column:
    """Base32 of a 160-bit hexadecimal number, five bits a letter."""
    bits = F.concat(*[F.lpad(F.conv(F.substring(sha1_hex, k, 10), 16, 2), 40, "0") for k in (1, 11, 21, 31)])
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: F.substring(
        letters, F.conv(F.substring(bits, i * 5 + 1, F.lit(5)), 2, 10).cast("int") + 1, F.lit(1))), "")


def write_archives(pages: DataFrame, root: str) -> None:
    """Write a record for every row of (page_id, url, html) below ``root``, as gzip-compressed WARC text.

    Of equal payloads, the one with the largest page_id is the response. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    # One row per repeated payload; the pages themselves are joined without their text being grouped.
    kept = pages.groupBy("sha1").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    typed = pages.join(kept, "sha1", "left").withColumn("revisit", F.coalesce(F.col("page_id") < F.col("kept"), F.lit(False)))
    digest = F.concat(F.lit("sha1:"), _base32(F.col("sha1")))
    block = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload"))
    # Pages carry no time of capture; their ids are in order of capture, one second apart.
    date = F.date_format(F.timestamp_seconds("page_id"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">")),
        "WARC-Date": date, "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", "%0A"), "WARC-Payload-Digest": digest,
        "WARC-Refers-To": F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), F.col("kept"), F.lit(">"))),
        "WARC-Payload-Length": F.octet_length("payload").cast("string"), "Content-Length": F.octet_length(block).cast("string")}
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    # The text writer puts the separator after each record, as the format wants it.
    typed.select(F.concat(header, F.lit(END), block).alias("value")).write.option("lineSep", END).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(root)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:  # not a URL; it sorts by its text
        return url
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        size = int(fields["Content-Length"])
        yield at, fields, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _entries(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each archive's captures as one sorted run; digests of payloads present are checked."""
    import hashlib
    import zlib

    def number(name: str | None) -> int | None:
        return int(name.removeprefix("<urn:page:").rstrip(">")) if name else None

    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            run = []
            for offset, f, block in parse_records(zlib.decompress(content, 31) if content else b""):
                digest = f["WARC-Payload-Digest"].removeprefix("sha1:")
                if f["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
                    raise ValueError(f"{path}: the payload at {offset} does not have its digest")
                url = f["WARC-Target-URI"]
                run.append((url_key(url), f["WARC-Date"], number(f["WARC-Record-ID"]), url, f["WARC-Type"],
                            int(f["WARC-Payload-Length"]), digest, number(f.get("WARC-Refers-To")), path, offset))
            frame = pd.DataFrame(sorted(run, key=lambda r: r[:3]), columns=[c.split()[0] for c in ENTRY.split(", ")])
            yield frame.astype({"refers_to": "Int64"})


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the loser of its match, so a step replays one path."""
    k = len(runs)
    heads = [iter(r) for r in runs]
    current = [next(h, None) for h in heads]

    def beats(a: int, b: int) -> bool:
        if current[a] is None or current[b] is None:
            return current[b] is None and (current[a] is not None or a < b)
        return (current[a], a) < (current[b], b)

    losers = [-1] * k

    def settle(node: int) -> int:
        if node >= k:
            return node - k
        a, b = settle(2 * node), settle(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = settle(1) if k > 1 else 0
    while k and current[winner] is not None:
        yield current[winner]
        current[winner] = next(heads[winner], None)
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _merged(captures: pd.DataFrame) -> pd.DataFrame:
    """One key range: its part of every archive's run, merged."""
    keys = captures[["url_key", "captured", "page_id"]]
    runs = [sorted(zip(*(keys.loc[rows, c] for c in keys), rows)) for rows in captures.groupby("archive").groups.values()]
    order = [entry[-1] for entry in merge_runs(runs)]
    merged = captures.loc[order].reset_index(drop=True)
    return merged.assign(position=merged.index)


def capture_index(spark: SparkSession, root: str) -> DataFrame:
    """The captures of all archives below ``root``: sorted by key_range and position, they are in order of URL key and time."""
    ship_library(spark)
    files = spark.read.format("binaryFile").load(root).select("path", "content")
    runs = files.mapInPandas(_entries, ENTRY).checkpoint()
    # Ranges over key and time together, so that one site or page with many captures is cut as well.
    ranges = max(1, runs.count() // RANGE_CAPTURES)
    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "page_id").withColumn("key_range", F.spark_partition_id())
    return dealt.groupBy("key_range").applyInPandas(_merged, f"{ENTRY}, key_range int, position long")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages below the shared checkpoint folder and return the captures that the archives hold."""
    root = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), root)
    return capture_index(spark, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "key_range", "position")
