"""A Merkle manifest of a dataset: one digest for all rows, one for each group, and a proof for each row.

Rows of a group, in order, are the leaves of its tree. Of every ``arity`` neighbours the
first one, in slot zero, finds the others by an equijoin on their computed positions and
emits the parent, the digest of all of them; so it goes on, level by level, until one
node is left. The groups' roots are in turn the leaves of the tree above them. The way
back down carries to each leaf the digests beside its path: whoever holds a row and
these digests can recompute the root and so check the row alone.

Every join is on a position within a group, so a large group is spread over all tasks.
Levels shrink by ``arity``, and each is a checkpoint from which lost work restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.sources.tables import read_table

ARITY = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIDES = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column | str) -> Column:
    """Digest of a row: of each field its length in bytes, a colon and the value, or a dash where it is null."""
    def framed(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[framed(f) for f in fields])


def _positions(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place ``i`` in their group ``part``, and the group's size ``n``.

    Rows are sorted over all tasks; the count of each group in each task then tells where the task's rows begin.
    """
    rows = leaves.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_row", 33).alias("_task")
    counts = rows.groupBy("part", task).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("part")
    earlier = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "_task", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_n").over(group).alias("n"))
    placed = rows.withColumn("_task", task).join(counts, ["part", "_task"])
    return placed.withColumn("i", F.expr("_before + _row - _first")).drop("_task", "_row", "_first", "_before")


def _sibling(i: Column, slot: Column, arity: int) -> Column:
    """Position of the node in ``slot`` of the family that begins at ``i``."""
    return i.bitwiseXOR(slot) if arity == 2 else i + slot


def _families(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Level by level the families (part, i, n, children, hash), ``i`` and ``n`` being those of the parent; and each group's root."""
    nodes = nodes.select("part", "i", "n", "hash")
    levels, roots = [], [nodes.where("n = 1").select("part", "hash", F.lit(0).alias("height"))]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        last_slot = F.least(F.lit(arity - 1), F.col("n") - 1 - F.col("i")).cast("int")
        heads = nodes.where((F.col("n") > 1) & (F.col("i") % arity == 0)).select(
            "part", F.col("i").alias("head"), "n", F.explode(F.sequence(F.lit(0), last_slot)).alias("slot"))
        members = heads.withColumn("i", _sibling(F.col("head"), F.col("slot").cast("bigint"), arity))
        families = members.join(nodes.select("part", "i", "hash"), ["part", "i"]).groupBy("part", "head", "n").agg(
            F.array_sort(F.collect_list(F.struct("slot", "hash")))["hash"].alias("children"))
        families = families.select(
            "part", F.expr(f"head div {arity}").alias("i"), F.expr(f"(n + {arity - 1}) div {arity}").alias("n"),
            "children", digest(F.array_join("children", "")).alias("hash")).checkpoint()
        levels.append(families)
        nodes, most = families, -(-most // arity)
        roots.append(nodes.where("n = 1").select("part", "hash", F.lit(len(levels)).alias("height")))
    return levels, reduce(DataFrame.union, roots)


def _path(children: str, i: Column, arity: int) -> Column:
    """What stands beside node ``i`` among its family's ``children``, before the path of their parent."""
    slot = (i % arity).cast("int")
    before, after = F.slice(children, 1, slot), F.slice(children, slot + 2, arity)
    own = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
    return F.when(F.col(children).isNull(), F.col("above")).otherwise(F.concat(own, F.col("above")))


def _paths(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the ``path`` from each to the root of all, nearest first, and the other columns of ``tops``.

    ``tops`` holds of each group its ``height`` and the path ``above`` its root.
    """
    carried = [c for c in tops.columns if c not in ("part", "height", "above")]
    families = None
    for height in range(len(levels), -1, -1):
        ends = tops.where(F.col("height") == height).select(
            "part", F.lit(0).cast("bigint").alias("family"), F.lit(None).cast("array<string>").alias("children"), "above", *carried)
        families = ends if families is None else families.union(ends)
        below = levels[height - 1].withColumnRenamed("children", "_own") if height else nodes
        found = below.withColumn("family", F.expr(f"i div {arity}")).join(families, ["part", "family"])
        found = found.withColumn("path", _path("children", F.col("i"), arity)).drop("children", "above", "family")
        if not height:
            return found.drop("part", "i", "n")
        families = found.select("part", F.col("i").alias("family"), F.col("_own").alias("children"), F.col("path").alias("above"), *carried)


def manifest(rows: DataFrame, group: str, order: str, arity: int = ARITY) -> DataFrame:
    """Proofs for ``rows``, whose column ``hash`` holds the digest of each.

    Adds ``subroot``, the root of the row's ``group``; ``root``, that of all groups; and
    ``path``, the digests before and after each node on the way from the row to the root.
    A group's rows are ordered by ``order``, nulls first, and then by ``hash``, so repeated
    rows are leaves of their own. Groups are ordered by their names' bytes, null first. The
    last node of a level may have no siblings; it still gets a parent. A lone row is its
    group's root. No rows, no result.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _positions(rows.withColumn("part", part), [order, "hash"])
    levels, subroots = _families(leaves, arity)
    groups = _positions(subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "hash", "height"), ["name"])
    upper, roots = _families(groups, arity)
    top = roots.select("part", F.col("height"), F.array().cast(SIDES).alias("above"), F.col("hash").alias("root"))
    tops = _paths(groups.withColumnRenamed("height", "_height"), upper, top, arity).select(
        F.col("name").alias("part"), F.col("_height").alias("height"), F.col("path").alias("above"), F.col("hash").alias("subroot"), "root")
    return _paths(leaves, [level.drop("n", "hash") for level in levels], tops, arity)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def small_letters(text: str) -> Column:
    """``text`` with a-z for A-Z and every other character as it is."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)  # all ASCII: the faster function does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents by language, and which documents they catch after a third of the texts lost its capitals."""
    docs = read_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    tampered = row_digest(*[small_letters("text") if f == "text" else f for f in FIELDS])
    leaves = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("hash"), F.when(altered, tampered).alias("tampered"))
    proven = manifest(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("tampered", "hash"), F.col("path")))
    beside = F.transform("path", lambda level: F.concat(level["before"], level["after"]))
    return proven.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", digest(F.array_join(beside, "")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
