"""Key-value hash sink: each sensor's latest temperature as text.

The batch is reduced to one value per field on the cluster, then each
partition writes its fields with one pipelined call through a client made by
a caller-supplied factory. Connection details stay with the caller; writing the
same batch twice gives the same hash.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.text import java_double_text
from eddyline.session import ship_library

HASH_NAME = "sensor_temp"


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...
    def close(self) -> None: ...


def latest_fields(readings: DataFrame, key: str = "sensor_id", order: str = "seq",
                  value: str = "temperature") -> DataFrame:
    """(field, value): the key and the text of its latest non-null value by arrival."""
    present = readings.where(F.col(value).isNotNull())
    return present.groupBy(F.col(key).alias("field")).agg(F.max_by(value, order).alias("_v")) \
        .select("field", java_double_text("_v").alias("value"))


def write_hash(fields: DataFrame, make_client: Callable[[], HashClient], name: str = HASH_NAME) -> None:
    """Write (field, value) rows into hash ``name``, one pipelined call per partition."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        try:
            written = 0
            for pdf in batches:
                if len(pdf):
                    client.hset_many(name, dict(zip(pdf["field"], pdf["value"])))
                    written += len(pdf)
            yield pd.DataFrame({"written": [written]})
        finally:
            client.close()

    ship_library(fields.sparkSession)
    fields.select("field", "value").mapInPandas(write, "written bigint").agg(F.sum("written")).collect()


class FileHashClient:
    """A hash client that keeps each writer's fields in a JSON file of a folder.

    It stands in for a networked store where none is reachable; ``read_hash``
    merges the files back into one mapping.
    """

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)
        self.data: dict[str, dict[str, str]] = {}

    def hset_many(self, name: str, mapping: dict[str, str]) -> None:
        self.data.setdefault(name, {}).update(mapping)

    def close(self) -> None:
        for name, mapping in self.data.items():
            for fld, val in mapping.items():
                safe = hashlib.sha256(fld.encode("utf-8")).hexdigest()
                path = os.path.join(self.folder, f"{name}.{safe}.json")
                with open(path, "w", encoding="utf-8") as fh:
                    json.dump({"field": fld, "value": val}, fh)


def read_hash(folder: str, name: str = HASH_NAME) -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(folder)):
        if f.startswith(name + ".") and f.endswith(".json"):
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                rec = json.load(fh)
            out[rec["field"]] = rec["value"]
    return out


def hash_stream_batch(make_client: Callable[[], HashClient], name: str = HASH_NAME,
                      key: str = "sensor_id", order: str = "seq", value: str = "temperature"):
    """A ``foreachBatch`` function writing each micro-batch's latest values into the hash.

    Batches are applied in order, so the last arrival wins across batches too;
    replaying a batch writes the same fields again.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_hash(latest_fields(batch, key, order, value), make_client, name)

    return apply
