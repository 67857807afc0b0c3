"""Order-dependent computations that stay parallel under skew.

Several operators depend on arrival order: the previous reading of a sensor,
a running count, the greatest event time seen so far by the whole feed. A
window partitioned only by the key would put a hot key (one sensor may carry a
third of all rows) in a single task, and an unpartitioned window puts the whole
feed in one task. Both are avoided with a two-level scan:

1. Cut the arrival order into ranges of a fixed width of the order column. For a
   unique integer such as an arrival number, a range of width w has at most w rows.
2. Aggregate each (key, bucket) chunk, map-side combined, into a chunk table
   that is far smaller than the data.
3. Scan the chunk table per key in bucket order (a key has at most one chunk
   per bucket, so this window is bounded) to get each chunk's carry-in.
4. Scan each chunk in order with a window partitioned by (key, bucket), which
   is bounded by the bucket size, and combine it with the carry-in.

For a feed-wide scan the chunk table has one row per bucket. Where the order has wide gaps,
such as numbers made from the time, buckets of a fixed width would hold hardly a row each, so
the rows are counted first and the buckets made as wide as the gaps allow. Where some numbers
lie close and others far apart, many buckets may be left; they are themselves scanned in ranges.
The method is the same for every input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_arrival_bucket"

# Width of a bucket on integer order columns. A bucket is scanned by one task.
ROWS_PER_BUCKET = 1_000_000
ROWS_PER_BUCKET_CONF = "spark.eddyline.rowsPerBucket"
DAY_SECONDS = 86_400  # width for event times, which are not unique
UNSORTED_PARTS = 200  # Spark's default for spark.shuffle.sort.bypassMergeThreshold
RANGE_BITS = 20  # so many bits of a bucket's number tell it from the others of its range


def _rows_per_bucket(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(ROWS_PER_BUCKET)))


def with_buckets(df: DataFrame, order_col: str, width: int | None = None, rows: int = 0) -> DataFrame:
    """Add ``BUCKET``, which never decreases as the integral ``order_col`` increases.

    ``width`` defaults to the session setting ``spark.eddyline.rowsPerBucket``. A frame
    that already has buckets keeps them; they must be cut on the same column. ``rows``, if
    known, is the number of rows, which is noted with the buckets.
    """
    if BUCKET in df.columns:
        known = df.schema[BUCKET].metadata.get("order", order_col)
        if known != order_col:
            raise ValueError(f"the buckets are cut on {known}, not on {order_col}")
        return df
    if width is None:
        width = _rows_per_bucket(df)
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    return df.withColumn(BUCKET, F.coalesce(bucket, F.lit(-2 ** 62)).alias(BUCKET, metadata={"order": order_col, "rows": rows}))


def even_width(first: int | None, last: int | None, rows: int, per_bucket: int = 100_000, least: int = ROWS_PER_BUCKET) -> int:
    """Width of buckets that have about ``per_bucket`` of ``rows`` rows spread from ``first`` to ``last``, at least ``least``.

    For orders with gaps: wider buckets leave fewer chunks to join. ``first`` and ``last`` should leave out stray numbers.
    """
    return max(least, ((last or 0) - (first or 0)) * per_bucket // max(rows, 1))


def with_filled_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """``with_buckets`` as wide as the gaps of ``order_col`` allow, so that there are far fewer buckets than rows.

    Counts the rows first. As with the fixed width, which is the least, no bucket has more rows
    than the session setting if the order is unique: wide buckets are made narrower until the
    fullest one keeps to it, so neither strays nor crowded stretches matter.
    """
    if BUCKET in df.columns:
        return with_buckets(df, order_col)
    most = _rows_per_bucket(df)
    first, last, rows = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    width = min(even_width(first, last, rows, max(most // 10, 1), most), 2 ** 62)
    while width > most:
        counts = with_buckets(df.select(order_col), order_col, width).groupBy(BUCKET).agg(F.count(order_col).alias("_rows"))
        if counts.agg(F.max("_rows")).first()[0] <= most:
            break
        width = max(most, width // 16)
    return with_buckets(df, order_col, width, rows)


def spread_tasks(rows: int, most: int, least: int) -> int:
    """Number of tasks that sort about ``most`` of ``rows`` rows each, or fewer rows if that takes less than ``least`` tasks.

    Up to UNSORTED_PARTS parts, Spark writes shuffled rows as they come; for more, every task that
    reads the input first holds its rows in memory to sort them. So tasks sort up to five times
    ``most`` rows before there are more parts than that.
    """
    return max(min(max(rows // most, least), UNSORTED_PARTS), min(rows // (5 * most), 10_000))


def _spread(buckets: DataFrame) -> DataFrame:
    """The rows dealt out by bucket, to so many tasks that each sorts a bounded number of them.

    Left to itself, Spark joins shuffled parts by their compressed size, and millions of short rows make a small part.
    """
    most, rows = _rows_per_bucket(buckets), buckets.schema[BUCKET].metadata.get("rows", 0)
    if rows <= most:
        return buckets
    least = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return buckets.repartition(spread_tasks(rows, most, least), BUCKET)


def _max_of_earlier_buckets(buckets: DataFrame) -> DataFrame:
    """From (BUCKET, _max): BUCKET and ``_carry_max``, the greatest ``_max`` of all buckets before it.

    Each task scans one range of at most 2**RANGE_BITS buckets. Ranges of ranges follow, until
    the numbers that are left are few, whatever the order column holds.
    """
    def before(*within: str) -> Column:
        return F.max("_max").over(Window.partitionBy(*within).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))

    levels = [buckets]
    for _ in range(2):
        levels.append(levels[-1].groupBy(F.shiftright(BUCKET, RANGE_BITS).alias(BUCKET)).agg(F.max("_max").alias("_max")))
    carry = levels.pop().select(F.col(BUCKET).alias("_range"), before().alias("_carry_max"))
    for level in reversed(levels):
        ranged = level.withColumn("_range", F.shiftright(BUCKET, RANGE_BITS))
        inner = ranged.select(BUCKET, "_range", before("_range").alias("_inner"))
        carry = inner.join(carry, "_range").select(F.col(BUCKET).alias("_range"), F.greatest("_carry_max", "_inner").alias("_carry_max"))
    return carry.withColumnRenamed("_range", BUCKET)


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      width: int | None = None) -> DataFrame:
    """``out_col`` = greatest ``value_col`` over all rows with a smaller ``order_col``.

    Null for the first row. ``order_col`` must be integral; rows that tie on it
    do not see each other. This is the shared watermark of a feed whose
    watermark advances after every row. Buckets follow the gaps of the order
    unless ``width`` is given or ``df`` has some.
    """
    b = with_filled_buckets(df, order_col) if width is None else with_buckets(df, order_col, width)
    within = Window.partitionBy(BUCKET).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    carry = _max_of_earlier_buckets(b.groupBy(BUCKET).agg(F.max(value_col).alias("_max")))
    scanned = _spread(b).withColumn("_in_max", F.max(value_col).over(within))
    joined = scanned.join(carry, BUCKET, "left")
    return joined.withColumn(out_col, F.greatest("_carry_max", "_in_max")) \
        .drop("_carry_max", "_in_max", BUCKET)


_COMBINE = {
    "count": lambda carry, cur: F.coalesce(carry, F.lit(0)) + cur,
    "sum": lambda carry, cur: F.when(carry.isNull(), cur).when(cur.isNull(), carry).otherwise(carry + cur),
    "max": lambda carry, cur: F.greatest(carry, cur),
    "min": lambda carry, cur: F.least(carry, cur),
}


def _in_chunk(op: str, c: str) -> Column:
    if op == "count":
        return F.count(F.lit(1) if c == "*" else F.col(c))
    return {"sum": F.sum, "max": F.max, "min": F.min}[op](F.col(c))


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
               running: dict[str, tuple[str, str]] | None = None,
               previous: dict[str, str] | None = None,
               keep_bucket: bool = False,
               **bucket_kwargs) -> DataFrame:
    """Per-key running aggregates and previous-row values in arrival order.

    ``running`` maps an output column to ``(op, column)`` with op one of
    count, sum, max or min, inclusive of the current row (``("count", "*")``
    numbers the rows of a key 1, 2, 3...). ``previous`` maps an output column to
    the column whose value on the key's previous row it takes (null on the first
    row). ``order`` lists the order columns; the first one is bucketed, so rows
    that tie on it always share a bucket and the rest break the tie.
    ``keep_bucket`` keeps the bucket column so a following scan over the same
    order reuses it instead of computing new split points.
    """
    running = dict(running or {})
    previous = dict(previous or {})
    keys = list(keys)
    order = list(order)
    b = with_buckets(df, order[0], **bucket_kwargs)
    kb = [*keys, BUCKET]

    w_chunk = Window.partitionBy(*kb).orderBy(*order)
    w_chunk_run = w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = b
    for out, (op, c) in running.items():
        scanned = scanned.withColumn(f"_in_{out}", _in_chunk(op, c).over(w_chunk_run))
    if previous:
        scanned = scanned.withColumn("_in_rn", F.row_number().over(w_chunk))
        for out, c in previous.items():
            scanned = scanned.withColumn(f"_in_{out}", F.lag(c).over(w_chunk))

    chunk_aggs = [_in_chunk(op, c).alias(f"_ch_{out}") for out, (op, c) in running.items()]
    last_key = F.struct(*[F.col(o) for o in order]) if len(order) > 1 else F.col(order[0])
    chunk_aggs += [F.max_by(F.col(c), last_key).alias(f"_ch_{out}") for out, c in previous.items()]
    chunks = b.groupBy(*kb).agg(*chunk_aggs)

    w_keys = Window.partitionBy(*keys).orderBy(BUCKET)
    w_before = w_keys.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [
        {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[op](f"_ch_{out}").over(w_before)
        .alias(f"_cy_{out}") for out, (op, _) in running.items()
    ]
    carry_cols += [F.lag(f"_ch_{out}").over(w_keys).alias(f"_cy_{out}") for out in previous]
    carry = chunks.select(*kb, *carry_cols)

    joined = scanned.join(carry, kb, "left")
    for out, (op, _) in running.items():
        joined = joined.withColumn(out, _COMBINE[op](F.col(f"_cy_{out}"), F.col(f"_in_{out}")))
    for out in previous:
        joined = joined.withColumn(
            out, F.when(F.col("_in_rn") == 1, F.col(f"_cy_{out}")).otherwise(F.col(f"_in_{out}")))
    drop = [c for c in joined.columns if c.startswith(("_in_", "_cy_"))]
    if not keep_bucket:
        drop.append(BUCKET)
    return joined.drop(*drop)
