"""Distributed positions and row expansion.

A window over a whole table, or over one label, runs in a single task.  These
helpers rank inside many small buckets instead: a bucket is a leading part of
the sort key, bucket sizes form a small table (bounded by the number of
buckets) whose running totals are broadcast back as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash-prefix buckets used for seeded orders: 16 bits of the md5 key.
HASH_BUCKET_HEX_DIGITS = 4
# Rows of one repeated group emitted by one task at a time.
EXPAND_CHUNK = 4096


def seeded_key(seed: int, *cols: Column | str) -> Column:
    """An md5 hex key that orders rows repeatably for a seed, whatever the partitioning."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def hash_bucket(key: Column) -> Column:
    return F.conv(F.substring(key, 1, HASH_BUCKET_HEX_DIGITS), 16, 10).cast("int")


def weighted_positions(
    df: DataFrame,
    group_cols: list[str],
    bucket: Column,
    order_cols: list[Column],
    weight_col: str,
) -> DataFrame:
    """Adds ``start`` (0-based position of the row's first copy) and ``group_rows``.

    Rows are ordered by ``bucket`` then ``order_cols`` within each group; a row
    with weight ``w`` takes positions ``start .. start + w - 1``.  ``bucket``
    must be monotone in that order.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy(*group_cols, "_bucket").agg(F.sum(weight_col).alias("_bucket_rows"))
    g = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = sizes.select(
        *group_cols,
        "_bucket",
        (F.sum("_bucket_rows").over(g) - F.col("_bucket_rows")).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(*group_cols)).alias("group_rows"),
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = b.withColumn("_running", F.sum(weight_col).over(within))
    joined = ranked.join(F.broadcast(offsets), on=[*group_cols, "_bucket"], how="inner")
    return joined.withColumn(
        "start", F.col("_offset") + F.col("_running") - F.col(weight_col)
    ).drop("_bucket", "_offset", "_running")


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """One output row per unit of ``count_col`` (the column itself is dropped).

    Small counts expand in place.  A large repeated group is first cut into
    chunks that are spread over the cluster, so no single task emits it whole.
    """
    c = F.col(count_col)
    small = df.where((c > 0) & (c <= EXPAND_CHUNK))
    large = df.where(c > EXPAND_CHUNK)
    out_small = small.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), c.cast("int")))).drop("_copy", count_col)
    chunks = large.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((c - 1) / EXPAND_CHUNK).cast("long")))
    ).withColumn(
        "_n", F.least(F.lit(EXPAND_CHUNK), c - F.col("_chunk") * EXPAND_CHUNK).cast("int")
    )
    # An explicit partition count: adaptive execution would otherwise merge the
    # few, tiny chunk rows back into one task before they are expanded.
    slots = df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(slots, F.xxhash64(*[F.col(x) for x in df.columns], F.col("_chunk")))
    out_large = spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n")))).drop(
        "_copy", "_chunk", "_n", count_col
    )
    return out_small.unionByName(out_large)


def global_row_numbers(df: DataFrame, order_cols: list[str], bucket: Column, name: str = "row_number") -> DataFrame:
    """1-based row numbers in the order of ``order_cols``; ``bucket`` must be monotone in it."""
    weighted = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = weighted_positions(weighted, [], bucket, [F.col(c) for c in order_cols], "_one")
    return ranked.withColumn(name, F.col("start") + 1).drop("start", "group_rows", "_one")


def with_quantile_bucket(
    df: DataFrame,
    value_col: str,
    out_col: str,
    buckets: int = 1024,
    relative_error: float = 1e-3,
    sketch: tuple[DataFrame, str] | None = None,
    splits: list[float] | None = None,
) -> DataFrame:
    """Adds a monotone bucket of a non-null numeric column from equal-count split points.

    The split points come from a distributed approximate quantile sketch of
    ``df`` (or of another frame and column given as ``sketch``), unless the
    caller already has them as ``splits``; only they, at most ``buckets``
    numbers, reach the driver.
    """
    from pyspark.ml.feature import Bucketizer

    if splits is None:
        probs = [i / buckets for i in range(1, buckets)]
        source, source_col = sketch or (df, value_col)
        splits = source.stat.approxQuantile(source_col, probs, relative_error) if probs else []
    inner = sorted(set(float(s) for s in splits if s is not None and s == s)) or [0.0]
    edges = [float("-inf"), *inner, float("inf")]
    casted = df.withColumn("_bucket_value", F.col(value_col).cast("double"))
    out = Bucketizer(splits=edges, inputCol="_bucket_value", outputCol=out_col, handleInvalid="keep").transform(casted)
    return out.withColumn(out_col, F.col(out_col).cast("int")).drop("_bucket_value")
