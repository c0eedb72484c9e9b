"""Top-n with ranks, and running totals in a global order without one big task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import materialize


def top_n_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    The limit is planned as a per-partition top-n followed by a merge, so at
    most ``n`` rows per partition move; the numbering runs on the n survivors.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def range_count(spark: SparkSession) -> int:
    """How many ranges to cut values into: one for each shuffle partition, so that a range fits in a task."""
    return max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))


def range_cuts(values: Column, buckets: int):
    """Aggregate giving approximate quantile cut points that split ``values`` into ``buckets`` ranges."""
    return F.percentile_approx(values, [i / buckets for i in range(1, buckets)], 10000)


def running_totals(counts: DataFrame, order_col: str, sum_cols: list[str], descending: bool = True,
                   buckets: int | None = None, prefix: str = "cum_", materialized: bool = False,
                   cuts: list | None = None) -> DataFrame:
    """Running sums of ``sum_cols`` along ``order_col`` (one row per distinct value).

    A window over the whole table would run in one task.  Instead the values are
    cut into ranges at approximate quantiles; each range is summed in its own
    task and shifted by the totals of the ranges before it.  Only the cut points
    (``buckets`` values, by default as many as shuffle partitions) and one total per range are small shared data.
    """
    if not materialized:
        counts = materialize(counts, "running-totals")
    if cuts is None:
        buckets = buckets or range_count(counts.sparkSession)
        cuts = counts.agg(range_cuts(F.col(order_col), buckets)).first()[0]
    cuts = sorted(set(c for c in (cuts or []) if c is not None))
    v = F.col(order_col)
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    if descending:
        bucket = F.size(F.filter(cut_array, lambda c: c > v))
        within = Window.partitionBy("_bucket").orderBy(v.desc())
    else:
        bucket = F.size(F.filter(cut_array, lambda c: c <= v))
        within = Window.partitionBy("_bucket").orderBy(v.asc())
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bucketed = counts.withColumn("_bucket", bucket)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                         for c in sum_cols])
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *counts.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(prefix + c) for c in sum_cols],
    )


_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number rows consecutively from ``start`` in ``order``, without a one-task window.

    Rows are range-partitioned and sorted by ``order``; each partition numbers
    its rows locally and adds the sizes of the partitions before it (one small
    row per partition).  The sorted rows and their local positions are written
    once, so the counting and the numbering see the same positions.  Rows equal in ``order`` get consecutive
    numbers in any order; add a unique column to ``order`` to spread a hot key.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ordered = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a bounded table, safe to broadcast.
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_p"))
    return numbered.select(*df.columns, (F.col("_off") + local + F.lit(start)).cast("long").alias(name))
