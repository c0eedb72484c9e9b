"""Access to the stored tables of the system, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import materialize

ROW_CONTENT = "_row_content"
ROW_COPY = "_row_copy"
IDENTITY_COLUMNS = (ROW_CONTENT, ROW_COPY)
COPIES_AT_ONCE = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def name_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with two more columns that name each row: a digest of its values, and a number among its copies.

    They depend on the content alone, not on files or the scan, so seeded sampling
    keyed on them is reproducible.  Copies are counted before they are shuffled, so a
    row that is repeated very often moves once for each partition.  The result is
    stored, as samplers read it several times.
    """
    counted = rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("_last"))
    # Two steps, as all numbers of a very common row would not fit into one array.
    starts = F.sequence(F.lit(0).cast("long"), F.col("_last"), F.lit(COPIES_AT_ONCE).cast("long"))
    copies = F.sequence("_start", F.least(F.col("_last"), F.col("_start") + COPIES_AT_ONCE - 1))
    named = counted.select(*rows.columns, F.md5(F.to_json(F.struct(*rows.columns))).alias(ROW_CONTENT), "_last",
                           F.explode(starts).alias("_start"))
    return materialize(named.select(*rows.columns, ROW_CONTENT, F.explode(copies).alias(ROW_COPY)), "named-rows")


def read_parquet_parts(spark: SparkSession, pattern: str) -> DataFrame:
    """All Parquet parts matching ``pattern`` as one table, merging their schemas."""
    return spark.read.option("mergeSchema", True).parquet(pattern)


def read_alert_table_jdbc(spark: SparkSession, url: str, table: str, lower_id: int, upper_id: int,
                          partitions: int, properties: dict | None = None) -> DataFrame:
    """The alert table from a database, read in ``partitions`` id ranges in parallel."""
    return spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                           numPartitions=partitions, properties=properties or {})


def union_parts(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns a part lacks are NULL."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows, for a look at a table."""
    return df.limit(n)
