"""The labelled ledger export: header cleaning, required columns and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import FEATURES, LABEL


def clean_column_names(df: DataFrame) -> DataFrame:
    """Trim header names and keep the text after their last '/'."""
    return df.toDF(*[c.strip().split("/")[-1] for c in df.columns])


def require_columns(df: DataFrame, required) -> None:
    """Fail, naming every missing column, when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def history_features(df: DataFrame, keep=()) -> DataFrame:
    """The six features and the integer label, after header cleaning and checks.

    Columns named in ``keep`` (such as row identity) pass through unchanged.
    """
    df = clean_column_names(df)
    require_columns(df, FEATURES + (LABEL,))
    return df.select(*FEATURES, F.col(LABEL).cast("int").alias(LABEL), *keep)


def profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, SQL type, row count and non-NULL count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("total_rows"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and share of each label value, NULL as its own group."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value: the total over them is a tiny window.
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per.select(label, "rows", (F.col("rows") / total).alias("share"))


def read_history_csv(spark, path: str) -> DataFrame:
    """Read a labelled ledger export written as CSV with a header.

    Header names are cleaned first; the features are cast by name (money as
    double, label as int), and other columns stay as text.
    """
    raw = clean_column_names(spark.read.option("header", True).csv(path))
    require_columns(raw, FEATURES + (LABEL,))
    casts = {c: F.col(c).try_cast("double") for c in FEATURES if c != "type"}
    casts[LABEL] = F.col(LABEL).try_cast("double").try_cast("int")
    return raw.withColumns(casts)


def split_by_label(df: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """(fraud rows, legitimate rows); fails when there is no fraud row."""
    fraud = df.filter(F.col(label) == 1)
    if fraud.isEmpty():
        raise ValueError("no fraud rows")
    return fraud, df.filter(F.col(label) == 0)


def class_balance_by(df: DataFrame, by: str, label: str = LABEL) -> DataFrame:
    """Count and share of each label within each value of ``by`` (for example a split)."""
    per = df.groupBy(by, label).agg(F.count(F.lit(1)).alias("rows"))
    # One row per (group, label) pair: small enough for a per-group window.
    total = F.sum("rows").over(Window.partitionBy(by))
    return per.select(by, label, "rows", (F.col("rows") / total).alias("share"))
