"""Distance between two sets of transactions, feature by feature."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import MONEY_COLUMNS
from riskloom.operators.ordering import running_totals
from riskloom.session import materialize


def feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Per feature, how far its distribution in ``live`` is from that in ``history``, from 0 to 1.

    Money columns: the greatest difference between the shares of rows at or below a
    value.  The type: half the summed differences of the types' shares.  NULL if a
    side has no rows.  Both inputs need complete features.
    """
    sides = history.select("type", *MONEY_COLUMNS, F.lit(1).alias("_h"), F.lit(0).alias("_l")).unionAll(
        live.select("type", *MONEY_COLUMNS, F.lit(0), F.lit(1)))
    counts = [F.sum("_h").alias("h"), F.sum("_l").alias("l")]
    values = materialize(sides.unpivot(["_h", "_l"], list(MONEY_COLUMNS), "feature", "value")
                         .groupBy("feature", "value").agg(*counts), "value-counts")
    types = materialize(sides.groupBy("type").agg(*counts), "type-counts")
    totals = types.agg(F.sum("h"), F.sum("l")).first()
    history_rows, live_rows = int(totals[0] or 0), int(totals[1] or 0)

    def gap(h: str, l: str):
        return F.abs(F.try_divide(F.col(h), F.lit(history_rows)) - F.try_divide(F.col(l), F.lit(live_rows)))

    parts = [types.agg((F.sum(gap("h", "l")) / 2).alias("drift")).withColumn("feature", F.lit("type"))]
    for name in MONEY_COLUMNS:
        below = running_totals(values.filter(F.col("feature") == name), "value", ["h", "l"], descending=False,
                               materialized=True)
        parts.append(below.agg(F.max(gap("cum_h", "cum_l")).alias("drift")).withColumn("feature", F.lit(name)))
    return reduce(DataFrame.unionByName, parts).select(
        "feature", F.lit(history_rows).cast("long").alias("history_rows"),
        F.lit(live_rows).cast("long").alias("live_rows"), F.col("drift").cast("double"))
