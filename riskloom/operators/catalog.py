"""Saved model configurations: feature importance rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_feature_importance(catalog: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Per model and encoded feature: importance, rank and top-quartile mark.

    The quartile is the exact percentile with linear interpolation between
    order statistics, taken per model.
    """
    pairs = catalog.select("model_id", F.explode(F.arrays_zip(
        F.col("encoded_names").alias("feature"), F.col("importances").alias("importance"))).alias("p"))
    pairs = pairs.select("model_id", "p.feature", "p.importance")
    by_model = Window.partitionBy("model_id")
    ranked = pairs.withColumns({
        "rank": F.row_number().over(by_model.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int"),
        "_q": F.percentile("importance", quantile).over(by_model),
    })
    return ranked.select("model_id", "feature", "importance", "rank",
                         (F.col("importance") >= F.col("_q")).alias("top_quartile"))


def model_importances(spark, model_id: str, pipeline_model, names) -> DataFrame:
    """Ranked feature importances of a fitted tree-ensemble pipeline, like a catalog row."""
    importances = [float(v) for v in pipeline_model.stages[-1].featureImportances.toArray()]
    row = spark.createDataFrame([(model_id, list(names), importances)],
                                "model_id string, encoded_names array<string>, importances array<double>")
    return rank_feature_importance(row)
