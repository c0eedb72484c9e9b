"""Batch serving of scoring and explanation requests.

Each body is parsed once, behind a generator so that later filters do not copy
the parsing into their conditions.  A batch body's items are checked as an
array, so "any item failed" needs no shuffle, and items are exploded at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import FEATURES, MONEY_COLUMNS, SERVICE_THRESHOLD
from riskloom.functions.json import is_missing, json_object, json_string, number_or_text
from riskloom.functions.rules import risk_level, stand_in_score
from riskloom.functions.times import floor_minutes
from riskloom.operators.detection import Scorer, stand_in_scorer

ITEM_FIELDS = ("transaction_id",) + FEATURES


def _checked_item(field) -> Column:
    """One item's typed fields and ``reason``: NULL, or 'missing_<field>' or 'invalid_<field>' for the first fault.

    ``field(name)`` gives the item's JSON value of that name.
    """
    values = {"transaction_id": F.when(~is_missing(field("transaction_id")),
                                       F.try_variant_get(field("transaction_id"), "$", "string")),
              "type": json_string(field("type"))}
    values |= {c: number_or_text(field(c)) for c in MONEY_COLUMNS}
    faults = [F.when(is_missing(field(c)), f"missing_{c}").when(values[c].isNull(), f"invalid_{c}") for c in FEATURES]
    return F.struct(*[values[c].alias(c) for c in ITEM_FIELDS], F.coalesce(*faults).alias("reason"))


def request_items(requests: DataFrame, body: str = "body", endpoint: str = "endpoint") -> DataFrame:
    """Each request with ``items``, its checked items as an array; NULL for a body that cannot be read.

    A batch body has the items of its 'transactions' array; any other body is one item.
    """
    parsed = requests.select("*", F.inline(F.array(F.struct(
        json_object(F.col(body), ITEM_FIELDS + ("transactions",)).alias("_body")))))
    batch = F.try_variant_get(F.col("_body")["transactions"], "$", "array<variant>")
    many = F.transform(batch, lambda x: _checked_item(lambda name: F.try_variant_get(x, f"$.{name}", "variant")))
    single = F.when(F.col("_body").isNotNull(), F.array(_checked_item(lambda name: F.col("_body")[name])))
    items = F.when(F.col(endpoint) == "/predict/batch", many).otherwise(single)
    return parsed.select(*requests.columns, F.inline(F.array(F.struct(items.alias("items")))))


def _any_fault() -> Column:
    return F.exists(F.col("items"), lambda x: x["reason"].isNotNull())


def item_rows(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per item with ``reject_reason``, or one 'bad_json' row per unreadable body.

    A batch with a faulty item is not scored: its other items are 'batch_rejected'.
    """
    checked = request_items(requests).withColumn("_fault", F.when(_any_fault(), F.lit("batch_rejected")))
    rows = checked.select(key, "_fault", F.col("items").isNull().alias("_bad"), F.posexplode_outer("items"))
    reason = F.when(F.col("_bad"), "bad_json").otherwise(F.coalesce("col.reason", "_fault"))
    empty_batch = ~F.col("_bad") & F.col("pos").isNull()
    return rows.filter(~empty_batch).select(
        key, F.coalesce("pos", F.lit(0)).cast("int").alias("item"), reason.alias("reject_reason"),
        *[F.col("col")[c].alias(c) for c in ITEM_FIELDS])


def score_items(requests: DataFrame, threshold: float = SERVICE_THRESHOLD, key: str = "request_id",
                scorer: Scorer = stand_in_scorer, details: dict | None = None) -> DataFrame:
    """Validated and scored items, by any ``scorer``.

    ``details`` maps further result names to expressions over an item's features;
    like the score, they are NULL for rejected items.
    """
    ok = F.col("reject_reason").isNull()
    # Scorers need complete features, so rejected items are scored as zeros and then blanked.
    filled = item_rows(requests, key).withColumns(
        {"type": F.when(ok, F.col("type")).otherwise(""),
         **{c: F.when(ok, F.col(c)).otherwise(0.0) for c in MONEY_COLUMNS}})
    score = F.col("ml_score")
    results = {"fraud_probability": F.round(score, 4), "is_fraud": score >= threshold,
               "threshold_used": F.lit(threshold), "risk_level": risk_level(score), **(details or {})}
    return scorer(filled).select(key, "item", "transaction_id", "reject_reason",
                                 *[F.when(ok, v).alias(k) for k, v in results.items()])


def batch_summary(requests: DataFrame, threshold: float = SERVICE_THRESHOLD, key: str = "request_id") -> DataFrame:
    """Per fully scored, non-empty batch: items scored and items flagged; computed per row, no shuffle."""
    checked = request_items(requests.filter(F.col("endpoint") == "/predict/batch"))

    def flagged(x: Column) -> Column:
        return stand_in_score(*[x[c] for c in FEATURES[:5]]) >= threshold

    return checked.filter((F.size("items") > 0) & ~_any_fault()).select(
        key, F.size("items").cast("int").alias("total_scored"),
        F.size(F.filter("items", flagged)).cast("int").alias("total_flagged"))


def explain_items(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """Each /explain body as one item: reason (or NULL) and the six parsed features."""
    return item_rows(requests.filter(F.col("endpoint") == "/explain"), key).drop("item")


def request_load(requests: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: request bodies, their items, and the share with a fault."""
    checked = request_items(requests).select(
        "endpoint", floor_minutes("received_at", 60).alias("hour"),
        F.coalesce(F.array_size("items"), F.lit(0)).alias("_items"),
        F.coalesce(_any_fault(), F.lit(True)).alias("_rejected"))
    return checked.groupBy("endpoint", "hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_items").alias("items"),
        F.count_if("_rejected").alias("rejected"),
        (F.count_if("_rejected") / F.count(F.lit(1))).alias("rejected_share"))
