"""Per-transaction explanations: weighted contributions, exact Shapley values, sentences, prompts.

Shapley values are exact: six features give 64 coalitions.  For a coalition S,
v(S) is the mean score over a background set of rows, with the features in S
taken from the explained row.  The background has a fixed size (a parameter,
100 by default), so it is placed in the plan as a literal array; every
explained row expands to its 64 x |background| hybrid rows inside its own task,
is scored in generated code, and folds back in one aggregation per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import FEATURES, MONEY_COLUMNS, SERVICE_THRESHOLD
from riskloom.functions.numeric import complete_features
from riskloom.functions.rules import risk_level
from riskloom.operators.detection import Scorer, stand_in_scorer

N_FEATURES = len(FEATURES)
_WEIGHTS = [math.factorial(k) * math.factorial(N_FEATURES - 1 - k) / math.factorial(N_FEATURES)
            for k in range(N_FEATURES)]


def background_literal(background: DataFrame, n: int) -> Column:
    """The first ``n`` background rows as a literal array of feature structs."""
    rows = background.select(*FEATURES).limit(n).collect()
    if not rows:
        raise ValueError("empty background")
    return F.array(*[F.struct(F.lit(r["type"]).cast("string").alias("type"),
                              *[F.lit(float(r[c])).alias(c) for c in MONEY_COLUMNS]) for r in rows])


def _bit(mask: Column, j: int) -> Column:
    return F.shiftright(mask, j).bitwiseAND(F.lit(1)) == 1


def _coefficients(i: int) -> list[float]:
    """Weight of v(T) in phi_i: +w(|T|-1) when i is in T, -w(|T|) otherwise."""
    out = []
    for t in range(2 ** N_FEATURES):
        size = bin(t).count("1")
        out.append(_WEIGHTS[size - 1] if t >> i & 1 else -_WEIGHTS[size])
    return out


def shapley_wide(rows: DataFrame, background: Column, scorer: Scorer = stand_in_scorer, key: str = "id",
                 places: int = 12) -> DataFrame:
    """Per ``key``: ``phi`` (six values in feature order), ``base_value`` and ``prediction``.

    phi_i = sum over coalitions T of c_i(T) v(T), a fixed linear combination of
    the 64 coalition values.  Explained rows are hash-partitioned by ``key``
    once; each then expands to 64 coalitions times the background rows inside
    its own task, is scored in generated code, and folds back in one
    aggregation that reuses the partitioning, so expanded rows never move.
    phi is rounded to ``places`` decimals to drop the floating-point noise of
    the linear combination (a feature the score ignores gets exactly 0).
    """
    n_bg = F.size(background).cast("double")
    full = 2 ** N_FEATURES - 1
    # An explicit count keeps adaptive execution from merging this small shuffle
    # into one task: the rows are few, but each expands 64 x |background| times.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.select(key, *FEATURES).repartition(parts, key)
    expanded = spread.select(key, *FEATURES, F.explode(F.sequence(F.lit(0), F.lit(full))).alias("_m"))
    expanded = expanded.select(key, "_m", *FEATURES, F.explode(background).alias("_b"), n_bg.alias("_nb"))
    mixed = {name: F.when(_bit(F.col("_m"), j), F.col(name)).otherwise(F.col("_b")[name])
             for j, name in enumerate(FEATURES)}
    mixed_rows = expanded.select(key, "_m", "_nb", *[v.alias(k) for k, v in mixed.items()])
    scored = scorer(mixed_rows).withColumnRenamed("ml_score", "_f")
    aggs = [F.sum(F.get(F.array(*[F.lit(c) for c in _coefficients(i)]), F.col("_m")) * F.col("_f")).alias(f"_p{i}")
            for i in range(N_FEATURES)]
    aggs += [F.sum(F.when(F.col("_m") == 0, F.col("_f"))).alias("_base"),
             F.max(F.when(F.col("_m") == full, F.col("_f"))).alias("prediction"), F.first("_nb").alias("_nb")]
    wide = scored.groupBy(key).agg(*aggs)
    return wide.select(
        key, F.array(*[F.round(F.col(f"_p{i}") / F.col("_nb"), places) + F.lit(0.0)
                       for i in range(N_FEATURES)]).alias("phi"),
        (F.col("_base") / F.col("_nb")).alias("base_value"), "prediction")


def shapley_long(wide: DataFrame, key: str = "id") -> DataFrame:
    """One row per explained key and feature."""
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in FEATURES]).alias("feature"), F.col("phi").alias("phi"))
    return wide.select(key, "base_value", "prediction", F.inline(pairs)).select(
        key, "feature", "phi", "base_value", "prediction")


def reasons(phi: Column) -> Column:
    """(feature, phi) by descending absolute phi."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.get(phi, F.lit(i)).alias("phi")) for i, f in enumerate(FEATURES)])
    return F.array_sort(pairs, lambda x, y: F.when(F.abs(x["phi"]) > F.abs(y["phi"]), -1)
                        .when(F.abs(x["phi"]) < F.abs(y["phi"]), 1).otherwise(0))


def sorted_contributions(phi: Column) -> Column:
    """(feature, phi rounded to 4 places) by descending absolute value, ties in feature order."""
    keyed = F.array(*[F.struct(F.abs(F.round(F.get(phi, i), 4)).alias("a"), F.lit(i).alias("i"),
                               F.lit(f).alias("feature"), F.round(F.get(phi, i), 4).alias("value"))
                      for i, f in enumerate(FEATURES)])
    ordered = F.array_sort(keyed, lambda x, y: F.when(x["a"] > y["a"], -1).when(x["a"] < y["a"], 1)
                           .otherwise(x["i"] - y["i"]))
    return F.transform(ordered, lambda x: F.struct(x["feature"].alias("feature"), x["value"].alias("value")))


def sentences(contributions: Column) -> Column:
    """'<feature> increases|decreases fraud risk by <|value|>' for each contribution."""
    return F.transform(contributions, lambda c: F.format_string(
        "%s %s fraud risk by %.4f", c["feature"], F.when(c["value"] > 0, "increases").otherwise("decreases"),
        F.abs(c["value"])))


def explanation_records(wide: DataFrame, key: str = "id", threshold: float = SERVICE_THRESHOLD) -> DataFrame:
    """Probability, decision, risk level, sorted contributions and sentences per explained row."""
    contributions = sorted_contributions(F.col("phi"))
    return wide.select(
        key,
        F.round("prediction", 4).alias("fraud_probability"),
        (F.col("prediction") >= threshold).alias("is_fraud"),
        risk_level("prediction").alias("risk_level"),
        contributions.alias("contributions"),
        sentences(contributions).alias("explanation"),
    )


def complete(rows: DataFrame) -> DataFrame:
    return rows.filter(complete_features())


def smallest_ids(rows: DataFrame, n: int = 100, key: str = "id") -> DataFrame:
    """The ``n`` complete rows with the smallest keys (a fixed, reproducible background)."""
    return complete(rows).orderBy(key).limit(n)


def top_features(encoded_names, importances, numerical, means, stds, k: int = 6) -> Column:
    """Top ``k`` of importance x |encoded value| per row, rounded to 4 places; never negative.

    Encoding follows a saved model: 'type_C' is 1 when type equals C exactly,
    numeric columns are standardized with the saved means and deviations.
    """
    scale = {n: (m, s) for n, m, s in zip(numerical, means, stds)}
    items = []
    for pos, (name, weight) in enumerate(zip(encoded_names, importances)):
        if name in scale:
            m, s = scale[name]
            value = (F.col(name) - F.lit(m)) / F.lit(s)
        else:
            value = F.when(F.col("type") == F.lit(name[len("type_"):]), 1.0).otherwise(0.0)
        contribution = F.round(F.lit(float(weight)) * F.abs(value), 4)
        items.append(F.struct(contribution.alias("value"), F.lit(pos).alias("pos"), F.lit(name).alias("feature")))
    ordered = F.array_sort(F.array(*items), lambda x, y: F.when(x["value"] > y["value"], -1)
                           .when(x["value"] < y["value"], 1).otherwise(x["pos"] - y["pos"]))
    return F.transform(F.slice(ordered, 1, k), lambda x: F.struct(x["feature"].alias("feature"),
                                                                  x["value"].alias("value")))


def weighted_contributions(rows: DataFrame, encoded_names, importances, numerical, means, stds,
                           k: int = 6, key: str = "id") -> DataFrame:
    """The :func:`top_features` of every complete row."""
    top = top_features(encoded_names, importances, numerical, means, stds, k)
    return complete(rows).select(key, "transaction_id", top.alias("top_features"))


def analyst_prompts(alerts: DataFrame, contributions: DataFrame | None = None, key: str = "id") -> DataFrame:
    """A prompt per alert with its facts, flags and (when given) top contributions.

    ``contributions`` holds ``key`` and an array of (feature, value) pairs.
    """
    rows = alerts
    if contributions is not None:
        rows = rows.join(contributions.select(key, F.col("contributions").alias("_c")), key, "left")
        lines = F.array_join(F.transform(F.slice(F.coalesce(F.col("_c"), F.array()), 1, 6), lambda c: F.format_string(
            "- %s: %+.4f", c["feature"], c["value"])), "\n")
    else:
        lines = F.lit("")

    def money(c):
        return F.coalesce(F.format_number(F.col(c), 2), F.lit("n/a"))

    flags = F.concat_ws(
        ", ",
        *[F.when(F.col(c) == 1, F.lit(label)) for c, label in (
            ("is_fraud_ml", "model flag"), ("high_amount_flag", "high amount rule"),
            ("zero_balance_mismatch", "zero-balance rule"), ("rule_flag", "rule hit")) if c in alerts.columns])
    prompt = F.concat(
        F.lit("You are a fraud analyst. Review this mobile-money transaction.\n"),
        F.lit("Transaction: "), F.coalesce(F.col("transaction_id"), F.lit("unknown")), F.lit("\n"),
        F.lit("Type: "), F.coalesce(F.col("type"), F.lit("unknown")), F.lit("\n"),
        F.lit("Amount: "), money("amount"), F.lit("\n"),
        F.lit("Sender balance: "), money("oldbalanceOrg"), F.lit(" -> "), money("newbalanceOrig"), F.lit("\n"),
        F.lit("Receiver balance: "), money("oldbalanceDest"), F.lit(" -> "), money("newbalanceDest"), F.lit("\n"),
        F.lit("Model score: "), F.coalesce(F.format_string("%.3f", F.col("ml_score")), F.lit("n/a")), F.lit("\n"),
        F.lit("Severity: "), F.coalesce(F.col("severity"), F.lit("unknown")), F.lit("\n"),
        F.lit("Flags: "), F.when(flags == "", F.lit("none")).otherwise(flags), F.lit("\n"),
        F.lit("Top feature contributions:\n"), lines, F.lit("\n"),
        F.lit("In under 150 words give: the risk assessment, the key indicators, the likely fraud pattern "
              "and the recommended action."),
    )
    return rows.select(key, "transaction_id", prompt.alias("prompt"))
