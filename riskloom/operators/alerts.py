"""Operators over stored alerts: cleaning, headline figures, distributions, search.

Stored alerts carry the event, its scoring and an insert key ``id``.  Replayed
micro-batches store an alert again under a new id, so most reports run on
*clean* alerts: the first stored copy per (transaction id, event time), with the
severity label reduced to the fixed vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import SEVERITIES, STREAM_SETTINGS, DetectionSettings
from riskloom.functions.rules import apply_rules, risk_level
from riskloom.functions.times import epoch_seconds_to_ts, floor_minutes
from riskloom.operators.ordering import number_rows, top_n_ranked


def dedupe_alerts(alerts: DataFrame, with_copies: bool = True, columns=None) -> DataFrame:
    """Keep the first stored row (smallest id) per (transaction_id, timestamp).

    NULL keys group together.  This is one partially aggregated shuffle: a key
    repeated in many rows shrinks to one candidate per partition before it
    moves, so a hot key does not overload a task.  ``columns`` limits the
    carried columns (the scan then reads only those).
    """
    if columns is not None:
        wanted = ["id", "transaction_id", "timestamp"] + [c for c in columns if c not in
                                                            ("id", "transaction_id", "timestamp")]
        alerts = alerts.select(*[c for c in wanted if c in alerts.columns])
    rest = [c for c in alerts.columns if c != "id"]
    grouped = alerts.groupBy("transaction_id", "timestamp").agg(
        F.min(F.struct("id", *rest)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    cols = [F.col(f"_first.{c}").alias(c) for c in alerts.columns]
    return grouped.select(*cols, *(["copies"] if with_copies else []))


def normalize_severity(alerts: DataFrame) -> DataFrame:
    """Add ``severity_lenient`` (lower-cased, NULL as 'unknown') and a strict ``severity``.

    The strict label keeps only the fixed vocabulary; anything else, including
    padded words, becomes 'unknown'.  A table without severities reads 'unknown'.
    """
    raw = F.col("severity") if "severity" in alerts.columns else F.lit(None).cast("string")
    lenient = F.coalesce(F.lower(raw), F.lit("unknown"))
    strict = F.when(lenient.isin(*SEVERITIES), lenient).otherwise(F.lit("unknown"))
    return alerts.withColumns({"severity_lenient": lenient, "severity": strict})


def clean_alerts(alerts: DataFrame, columns=None) -> DataFrame:
    """Deduplicated alerts with strict severity and the event time ``ts``.

    ``columns`` names the columns a report needs; only those are read and moved.
    """
    if columns is not None and "severity" not in columns:
        columns = list(columns) + ["severity"]
    out = normalize_severity(dedupe_alerts(alerts, with_copies=False, columns=columns)).drop("severity_lenient")
    return out.withColumn("ts", epoch_seconds_to_ts("timestamp"))


def alert_kpis(clean: DataFrame) -> DataFrame:
    """One row of headline figures; ``alert_amount`` includes false alarms."""
    return clean.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.round(F.avg("ml_score"), 3).alias("mean_score"),
        F.count_if(F.col("ml_score") >= 0.9).alias("high_score"),
        F.sum("amount").alias("alert_amount"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.sum("rule_flag").cast("long").alias("rule_hits"),
    )


def alerts_by_type(clean: DataFrame) -> DataFrame:
    """Alert count and amount per (type, severity)."""
    return clean.groupBy("type", "severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("amount"))


def score_histogram(clean: DataFrame, bins: int = 20) -> DataFrame:
    """Alert counts per score bin of width 1/bins and severity.

    Scores are rounded to 6 decimals and binned in exact decimal arithmetic;
    out-of-range scores go to the nearest end bin and 1 goes to the last bin.
    """
    exact = F.col("ml_score").cast("decimal(20,6)")
    k = F.least(F.greatest(F.floor(exact * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    binned = clean.filter(F.col("ml_score").isNotNull()).withColumn("_k", k)
    counted = binned.groupBy("_k", "severity").agg(F.count(F.lit(1)).alias("alerts"))
    return counted.select(
        (F.col("_k").cast("double") / bins).alias("bin_start"),
        ((F.col("_k") + 1).cast("double") / bins).alias("bin_end"),
        "severity", "alerts",
    )


def detection_timeline(clean: DataFrame) -> DataFrame:
    """Per minute of event time with alerts: alerts, confirmed fraud, model flags."""
    timed = clean.filter(F.col("ts").isNotNull()).withColumn("minute", floor_minutes("ts"))
    return timed.groupBy("minute").agg(
        F.count("transaction_id").alias("alerts"),
        F.coalesce(F.sum("is_fraud_true"), F.lit(0)).cast("long").alias("true_fraud"),
        F.coalesce(F.sum("is_fraud_ml"), F.lit(0)).cast("long").alias("ml_flagged"),
    )


def timeline_long(timeline: DataFrame) -> DataFrame:
    """Fold the timeline's fraud and model-flag counts into (metric, count) rows."""
    return timeline.unpivot("minute", ["true_fraud", "ml_flagged"], "metric", "count")


def distinct_types(alerts: DataFrame) -> DataFrame:
    """Distinct non-NULL transaction types, exact text."""
    return alerts.select("type").filter(F.col("type").isNotNull()).distinct()


def search_condition(pattern: str | None, min_score: float | None, types) -> Column:
    """AND of the analyst's filters; an empty or zero argument is skipped."""
    cond = F.lit(True)
    if pattern:
        cond = cond & F.coalesce(F.col("transaction_id").rlike("(?i)" + pattern), F.lit(False))
    if min_score:
        cond = cond & (F.col("ml_score") >= min_score)
    if types:
        cond = cond & F.col("type").isin(*types)
    return cond


def newest_first() -> list[Column]:
    return [F.col("ts").desc_nulls_last(), F.col("id").asc()]


def search_alerts(clean: DataFrame, pattern: str | None, min_score: float | None, types,
                  limit: int = 200) -> DataFrame:
    """Matches of an analyst search, newest first, at most ``limit`` rows, ranked."""
    matches = clean.filter(search_condition(pattern, min_score, types))
    ranked = top_n_ranked(matches, newest_first(), limit)
    return ranked.select("rank", "id", "transaction_id", "ts", "type", "amount", "ml_score", "severity",
                         "is_fraud_ml", "is_fraud_true")


def search_stats(clean: DataFrame, pattern: str | None, min_score: float | None, types) -> DataFrame:
    """Money figures over every match of a search, before any row cap."""
    matches = clean.filter(search_condition(pattern, min_score, types))
    return matches.agg(
        F.count(F.lit(1)).alias("matches"), F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("mean_amount"), F.max("amount").alias("max_amount"))


def review_candidates(clean: DataFrame, severities=("critical", "high"), limit: int | None = 100,
                      model_flag: bool = True, newest: bool = True) -> DataFrame:
    """Model-flagged (optional) or listed-severity alerts; all alerts when none qualify.

    Ordered newest first (or oldest first with ``newest=False``); ``limit=None``
    keeps every candidate.  Candidates sort ahead of other rows, so one top-n
    answers both cases: if the first row is a candidate, only candidates stay.
    """
    cond = F.col("severity").isin(*severities) if severities else F.lit(False)
    if model_flag:
        cond = (F.col("is_fraud_ml") == 1) | cond
    marked = clean.withColumn("_cand", F.coalesce(cond, F.lit(False)))
    time_order = newest_first() if newest else [F.col("ts").asc_nulls_last(), F.col("id").asc()]
    if limit is None:
        # No cap: the fallback needs only whether any candidate exists.
        any_cand = marked.filter(F.col("_cand")).limit(1).count() > 0
        kept = marked.filter(F.col("_cand")) if any_cand else marked
        ranked = number_rows(kept, time_order, "rank", start=1)
        return ranked.select(F.col("rank").cast("int").alias("rank"), *clean.columns)
    top = marked.orderBy(F.col("_cand").desc(), *time_order).limit(limit)
    any_cand = F.max(F.col("_cand").cast("int")).over(Window.partitionBy(F.lit(1)))
    kept = top.withColumn("_any", any_cand).filter(F.col("_cand") | (F.col("_any") == 0))
    ranked = kept.withColumn("rank", F.row_number().over(Window.orderBy(*time_order)).cast("int"))
    return ranked.select("rank", *clean.columns)


def lookup_alert(clean: DataFrame, transaction_id: str) -> DataFrame:
    """The newest alert with this transaction id (the id may recur at other times)."""
    hits = clean.filter(F.col("transaction_id") == transaction_id)
    return hits.orderBy(F.col("ts").desc_nulls_last(), F.col("id").desc()).limit(1)


def latest_alert_per_transaction(alerts: DataFrame) -> DataFrame:
    """Per transaction id: its newest alert, the number of copies and of distinct times."""
    newest = F.max(F.struct(F.col("timestamp").isNotNull().alias("_has"), F.col("timestamp"), F.col("id"),
                            F.col("ml_score"), F.col("severity")))
    agg = alerts.groupBy("transaction_id").agg(
        newest.alias("_n"), F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("timestamp").alias("distinct_times"))
    return agg.select("transaction_id", "_n.id", "_n.timestamp", "_n.ml_score", "_n.severity",
                      "occurrences", "distinct_times")


def recent_alerts(alerts: DataFrame, n: int = 100) -> DataFrame:
    """The newest ``n`` stored rows by event time (no dedupe), ranked."""
    order = [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]
    return top_n_ranked(alerts, order, n).select(
        "rank", "id", "transaction_id", "timestamp", "type", "amount", "ml_score", "severity")


def score_trend(clean: DataFrame, n: int = 300) -> DataFrame:
    """The newest ``n`` clean alerts that have an event time."""
    timed = clean.filter(F.col("ts").isNotNull())
    ranked = top_n_ranked(timed, [F.col("ts").desc(), F.col("id").desc()], n)
    return ranked.select("rank", "ts", "transaction_id", "type", "amount", "ml_score", "severity")


def _yes_no(col: str) -> Column:
    return F.when(F.col(col) == 1, "Yes").when(F.col(col) == 0, "No").otherwise("N/A")


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Report view for people: renamed columns, money text and readable flags."""
    whole_seconds = F.timestamp_seconds(F.floor("timestamp"))
    return alerts.select(
        "id",
        F.col("transaction_id").alias("transaction"),
        F.date_format(whole_seconds, "yyyy-MM-dd HH:mm:ss").alias("time"),
        "type",
        F.when(F.col("amount").isNull(), "N/A")
        .otherwise(F.concat(F.lit("$"), F.format_number("amount", 2))).alias("amount_text"),
        F.col("ml_score").alias("fraud_score"),
        F.upper("severity").alias("risk_level"),
        _yes_no("is_fraud_ml").alias("ai_flagged"),
        _yes_no("rule_flag").alias("rule_triggered"),
        _yes_no("is_fraud_final").alias("fraud_alert"),
        F.when(F.col("is_fraud_true") == 1, "FRAUD").when(F.col("is_fraud_true") == 0, "LEGIT")
        .otherwise("N/A").alias("confirmed"),
    )


_CHECKED = ("is_fraud_ml", "high_amount_flag", "zero_balance_mismatch", "rule_flag", "is_fraud_final",
            "severity", "anomaly_score")


def recheck_alerts(alerts: DataFrame, settings: DetectionSettings = STREAM_SETTINGS,
                   tolerance: float = 1e-9) -> DataFrame:
    """Stored alerts whose flags, decision or severity disagree with a recomputation.

    Flags are recomputed from the stored features and score under SQL
    three-valued logic; NULL equals NULL in the comparison.
    """
    stored = alerts.select("id", "transaction_id", *[F.col(c).alias(f"_s_{c}") for c in _CHECKED],
                           "type", "amount", "oldbalanceOrg", "newbalanceOrig", "ml_score")
    expected = apply_rules(stored, settings)
    diffs = []
    for c in _CHECKED:
        if c == "anomaly_score":
            same = (F.col(c).isNull() & F.col(f"_s_{c}").isNull()) | (
                F.abs(F.col(c) - F.col(f"_s_{c}")) <= tolerance)
            same = F.coalesce(same, F.lit(False))
        elif c == "severity":
            same = F.col(c).eqNullSafe(F.lower(F.trim(F.col(f"_s_{c}"))))
        else:
            same = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        diffs.append(F.when(~same, F.lit(c)))
    mismatches = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    out = expected.select("id", "transaction_id", mismatches.alias("mismatches"),
                          F.col("_s_severity").alias("stored_severity"), F.col("severity").alias("expected_severity"))
    return out.filter(F.size("mismatches") > 0)


def risk_level_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and mean score per service risk level of the model probability."""
    return alerts.groupBy(risk_level("ml_score").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("alerts"), F.avg("ml_score").alias("mean_score"))



def severity_drift(clean: DataFrame) -> DataFrame:
    """Share of each severity among the alerts stored on a day, and its change since the last day with alerts."""
    days = clean.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("severity") == s).alias(f"of_{s}") for s in SEVERITIES])
    cells = F.array(*[F.struct(F.lit(s).alias("severity"), F.col(f"of_{s}").alias("alerts")) for s in SEVERITIES])
    rows = days.select("day", "total", F.inline(cells)).withColumn("share", F.col("alerts") / F.col("total"))
    before = F.lag("share").over(Window.partitionBy("severity").orderBy("day"))
    return rows.select("day", "severity", "alerts", "share", (F.col("share") - before).alias("change"))


def daily_report(alerts: DataFrame) -> DataFrame:
    """Per UTC day of event time: alerts, those that came from the topic, and their figures.

    An alert stored more than once counts once.  Its first row by id stays, and rows
    with a log position, which a stream added, come last.
    """
    columns = ("ml_score", "amount", "severity", "rule_flag", "is_fraud_true")
    timed = alerts.withColumn("ts", epoch_seconds_to_ts("timestamp"))
    first = timed.groupBy("transaction_id", "ts").agg(
        F.min(F.struct("kafka_offset", "kafka_partition", "id", *columns)).alias("_first"))
    kept = normalize_severity(first.select("ts", "_first.*"))
    return kept.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count("kafka_offset").alias("from_topic"),
        F.avg("ml_score").alias("mean_score"), F.sum("amount").alias("alert_amount"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("rule_flag") == 1).alias("rule_hits"),
        F.count_if(F.col("is_fraud_true") == 1).alias("confirmed_fraud"))
