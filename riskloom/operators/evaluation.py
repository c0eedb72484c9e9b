"""Evaluation of a score against a 0/1 label: counts, curves, sweeps and summaries.

Input is a table of scored rows with a label column ``y`` (0 or 1) and a score
column ``s``.  Everything is built from one aggregation per distinct score, or
from a single pass of conditional counts, so no metric needs one pass per
threshold and no curve needs the rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import f1, ratio_or_zero
from riskloom.operators.ordering import number_rows, range_count, range_cuts, running_totals
from riskloom.session import materialize


def _record(names, *values) -> Column:
    """A struct with the given field names, for building rows with ``inline``."""
    return F.struct(*[v.alias(n) for n, v in zip(names, values)])


@dataclass
class Cumulative:
    """Running counts per distinct score (descending) and the class totals."""

    table: DataFrame  # threshold, pos, neg, at_score, tp, fp, point
    positives: int
    negatives: int


def cumulative(scored: DataFrame, label: str = "y", score: str = "s") -> Cumulative:
    """Per distinct score: rows at it, and positives/negatives at or above it."""
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
        F.count(F.lit(1)).alias("at_score"),
    ).withColumn("one", F.lit(1))
    per_score = materialize(per_score, "score-counts")
    cuts = range_cuts(F.col("threshold"), range_count(scored.sparkSession))
    totals = per_score.agg(F.sum("pos"), F.sum("neg"), cuts).first()
    run = running_totals(per_score, "threshold", ["pos", "neg", "one"], descending=True, materialized=True,
                         cuts=totals[2])
    run = run.select("threshold", "pos", "neg", "at_score", F.col("cum_pos").alias("tp"),
                     F.col("cum_neg").alias("fp"), F.col("cum_one").cast("int").alias("point"))
    return Cumulative(run, int(totals[0] or 0), int(totals[1] or 0))


def cumulative_counts(cum: Cumulative) -> DataFrame:
    return cum.table.select("threshold", "tp", "fp", "at_score")


def roc_curve(cum: Cumulative) -> DataFrame:
    """(0, 0) then one point per distinct score, descending; collinear points kept."""
    p, n = cum.positives, cum.negatives
    spark = cum.table.sparkSession
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    points = cum.table.select(
        "point", "threshold",
        F.try_divide(F.col("fp").cast("double"), F.lit(n).cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.lit(p).cast("double")).alias("tpr"))
    return origin.unionByName(points)


def thin_roc_curve(cum: Cumulative) -> DataFrame:
    """The ROC curve without points that lie midway between their neighbours, numbered anew.

    A point's step from the one before is its own positives and negatives, so one
    join with the next point tells whether both steps are equal.
    """
    after = cum.table.select((F.col("point") - 1).alias("point"), F.col("pos").alias("_pos"), F.col("neg").alias("_neg"))
    straight = (F.col("point") > 1) & (F.col("pos") == F.col("_pos")) & (F.col("neg") == F.col("_neg"))
    kept = cum.table.join(after, "point", "left").filter(~F.coalesce(straight, F.lit(False)))
    kept = number_rows(kept.select("point", "threshold", "pos", "neg", "at_score", "tp", "fp")
                       .withColumnRenamed("point", "_full"), [F.col("_full")], "point", start=1)
    return roc_curve(Cumulative(kept.withColumn("point", F.col("point").cast("int")), cum.positives, cum.negatives))


def roc_auc(cum: Cumulative) -> DataFrame:
    """Trapezoid area under the ROC curve: ties count half."""
    p, n = cum.positives, cum.negatives
    area = F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0))
    auc = F.when(F.lit(p * n) > 0, area / F.lit(float(p) * float(n)))
    return cum.table.agg(auc.alias("auc")).select(
        F.col("auc").cast("double"), F.lit(p).cast("long").alias("positives"),
        F.lit(n).cast("long").alias("negatives"))


def pr_curve(cum: Cumulative) -> DataFrame:
    """End point (recall 0, precision 1) then one point per distinct score."""
    p, total = cum.positives, cum.positives + cum.negatives
    spark = cum.table.sparkSession
    baseline = F.try_divide(F.lit(float(p)), F.lit(float(total)))
    end = spark.createDataFrame([(0, None, 1.0, 0.0)], "point int, threshold double, precision double, recall double")
    points = cum.table.select(
        "point", "threshold",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.lit(float(p))).alias("recall"))
    return end.unionByName(points).withColumn("baseline", baseline)


def average_precision(cum: Cumulative) -> DataFrame:
    """Step-wise area under the precision-recall curve, no interpolation."""
    p = cum.positives
    step = F.col("pos") / F.lit(float(p) if p else 1.0) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return cum.table.agg(F.when(F.lit(p) > 0, F.sum(step)).cast("double").alias("ap"))


def operating_point(roc: DataFrame, pr: DataFrame, t: float) -> DataFrame:
    """Curve points nearest to ``t``: ties to the higher threshold on ROC, the lower on PR."""
    gap = F.abs(F.col("threshold") - F.lit(t))
    r = (roc.filter(F.col("threshold").isNotNull()).orderBy(gap, F.col("threshold").desc()).limit(1)
         .select(F.lit("roc").alias("curve"), "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y")))
    p = (pr.filter(F.col("threshold").isNotNull()).orderBy(gap, F.col("threshold").asc()).limit(1)
         .select(F.lit("pr").alias("curve"), "threshold", F.col("recall").alias("x"), F.col("precision").alias("y")))
    return r.unionByName(p)


def grid(start_pct: int, stop_pct: int, step_pct: int) -> list[float]:
    """Exact thresholds k/100, so 0.9 is the double nearest 0.9."""
    return [k / 100 for k in range(start_pct, stop_pct + 1, step_pct)]


def threshold_sweep(scored: DataFrame, thresholds, label: str = "y", score: str = "s") -> DataFrame:
    """Precision, recall and F1 of 'score >= t' for each t, from one pass of counts."""
    s, y = F.col(score), F.col(label)
    aggs = [F.count_if(y == 1).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(s >= t).alias(f"_f{i}"), F.count_if((s >= t) & (y == 1)).alias(f"_tp{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"_f{i}").alias("flagged"),
                              F.col(f"_tp{i}").alias("tp"), F.col("_pos").alias("pos"))
                     for i, t in enumerate(thresholds)])
    long = wide.select(F.inline(rows))
    precision = ratio_or_zero(F.col("tp"), F.col("flagged"))
    recall = ratio_or_zero(F.col("tp"), F.col("pos"))
    return long.select("threshold", "flagged", "tp", precision.alias("precision"), recall.alias("recall")) \
        .withColumn("f1", f1(F.col("precision"), F.col("recall")))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest F1; ties go to the lowest threshold."""
    return sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1) \
        .select("threshold", "precision", "recall", "f1")


def confusion_counts(scored: DataFrame, predicted: Column, label: str = "y") -> DataFrame:
    """One row: tp, fp, fn, tn."""
    y = F.col(label)
    return scored.agg(
        F.count_if((y == 1) & predicted).alias("tp"), F.count_if((y == 0) & predicted).alias("fp"),
        F.count_if((y == 1) & ~predicted).alias("fn"), F.count_if((y == 0) & ~predicted).alias("tn"))


def confusion_matrix(scored: DataFrame, t: float, label: str = "y", score: str = "s") -> DataFrame:
    """Four rows (actual, predicted) with counts and shares within the true class."""
    c = confusion_counts(scored, F.col(score) >= t, label)
    names = ("actual", "predicted", "rows", "class_rows")
    negatives, positives = F.col("tn") + F.col("fp"), F.col("tp") + F.col("fn")
    cells = F.array(
        _record(names, F.lit(0), F.lit(0), F.col("tn"), negatives),
        _record(names, F.lit(0), F.lit(1), F.col("fp"), negatives),
        _record(names, F.lit(1), F.lit(0), F.col("fn"), positives),
        _record(names, F.lit(1), F.lit(1), F.col("tp"), positives),
    )
    return c.select(F.inline(cells)).select(
        "actual", "predicted", "rows", ratio_or_zero(F.col("rows"), F.col("class_rows")).alias("share"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    ``counts`` is one row of tp, fp, fn, tn.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    wide = counts.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_"), (tp + fn).alias("s1"),
        ratio_or_zero(tp + tn, total).alias("acc"), total.alias("n"))
    P0, R0, F0, S0, P1, R1, F1, S1, N = (F.col(c) for c in ("p0", "r0", "f0", "s0", "p1", "r1", "f1_", "s1", "n"))

    def weighted(a, b):
        return ratio_or_zero(a * S0 + b * S1, N)

    null = F.lit(None).cast("double")
    names = ("label", "precision", "recall", "f1", "support")
    rows = F.array(
        _record(names, F.lit("0"), P0, R0, F0, S0),
        _record(names, F.lit("1"), P1, R1, F1, S1),
        _record(names, F.lit("accuracy"), null, null, F.col("acc"), N),
        _record(names, F.lit("macro avg"), (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        _record(names, F.lit("weighted avg"), weighted(P0, P1), weighted(R0, R1), weighted(F0, F1), N),
    )
    return wide.select(F.inline(rows)).select("label", "precision", "recall", "f1",
                                              F.col("support").cast("long"))


def score_density(scored: DataFrame, bins: int = 50, label: str = "y", score: str = "s") -> DataFrame:
    """Density histogram per class over that class's own score range, empty bins included."""
    bounds = scored.groupBy(F.col(label).alias("label")).agg(
        F.min(score).alias("_lo"), F.max(score).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    same = F.col("_lo") == F.col("_hi")
    bounds = bounds.select(
        "label", "_n",
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # ``bounds`` has one row per label value (two for a 0/1 label): safe to broadcast.
    binned = scored.select(F.col(label).alias("label"), F.col(score).alias("_s")).join(F.broadcast(bounds), "label")
    binned = binned.withColumn("bin", _bin_expr(bins))
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = bounds.select("label", "_n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = spine.join(counts, ["label", "bin"], "left").fillna(0, ["rows"])
    return out.select(
        F.col("label").cast("int"), F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.col("rows").cast("long"),
        (F.col("rows") / (F.col("_n") * F.col("w"))).alias("density"))


def _bin_expr(bins: int) -> Column:
    """Bin of ``_s`` such that lo + b*w <= s < lo + (b+1)*w, the top edge in the last bin.

    The division gives a first guess; the two comparisons correct it where
    floating-point rounding put a score on the wrong side of an edge.
    """
    s, lo, w = F.col("_s"), F.col("lo"), F.col("w")
    k = F.least(F.greatest(F.floor((s - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    k = F.when(s < lo + k * w, k - 1).otherwise(k)
    return F.when((k < bins - 1) & (s >= lo + (k + 1) * w), k + 1).otherwise(k)


def compare_strategies(scored: DataFrame, t: float, label: str = "y", score: str = "s",
                       rule: str = "rule_flag") -> DataFrame:
    """Model-only, rules-only and hybrid flagging side by side, from one pass."""
    y = F.col(label)
    flags = {"ml": F.col(score) >= t, "rules": F.col(rule) == 1}
    flags["hybrid"] = flags["ml"] | flags["rules"]
    aggs = [F.count_if(y == 1).alias("_actual")]
    for k, cond in flags.items():
        cond = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(cond).alias(f"_f_{k}"), F.count_if(cond & (y == 1)).alias(f"_tp_{k}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("strategy"), F.col(f"_f_{k}").alias("flagged"),
                              F.col("_actual").alias("actual"), F.col(f"_tp_{k}").alias("tp")) for k in flags])
    long = wide.select(F.inline(rows))
    precision = ratio_or_zero(F.col("tp"), F.col("flagged"))
    recall = ratio_or_zero(F.col("tp"), F.col("actual"))
    return long.select("strategy", "flagged", "actual", "tp", precision.alias("precision"),
                       recall.alias("recall")).withColumn("f1", f1(F.col("precision"), F.col("recall")))


SUMMARY_METRICS = ("ROC-AUC", "Average Precision (PR-AUC)", "Best Threshold", "Accuracy", "Precision (Fraud)",
                   "Recall (Fraud)", "F1 Score (Fraud)", "True Positives", "False Positives",
                   "False Negatives (missed)", "True Negatives")


def evaluation_summary(cum: Cumulative, t: float) -> DataFrame:
    """The eleven (metric, value) lines; ratios rounded half up to 4 places, counts exact.

    Every figure comes from one aggregation over the per-score table: the counts
    at ``t`` are the sums over scores at or above it.
    """
    p, n = cum.positives, cum.negatives
    at_or_above = F.col("threshold") >= F.lit(t)
    area = F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0))
    step = F.sum(F.col("pos") / F.lit(float(p) if p else 1.0) * (F.col("tp") / (F.col("tp") + F.col("fp"))))
    wide = cum.table.agg(
        F.when(F.lit(p * n) > 0, area / F.lit(float(p) * float(n))).alias("auc"),
        F.when(F.lit(p) > 0, step).alias("ap"),
        F.coalesce(F.sum(F.when(at_or_above, F.col("pos"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(at_or_above, F.col("neg"))), F.lit(0)).alias("fp"),
    ).withColumns({"fn": F.lit(p) - F.col("tp"), "tn": F.lit(n) - F.col("fp")})
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    ratios = [F.col("auc"), F.col("ap"), F.lit(float(t)), ratio_or_zero(tp + tn, tp + fp + fn + tn), precision,
              recall, f1(precision, recall)]
    values = [F.round(v.cast("double"), 4) for v in ratios] + [c.cast("double") for c in (tp, fp, fn, tn)]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value"))
                     for m, v in zip(SUMMARY_METRICS, values)])
    return wide.select(F.inline(rows))


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Save the summary as a CSV file with header Metric,Value."""
    summary.select(F.col("metric").alias("Metric"), F.col("value").alias("Value")) \
        .coalesce(1).write.mode("errorifexists").csv(path, header=True)
