"""Evaluation of scores against labels: decision policies, confusion counts,
recall and precision, exact ROC AUC and ROC curve, threshold sweeps.

AUC and the ROC curve use the distributed running sums of
:mod:`loanlens.operators.ordered`: scores are reduced to one row per distinct
score with its positive and negative counts, so no task ever sorts all rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col
from loanlens.operators.ordered import BUCKET, cumulative_totals, number_from_top


def evaluation_decision(score: Column, reject_at: float = credit.EVAL_REJECT_AT,
                        review_at: float = credit.EVAL_REVIEW_AT) -> Column:
    """First match wins: ``score >= reject_at`` rejects, ``score >= review_at`` reviews,
    anything lower approves; a null score has no decision.

    With the defaults (0.20 before 0.30) manual review is unreachable; pass
    the thresholds the other way round to get a three-way policy.
    """
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= reject_at, F.lit(credit.REJECT))
            .when(score >= review_at, F.lit(credit.REVIEW))
            .otherwise(F.lit(credit.APPROVE)))


def serving_decision(score: Column, approve_upto: float = credit.SERVE_APPROVE_UPTO,
                     reject_from: float = credit.SERVE_REJECT_FROM) -> Column:
    """``score <= approve_upto`` approves, ``score < reject_from`` reviews, else rejects.

    The null guard matters: without it a null score would fall through to
    reject.
    """
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score <= approve_upto, F.lit(credit.APPROVE))
            .when(score < reject_from, F.lit(credit.REVIEW))
            .otherwise(F.lit(credit.REJECT)))


def binarize_scores(score: Column, threshold: float) -> Column:
    """1 when ``score >= threshold`` (the cut itself predicts default), else 0."""
    return (score >= threshold).cast("int")


def confusion_counts(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """One row with tn, fp, fn, tp at ``score >= threshold`` (one aggregate)."""
    pred = binarize_scores(col(score), threshold) == 1
    pos = col(label) == 1
    return df.agg(F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
                  F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"))


def confusion_matrix(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """Four rows ``(actual, predicted, applicants)``, empty cells included."""
    c = confusion_counts(df, label, score, threshold)
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), col("tn").alias("applicants")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), col("fp").alias("applicants")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), col("fn").alias("applicants")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), col("tp").alias("applicants")),
    )).alias("cell")).select("cell.actual", "cell.predicted", "cell.applicants")


def ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def recall_precision(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """Recall and precision at the threshold; each is 0 when undefined."""
    c = confusion_counts(df, label, score, threshold)
    return c.select(F.lit(float(threshold)).alias("threshold"),
                    ratio_or_zero(col("tp"), col("tp") + col("fn")).alias("recall"),
                    ratio_or_zero(col("tp"), col("tp") + col("fp")).alias("precision"))


def threshold_sweep(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts, recall and precision per threshold, in one pass over the scores."""
    pos = col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = col(score) >= t
        aggs += [F.count_if(pos & pred).alias(f"tp{i}"), F.count_if(~pos & pred).alias(f"fp{i}"),
                 F.count_if(pos & ~pred).alias(f"fn{i}"), F.count_if(~pos & ~pred).alias(f"tn{i}")]
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(float(t)).alias("threshold"), col(f"tp{i}").alias("tp"), col(f"fp{i}").alias("fp"),
                      col(f"fn{i}").alias("fn"), col(f"tn{i}").alias("tn")) for i, t in enumerate(thresholds)]
    long = wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    return long.select("threshold", "tp", "fp", "fn", "tn",
                       ratio_or_zero(col("tp"), col("tp") + col("fn")).alias("recall"),
                       ratio_or_zero(col("tp"), col("tp") + col("fp")).alias("precision"))


def _score_histogram(df: DataFrame, label: str, score: str, groups: Sequence[str]) -> DataFrame:
    return df.where(col(score).isNotNull() & col(label).isNotNull()).select(
        *[col(g) for g in groups], col(score).alias("score"),
        (col(label) == 1).cast("long").alias("pos"), (col(label) != 1).cast("long").alias("neg"))


def roc_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, ties counted one half; null for one class.

    Per distinct score, each positive beats the negatives below it and ties
    with the negatives at it: ``sum(pos * (neg_below + neg_here / 2)) / (P * N)``.
    """
    groups = list(groups)
    cum = cumulative_totals(_score_histogram(df, label, score, groups), groups, "score", weights=["pos", "neg"])
    agg = cum.groupBy(*[col(g) for g in groups]).agg(
        F.sum(col("pos") * (col("cum_neg") - col("neg") / 2.0)).alias("_wins"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return agg.select(*[col(g) for g in groups],
                      F.when((col("positives") > 0) & (col("negatives") > 0),
                             col("_wins") / (col("positives").cast("double") * col("negatives")))
                      .alias("auc"),
                      F.coalesce(col("positives"), F.lit(0)).alias("positives"),
                      F.coalesce(col("negatives"), F.lit(0)).alias("negatives"))


def approx_roc_auc(df: DataFrame, label: str, score: str, bins: int = 1 << 16) -> DataFrame:
    """AUC from a fixed histogram of scores in [0, 1], without sorting.

    Scores in the same bin count as ties; the error is at most
    ``sum(pos_b * neg_b) / (2 * P * N)`` over bins, tiny for fine bins.
    """
    hist = (df.where(col(score).isNotNull() & col(label).isNotNull())
            .select(F.least(F.floor(col(score) * bins), F.lit(bins - 1)).cast("long").alias("bin"),
                    (col(label) == 1).cast("long").alias("pos"), (col(label) != 1).cast("long").alias("neg"))
            .groupBy("bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    cum = cumulative_totals(hist, [], "bin", weights=["pos", "neg"], pre_aggregated=True, buckets=8)
    return cum.agg(F.sum(col("pos") * (col("cum_neg") - col("neg") / 2.0)).alias("_wins"),
                   F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")).select(
        F.when((col("positives") > 0) & (col("negatives") > 0),
               col("_wins") / (col("positives").cast("double") * col("negatives"))).alias("auc"),
        F.coalesce(col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(col("negatives"), F.lit(0)).alias("negatives"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points thinned to the corners, led by ``(+inf, 0, 0)``.

    One candidate per distinct score, descending, with the counts of rows at
    or above it. The first and last candidates stay; another is dropped when
    its step from the previous candidate equals its step to the next one.
    """
    cum = cumulative_totals(_score_histogram(df, label, score, []), [], "score", weights=["pos", "neg"],
                            with_previous=True, store=True, keep_bucket=True)
    sums = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).collect()[0]
    points = cum.select(
        "score", "pos", "neg", "prev_pos", "prev_neg", BUCKET,
        F.lit(sums["P"] or 0).cast("long").alias("P"), F.lit(sums["N"] or 0).cast("long").alias("N"),
        (col("N") - col("cum_neg") + col("neg")).alias("fps"),
        (col("P") - col("cum_pos") + col("pos")).alias("tps"),
        ((col("cum_pos") + col("cum_neg")) == (col("P") + col("N"))).alias("highest"))
    kept = points.where(col("highest") | col("prev_pos").isNull()
                        | (col("pos") != col("prev_pos")) | (col("neg") != col("prev_neg")))
    body = number_from_top(kept, "score", "idx").select(
        col("idx").cast("int").alias("idx"), col("score").cast("double").alias("threshold"),
        F.try_divide(col("fps").cast("double"), col("N")).alias("fpr"),
        F.try_divide(col("tps").cast("double"), col("P")).alias("tpr"))
    head = df.sparkSession.range(1).select(F.lit(0).alias("idx"), F.lit(float("inf")).alias("threshold"),
                                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return head.unionByName(body)
