"""Exact evaluation metrics as grouped aggregations.

Every metric takes ``by`` columns, so one job evaluates many models, segments
or days at once.  Curves are built from one row per (group, distinct score):
the scored rows are first reduced to positive and negative counts per score
(map-side partial aggregation), and running totals over the distinct scores
use the range-split helper in :mod:`tidepool.operators.ordering`, so neither
a dominant group nor a dominant score value lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import safe_div, zero_div
from tidepool.operators.ordering import running_sums


def _counts(label: str, pred):
    y = F.col(label)
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & pred).alias("tp"),
        F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"),
        F.count_if((y == 0) & ~pred).alias("tn"),
    ]


def binary_metrics(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label",
                   threshold: float = 0.5) -> DataFrame:
    """n, accuracy, precision, recall and F1 at ``score > threshold``; empty denominators give 0."""
    pred = F.col(score) > F.lit(threshold)
    c = scored.groupBy(*by).agg(*_counts(label, pred))
    precision = zero_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = zero_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.select(*by, "n",
                     zero_div(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
                     precision.alias("precision"), recall.alias("recall"))
             .withColumn("f1", zero_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall"))))


def confusion_matrix(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label",
                     threshold: float = 0.5) -> DataFrame:
    """Counts per (actual, predicted) in {0,1}², zero cells included."""
    pred = (F.col(score) > F.lit(threshold)).cast("int")
    counts = scored.groupBy(*by, F.col(label).cast("int").alias("actual"), pred.alias("predicted")) \
                   .agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = scored.select(*by).distinct().select(*by, F.inline(cells))
    return (grid.join(counts, list(by) + ["actual", "predicted"], "left")
                .select(*by, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def classification_report(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label",
                          threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1, support, plus macro and support-weighted averages."""
    pred = F.col(score) > F.lit(threshold)
    c = scored.groupBy(*by).agg(*_counts(label, pred))
    p1 = zero_div("tp", F.col("tp") + F.col("fp"))
    r1 = zero_div("tp", F.col("tp") + F.col("fn"))
    p0 = zero_div("tn", F.col("tn") + F.col("fn"))
    r0 = zero_div("tn", F.col("tn") + F.col("fp"))
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    per = c.select(*by, p0.alias("p0"), r0.alias("r0"), s0.alias("s0"), p1.alias("p1"), r1.alias("r1"),
                   s1.alias("s1"))
    per = per.withColumn("f0", zero_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))) \
             .withColumn("f1", zero_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
    tot = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return zero_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), tot)

    rows = F.array(
        F.struct(F.lit("0").alias("class"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").cast("bigint").alias("support")),
        F.struct(F.lit("1").alias("class"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1").alias("f1"), F.col("s1").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"), ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
                 tot.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), wavg("p0", "p1").alias("precision"),
                 wavg("r0", "r1").alias("recall"), wavg("f0", "f1").alias("f1"), tot.cast("bigint").alias("support")),
    )
    return per.select(*by, F.inline(rows))


def score_points(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label") -> DataFrame:
    """One row per group and distinct score t (descending order of t), with
    pos / neg at t, cum_pos / cum_neg at scores >= t, and group totals P / N."""
    by = list(by)
    if not by:
        raise ValueError("score_points needs at least one group column")
    pts = scored.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cum = running_sums(pts, by, ["threshold"], ["pos", "neg"], descending=True)
    totals = pts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, by, "left")


def roc_curve(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label") -> DataFrame:
    """(fpr, tpr) at every distinct score, plus the (0, 0) point with a null threshold."""
    by = list(by)
    pts = score_points(scored, by, score, label)
    curve = pts.select(*by, "threshold", safe_div("cum_neg", "N").alias("fpr"), safe_div("cum_pos", "P").alias("tpr"))
    groups = pts.select(*by, "P", "N").distinct()
    origin = groups.select(*by, F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return curve.unionByName(origin)


def pr_curve(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score."""
    pts = score_points(scored, by, score, label)
    return pts.select(*by, "threshold",
                      safe_div("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                      safe_div("cum_pos", "P").alias("recall"))


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label",
            with_n: bool = True) -> DataFrame:
    """P(random positive outscores random negative), ties counting one half; null if one class is absent."""
    pts = score_points(scored, by, score, label)
    below = F.col("N") - F.col("cum_neg")
    agg = pts.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P") * F.col("N")))
    cols = [*by]
    if with_n:
        cols.append((F.col("P") + F.col("N")).cast("bigint").alias("n"))
    return agg.select(*cols, auc.alias("roc_auc"))


def average_precision(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label") -> DataFrame:
    """Step sum over distinct thresholds of Δrecall × precision; null without positives."""
    pts = score_points(scored, by, score, label)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    agg = pts.groupBy(*by).agg(F.sum(F.when(F.col("P") > 0, term)).alias("ap"), F.first("P").alias("P"))
    return agg.select(*by, F.when(F.col("P") > 0, F.coalesce("ap", F.lit(0.0))).alias("average_precision"))


def log_loss(scored: DataFrame, by: Sequence[str], score: str = "prob", label: str = "label",
             eps: float = 1e-15, gamma: float = 1.5, alpha: float = 0.25) -> DataFrame:
    """Mean binary cross-entropy, and mean focal loss (γ, α) of clipped probabilities."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    bce = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    q = F.when(y == 1, p).otherwise(1 - p)
    a = F.when(y == 1, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    focal = bce * a * F.pow(1 - q, F.lit(gamma))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(bce).alias("log_loss"),
                                   F.avg(focal).alias("focal_loss"))


def regression_metrics(scored: DataFrame, by: Sequence[str], pred: str = "prediction", y: str = "y") -> DataFrame:
    """n, MAE, MSE and R² (null when y has no spread)."""
    err = F.col(pred) - F.col(y)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("_vy"))
    sst = F.col("_vy") * F.col("n")
    return agg.select(*by, "n", "mae", "mse",
                      F.when(sst > 0, 1 - (F.col("mse") * F.col("n")) / sst).alias("r2"))
