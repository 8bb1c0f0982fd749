"""Evaluation of logged model scores: the request log joined to the true outcomes.

The request log holds retried requests as exact repeats; each job keeps one
line per request id (a shuffle on request_id), joins the outcome tables on
their keys, and reduces everything with grouped aggregates per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import safe_div, utc_date, zero_div
from tidepool.operators import metrics as M
from tidepool.sources.tables import read_table

GROUP = ["endpoint", "model_version"]
# Shell-type classes in the order of the logged probability arrays.
SHELL_CLASSES = ["F", "I", "M"]


def unique_requests(predictions: DataFrame) -> DataFrame:
    """One line per request id (repeated lines with one id are copies)."""
    return predictions.dropDuplicates(["request_id"])


def binary_scored_rows(predictions: DataFrame, subscribers: DataFrame, applications: DataFrame) -> DataFrame:
    """Logged churn and credit probabilities with their true 0/1 outcome.

    Churn outcomes come from the subscriber table (yes / no, trimmed, any
    case; anything else has no label), credit outcomes from the applications'
    target.  Rows without a label are dropped.
    """
    ok = predictions.where((F.col("status") == 200) & F.col("endpoint").isin("churn", "credit")
                           & F.col("prob").isNotNull())
    ok = unique_requests(ok.select("request_id", "endpoint", "model_version", "user_id", "sk_id_curr",
                                   "prob", "received_at"))
    churn_norm = F.lower(F.trim(F.col("churn")))
    # One outcome table keyed by (endpoint, entity id): the log is scanned once
    # and joined once, whatever the mix of endpoints.
    churn_labels = subscribers.select(
        F.lit("churn").alias("endpoint"), F.col("user_id").alias("entity_id"),
        F.when(churn_norm == "yes", 1).when(churn_norm == "no", 0).alias("label"))
    credit_labels = applications.select(F.lit("credit").alias("endpoint"), F.col("sk_id_curr").alias("entity_id"),
                                        F.col("target").cast("int").alias("label"))
    labels = churn_labels.unionByName(credit_labels).where(F.col("label").isNotNull())
    entity = F.when(F.col("endpoint") == "churn", F.col("user_id")).otherwise(F.col("sk_id_curr"))
    rows = ok.withColumn("entity_id", entity).join(labels, ["endpoint", "entity_id"])
    return rows.select("request_id", "endpoint", "model_version", "user_id", "sk_id_curr", "prob", "received_at",
                       "label")


def _binary(spark: SparkSession, root: str) -> DataFrame:
    return binary_scored_rows(read_table(spark, root, "predictions"), read_table(spark, root, "subscribers"),
                              read_table(spark, root, "applications"))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of logged churn and credit scores per model."""
    return M.binary_metrics(_binary(spark, root), GROUP)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted class counts per model, zero cells included."""
    return M.confusion_matrix(_binary(spark, root), GROUP)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return M.classification_report(_binary(spark, root), GROUP)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct logged score, per model."""
    return M.roc_curve(_binary(spark, root), GROUP)


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct logged score, per model."""
    return M.pr_curve(_binary(spark, root), GROUP)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve (ties count a half), per model."""
    return M.roc_auc(_binary(spark, root), GROUP)


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision as a step sum over distinct thresholds, per model."""
    return M.average_precision(_binary(spark, root), GROUP)


def log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy and focal loss of logged scores, per model."""
    return M.log_loss(_binary(spark, root), GROUP)


def daily_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per model and UTC day: volume, positive rate, mean score and ROC AUC."""
    scored = _binary(spark, root).withColumn("day", utc_date("received_at"))
    by = GROUP + ["day"]
    base = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("positive_rate"),
                                   F.avg("prob").alias("mean_prob"))
    auc = M.roc_auc(scored, by, with_n=False)
    return base.join(auc, by, "left")


def custom_metric(spark: SparkSession, root: str, metric=None, name: str = "brier_score",
                  higher_is_better: bool = False) -> DataFrame:
    """A caller's aggregate metric per model over the logged binary scores.

    ``metric`` is a function returning an aggregate ``Column`` from the
    score and label columns (so it runs JVM-side with partial aggregation);
    the default is the Brier score, mean squared error of the probability.
    """
    if metric is None:
        def metric(score, label):
            return F.avg((score - label) * (score - label))
    scored = _binary(spark, root)
    return scored.groupBy(*GROUP).agg(metric(F.col("prob"), F.col("label").cast("double")).alias("value")) \
                 .select(*GROUP, F.lit(name).alias("metric"), "value",
                         F.lit(higher_is_better).alias("higher_is_better"))


# --- shell-type (three-class) scores ---

def shell_type_scored_rows(predictions: DataFrame, shells: DataFrame) -> DataFrame:
    """Logged F/I/M probability arrays with the true type (exact F, I or M) and the predicted class."""
    ok = predictions.where((F.col("status") == 200) & (F.col("endpoint") == "shell_type")
                           & F.col("probs").isNotNull())
    ok = unique_requests(ok.select("request_id", "model_version", "shell_id", "probs"))
    names = F.array(*[F.lit(c) for c in SHELL_CLASSES])
    truth = shells.select("shell_id", F.col("type").alias("label")).where(F.col("label").isin(*SHELL_CLASSES))
    rows = ok.join(truth, "shell_id")
    best = F.array_position(F.col("probs"), F.array_max("probs"))
    return rows.select("request_id", "model_version", "probs", "label",
                       F.element_at(names, best.cast("int")).alias("predicted"))


def _shell_scored(spark: SparkSession, root: str) -> DataFrame:
    return shell_type_scored_rows(read_table(spark, root, "predictions"), read_table(spark, root, "shells"))


def multiclass_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 over F, I, M per model."""
    s = _shell_scored(spark, root)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("hits")]
    for c in SHELL_CLASSES:
        aggs += [F.count_if((F.col("label") == c) & (F.col("predicted") == c)).alias(f"tp_{c}"),
                 F.count_if(F.col("predicted") == c).alias(f"pp_{c}"),
                 F.count_if(F.col("label") == c).alias(f"ap_{c}")]
    a = s.groupBy("model_version").agg(*aggs)
    prec = [zero_div(f"tp_{c}", f"pp_{c}") for c in SHELL_CLASSES]
    rec = [zero_div(f"tp_{c}", f"ap_{c}") for c in SHELL_CLASSES]
    f1 = [zero_div(2 * p * r, p + r) for p, r in zip(prec, rec)]
    k = float(len(SHELL_CLASSES))
    return a.select("model_version", "n", (F.col("hits") / F.col("n")).alias("accuracy"),
                    (sum(prec) / k).alias("macro_precision"), (sum(rec) / k).alias("macro_recall"),
                    (sum(f1) / k).alias("macro_f1"))


def _class_pairs(s: DataFrame) -> DataFrame:
    """Each scored row once per class: the class's probability, and whether the class is the true one."""
    names = F.array(*[F.lit(c) for c in SHELL_CLASSES])
    pairs = s.select("model_version", F.col("label").alias("truth"), F.posexplode("probs").alias("pos", "prob")) \
        .where(F.col("pos") < len(SHELL_CLASSES)).withColumn("class", F.element_at(names, F.col("pos") + 1))
    return pairs.select("model_version", "class", "prob", (F.col("truth") == F.col("class")).cast("int").alias("label"))


def one_vs_rest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per class, ROC AUC and average precision of its probability against the rest, plus their mean."""
    s = _shell_scored(spark, root)
    pairs = _class_pairs(s.select("request_id", "model_version", "label", "probs"))
    by = ["model_version", "class"]
    per = M.roc_auc(pairs, by, with_n=False).join(M.average_precision(pairs, by), by)
    macro = per.groupBy("model_version").agg(F.avg("roc_auc").alias("roc_auc"),
                                             F.avg("average_precision").alias("average_precision")) \
               .select("model_version", F.lit("macro").alias("class"), "roc_auc", "average_precision")
    return per.unionByName(macro)


def micro_average_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All (row, class) pairs pooled as one binary problem: ROC AUC and average precision."""
    s = _shell_scored(spark, root)
    pairs = _class_pairs(s.select("request_id", "model_version", "label", "probs"))
    by = ["model_version"]
    auc = M.roc_auc(pairs, by).withColumnRenamed("n", "pairs").withColumnRenamed("roc_auc", "micro_roc_auc")
    ap = M.average_precision(pairs, by).withColumnRenamed("average_precision", "micro_average_precision")
    return auc.join(ap, by)


def label_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Logged F/I/M probability arrays as class-name maps, with the earliest arg-max class."""
    p = read_table(spark, root, "predictions")
    p = unique_requests(p.where((F.col("endpoint") == "shell_type") & F.col("probs").isNotNull())
                        .select("request_id", "probs"))
    names = F.array(*[F.lit(c) for c in SHELL_CLASSES])
    values = F.array(*[F.try_element_at(F.col("probs"), F.lit(i + 1)) for i in range(len(SHELL_CLASSES))])
    best = F.array_position(F.col("probs"), F.array_max("probs")).cast("int")
    return p.select("request_id", F.map_from_arrays(names, values).alias("class_probs"),
                    F.try_element_at(names, best).alias("predicted"))


# --- shell-weight (regression) scores ---

def regression_scored_rows(predictions: DataFrame, shells: DataFrame) -> DataFrame:
    ok = predictions.where((F.col("status") == 200) & (F.col("endpoint") == "shell_weight")
                           & F.col("prediction").isNotNull())
    ok = unique_requests(ok.select("request_id", "model_version", "shell_id", "prediction"))
    truth = shells.select("shell_id", F.col("shell_weight").alias("y"), "rings").where(F.col("y").isNotNull())
    return ok.join(truth, "shell_id")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE and R² of logged shell-weight predictions per model."""
    s = regression_scored_rows(read_table(spark, root, "predictions"), read_table(spark, root, "shells"))
    return M.regression_metrics(s, ["model_version"])


def regression_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Large-ring against small-ring shells: mean prediction, bias, MAE, MSE and their gaps."""
    s = regression_scored_rows(read_table(spark, root, "predictions"), read_table(spark, root, "shells")) \
        .where(F.col("rings").isNotNull()) \
        .withColumn("grp", F.when(F.col("rings") > 10, "Large").otherwise("Small"))
    err = F.col("prediction") - F.col("y")
    per = s.groupBy("model_version", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean_prediction"), F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))
    measures = ["mean_prediction", "bias", "mae", "mse"]
    wide = per.groupBy("model_version").agg(
        *[F.max(F.when(F.col("grp") == "Large", F.col(m))).alias(f"L_{m}") for m in measures],
        *[F.max(F.when(F.col("grp") == "Small", F.col(m))).alias(f"S_{m}") for m in measures])
    gap = wide.select("model_version", F.lit("gap").alias("grp"), F.lit(None).cast("bigint").alias("n"),
                      *[(F.col(f"L_{m}") - F.col(f"S_{m}")).alias(m) for m in measures])
    return per.unionByName(gap)


def classification_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Credit scores by gender (M privileged) and degree holding: selection rate, TPR, FPR, precision."""
    apps = read_table(spark, root, "applications")
    scored = binary_scored_rows(read_table(spark, root, "predictions"), read_table(spark, root, "subscribers"),
                                apps).where(F.col("endpoint") == "credit")
    attrs = apps.select("sk_id_curr", "code_gender", "name_education_type")
    rows = scored.join(attrs, "sk_id_curr")
    gender = F.when(F.col("code_gender") == "M", "privileged").when(F.col("code_gender") == "F", "unprivileged")
    degree = F.when(F.col("name_education_type") == "Degree", "privileged").otherwise("unprivileged")
    long = rows.select("model_version", "label", (F.col("prob") > 0.5).cast("int").alias("pred"),
                       F.inline(F.array(F.struct(F.lit("code_gender").alias("attribute"), gender.alias("side")),
                                        F.struct(F.lit("degree").alias("attribute"), degree.alias("side"))))) \
               .where(F.col("side").isNotNull())
    y, p = F.col("label"), F.col("pred")
    per = long.groupBy("model_version", "attribute", "side").agg(
        F.avg(p).alias("selection_rate"),
        safe_div(F.count_if((y == 1) & (p == 1)), F.count_if(y == 1)).alias("tpr"),
        safe_div(F.count_if((y == 0) & (p == 1)), F.count_if(y == 0)).alias("fpr"),
        safe_div(F.count_if((y == 1) & (p == 1)), F.count_if(p == 1)).alias("precision"))
    measures = ["selection_rate", "tpr", "fpr", "precision"]
    meas = per.select("model_version", "attribute", "side",
                      F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                                         for m in measures])))
    wide = meas.groupBy("model_version", "attribute", "measure").agg(
        F.max(F.when(F.col("side") == "privileged", F.col("v"))).alias("privileged"),
        F.max(F.when(F.col("side") == "unprivileged", F.col("v"))).alias("unprivileged"))
    return wide.select("model_version", "attribute", "measure", "privileged", "unprivileged",
                       (F.col("unprivileged") - F.col("privileged")).alias("difference"),
                       safe_div("unprivileged", "privileged").alias("ratio"))


def execution_dates(spark: SparkSession, root: str) -> DataFrame:
    """For each logged request time, the nightly job's execution date (UTC date of t - 25 h) and data date."""
    p = read_table(spark, root, "predictions").select("received_at").distinct()
    ex = utc_date(F.col("received_at") - F.expr("INTERVAL 25 HOURS"))
    return p.select("received_at", ex.alias("execution_date"), F.date_sub(ex, 1).alias("data_date"))



def calibration_table(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Reliability of logged churn and credit scores per model: for ten equal-width probability bins,
    the number of rows, mean predicted probability and observed positive rate."""
    s = _binary(spark, root)
    b = F.least(F.floor(F.col("prob") * bins).cast("int") + 1, F.lit(bins))
    return s.groupBy(*GROUP, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("prob").alias("mean_prob"), F.avg("label").alias("positive_rate"))


def latency_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per endpoint, model version and UTC day: request count and approximate p50, p90 and p99 latency.

    ``percentile_approx`` keeps a bounded sketch per group, so a day with a
    huge share of the traffic costs no more memory than any other.
    """
    p = unique_requests(read_table(spark, root, "predictions").select(
        "request_id", "endpoint", "model_version", "received_at", "latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("endpoint", "model_version", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("q")) \
        .select("endpoint", "model_version", "day", "requests", F.col("q")[0].alias("p50_ms"),
                F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))

# --- SQL statements of the same results, for DuckDB over the same tables ---

SCORED_ROWS_SQL = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM predictions
    WHERE status = 200 AND endpoint IN ('churn', 'credit') AND prob IS NOT NULL) WHERE rn = 1),
lab AS (SELECT user_id, CASE lower(trim(churn)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM subscribers),
scored AS (
  SELECT p.endpoint, p.model_version, p.prob, p.received_at, p.sk_id_curr, lab.label
  FROM p JOIN lab ON p.user_id = lab.user_id WHERE p.endpoint = 'churn' AND lab.label IS NOT NULL
  UNION ALL
  SELECT p.endpoint, p.model_version, p.prob, p.received_at, p.sk_id_curr, a.target AS label
  FROM p JOIN applications a ON p.sk_id_curr = a.sk_id_curr WHERE p.endpoint = 'credit' AND a.target IS NOT NULL)
"""

BINARY_METRICS_SQL = SCORED_ROWS_SQL + """
, c AS (SELECT endpoint, model_version, count(*) AS n,
   count(*) FILTER (WHERE label = 1 AND prob > 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND prob > 0.5) AS fp,
   count(*) FILTER (WHERE label = 1 AND NOT prob > 0.5) AS fn, count(*) FILTER (WHERE label = 0 AND NOT prob > 0.5) AS tn
   FROM scored GROUP BY ALL),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
   CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT endpoint, model_version, n, (tp + tn) / n AS accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

CONFUSION_MATRIX_SQL = SCORED_ROWS_SQL + """
, g AS (SELECT DISTINCT endpoint, model_version FROM scored),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT g.endpoint, g.model_version, cells.actual, cells.predicted,
  (SELECT count(*) FROM scored s WHERE s.endpoint = g.endpoint AND s.model_version = g.model_version
     AND s.label = cells.actual AND (CASE WHEN s.prob > 0.5 THEN 1 ELSE 0 END) = cells.predicted) AS n
FROM g, cells
"""

CLASSIFICATION_REPORT_SQL = SCORED_ROWS_SQL + """
, c AS (SELECT endpoint, model_version,
   count(*) FILTER (WHERE label = 1 AND prob > 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND prob > 0.5) AS fp,
   count(*) FILTER (WHERE label = 1 AND NOT prob > 0.5) AS fn, count(*) FILTER (WHERE label = 0 AND NOT prob > 0.5) AS tn
   FROM scored GROUP BY ALL),
per AS (
  SELECT endpoint, model_version, '1' AS class, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall, tp + fn AS support FROM c
  UNION ALL
  SELECT endpoint, model_version, '0', CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END, tn + fp FROM c),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM per)
SELECT endpoint, model_version, class, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL
SELECT endpoint, model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f GROUP BY ALL
UNION ALL
SELECT endpoint, model_version, 'weighted avg', CASE WHEN sum(support) = 0 THEN 0 ELSE sum(precision * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0 ELSE sum(recall * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0 ELSE sum(f1 * support) / sum(support) END, sum(support)::BIGINT FROM f GROUP BY ALL
"""

_POINTS_SQL = """
, pts AS (SELECT endpoint, model_version, prob AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
          count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
          sum(pos) OVER (PARTITION BY endpoint, model_version) AS P, sum(neg) OVER (PARTITION BY endpoint, model_version) AS N
        FROM pts WINDOW w AS (PARTITION BY endpoint, model_version ORDER BY threshold DESC))
"""

ROC_CURVE_SQL = SCORED_ROWS_SQL + _POINTS_SQL + """
SELECT endpoint, model_version, threshold, CASE WHEN N > 0 THEN cum_neg / N END AS fpr,
  CASE WHEN P > 0 THEN cum_pos / P END AS tpr FROM cum
UNION ALL
SELECT DISTINCT endpoint, model_version, NULL::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM cum
"""

PR_CURVE_SQL = SCORED_ROWS_SQL + _POINTS_SQL + """
SELECT endpoint, model_version, threshold, cum_pos / (cum_pos + cum_neg) AS precision,
  CASE WHEN P > 0 THEN cum_pos / P END AS recall FROM cum
"""

ROC_AUC_SQL = SCORED_ROWS_SQL + """
, r AS (SELECT endpoint, model_version, label,
          rank() OVER (PARTITION BY endpoint, model_version ORDER BY prob)
          + (count(*) OVER (PARTITION BY endpoint, model_version, prob) - 1) / 2.0 AS rnk FROM scored)
SELECT endpoint, model_version, count(*) AS n,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
    (sum(rnk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS roc_auc
FROM r GROUP BY ALL
"""

AVERAGE_PRECISION_SQL = SCORED_ROWS_SQL + _POINTS_SQL + """
SELECT endpoint, model_version,
  CASE WHEN max(P) > 0 THEN sum(pos / P * cum_pos / (cum_pos + cum_neg)) END AS average_precision
FROM cum GROUP BY ALL
"""

LOG_LOSS_SQL = SCORED_ROWS_SQL + """
, c AS (SELECT *, least(greatest(prob, 1e-15), 1 - 1e-15) AS p FROM scored),
b AS (SELECT *, -(label * ln(p) + (1 - label) * ln(1 - p)) AS bce,
        CASE WHEN label = 1 THEN p ELSE 1 - p END AS q, CASE WHEN label = 1 THEN 0.25 ELSE 0.75 END AS a FROM c)
SELECT endpoint, model_version, count(*) AS n, avg(bce) AS log_loss, avg(bce * a * pow(1 - q, 1.5)) AS focal_loss
FROM b GROUP BY ALL
"""

DAILY_MODEL_QUALITY_SQL = SCORED_ROWS_SQL + """
, d AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM scored),
r AS (SELECT *, rank() OVER (PARTITION BY endpoint, model_version, day ORDER BY prob)
          + (count(*) OVER (PARTITION BY endpoint, model_version, day, prob) - 1) / 2.0 AS rnk FROM d)
SELECT endpoint, model_version, day, count(*) AS n, avg(label) AS positive_rate, avg(prob) AS mean_prob,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
    (sum(rnk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS roc_auc
FROM r GROUP BY ALL
"""

SHELL_SCORED_SQL = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM predictions
    WHERE status = 200 AND endpoint = 'shell_type' AND probs IS NOT NULL) WHERE rn = 1),
scored AS (
  SELECT p.request_id, p.model_version, p.probs, s.type AS label,
    ['F', 'I', 'M'][list_position(p.probs, list_max(p.probs))] AS predicted
  FROM p JOIN shells s ON p.shell_id = s.shell_id WHERE s.type IN ('F', 'I', 'M'))
"""

MULTICLASS_METRICS_SQL = SHELL_SCORED_SQL + """
, k AS (SELECT * FROM (VALUES ('F'), ('I'), ('M')) t(c)),
per AS (SELECT model_version, c,
   count(*) FILTER (WHERE label = c AND predicted = c) AS tp, count(*) FILTER (WHERE predicted = c) AS pp,
   count(*) FILTER (WHERE label = c) AS ap FROM scored, k GROUP BY ALL),
m AS (SELECT *, CASE WHEN pp = 0 THEN 0 ELSE tp / pp END AS pr, CASE WHEN ap = 0 THEN 0 ELSE tp / ap END AS rc FROM per),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m),
tot AS (SELECT model_version, count(*) AS n, avg(CASE WHEN label = predicted THEN 1 ELSE 0 END) AS accuracy
        FROM scored GROUP BY ALL)
SELECT tot.model_version, n, accuracy, avg(pr) AS macro_precision, avg(rc) AS macro_recall, avg(f1) AS macro_f1
FROM tot JOIN f USING (model_version) GROUP BY tot.model_version, n, accuracy
"""

_CLASS_PAIRS_SQL = """
, pairs AS (SELECT model_version, ['F', 'I', 'M'][i] AS class, probs[i] AS prob,
   CASE WHEN label = ['F', 'I', 'M'][i] THEN 1 ELSE 0 END AS label
   FROM scored, range(1, 4) t(i))
"""

ONE_VS_REST_METRICS_SQL = SHELL_SCORED_SQL + _CLASS_PAIRS_SQL + """
, r AS (SELECT *, rank() OVER (PARTITION BY model_version, class ORDER BY prob)
          + (count(*) OVER (PARTITION BY model_version, class, prob) - 1) / 2.0 AS rnk FROM pairs),
auc AS (SELECT model_version, class,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
    (sum(rnk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS roc_auc FROM r GROUP BY ALL),
pts AS (SELECT model_version, class, prob AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n_all
        FROM pairs GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(n_all) OVER w AS cum_all,
          sum(pos) OVER (PARTITION BY model_version, class) AS P
        FROM pts WINDOW w AS (PARTITION BY model_version, class ORDER BY t DESC)),
ap AS (SELECT model_version, class, CASE WHEN max(P) > 0 THEN sum(pos / P * cum_pos / cum_all) END AS average_precision
       FROM cum GROUP BY ALL),
per AS (SELECT * FROM auc JOIN ap USING (model_version, class))
SELECT model_version, class, roc_auc, average_precision FROM per
UNION ALL
SELECT model_version, 'macro', avg(roc_auc), avg(average_precision) FROM per GROUP BY ALL
"""

MICRO_AVERAGE_METRICS_SQL = SHELL_SCORED_SQL + _CLASS_PAIRS_SQL + """
, r AS (SELECT *, rank() OVER (PARTITION BY model_version ORDER BY prob)
          + (count(*) OVER (PARTITION BY model_version, prob) - 1) / 2.0 AS rnk FROM pairs),
auc AS (SELECT model_version, count(*) AS pairs,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
    (sum(rnk) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0)) END AS micro_roc_auc FROM r GROUP BY ALL),
pts AS (SELECT model_version, prob AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n_all FROM pairs GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(n_all) OVER w AS cum_all, sum(pos) OVER (PARTITION BY model_version) AS P
        FROM pts WINDOW w AS (PARTITION BY model_version ORDER BY t DESC)),
ap AS (SELECT model_version, CASE WHEN max(P) > 0 THEN sum(pos / P * cum_pos / cum_all) END AS micro_average_precision
       FROM cum GROUP BY ALL)
SELECT * FROM auc JOIN ap USING (model_version)
"""

REGRESSION_ROWS_SQL = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM predictions
    WHERE status = 200 AND endpoint = 'shell_weight' AND prediction IS NOT NULL) WHERE rn = 1),
r AS (SELECT p.model_version, p.prediction, s.shell_weight AS y, s.rings FROM p JOIN shells s ON p.shell_id = s.shell_id
      WHERE s.shell_weight IS NOT NULL)
"""

REGRESSION_METRICS_SQL = REGRESSION_ROWS_SQL + """
SELECT model_version, count(*) AS n, avg(abs(prediction - y)) AS mae, avg((prediction - y) ^ 2) AS mse,
  CASE WHEN sum((y - (SELECT avg(y) FROM r r2 WHERE r2.model_version = r.model_version)) ^ 2) > 0 THEN
    1 - sum((prediction - y) ^ 2) / sum((y - (SELECT avg(y) FROM r r2 WHERE r2.model_version = r.model_version)) ^ 2) END AS r2
FROM r GROUP BY model_version
"""

REGRESSION_FAIRNESS_SQL = REGRESSION_ROWS_SQL + """
, g AS (SELECT model_version, CASE WHEN rings > 10 THEN 'Large' ELSE 'Small' END AS grp, count(*) AS n,
   avg(prediction) AS mean_prediction, avg(prediction - y) AS bias, avg(abs(prediction - y)) AS mae,
   avg((prediction - y) ^ 2) AS mse FROM r WHERE rings IS NOT NULL GROUP BY ALL)
SELECT * FROM g
UNION ALL
SELECT model_version, 'gap', NULL,
  max(mean_prediction) FILTER (WHERE grp = 'Large') - max(mean_prediction) FILTER (WHERE grp = 'Small'),
  max(bias) FILTER (WHERE grp = 'Large') - max(bias) FILTER (WHERE grp = 'Small'),
  max(mae) FILTER (WHERE grp = 'Large') - max(mae) FILTER (WHERE grp = 'Small'),
  max(mse) FILTER (WHERE grp = 'Large') - max(mse) FILTER (WHERE grp = 'Small')
FROM g GROUP BY model_version
"""

CLASSIFICATION_FAIRNESS_SQL = SCORED_ROWS_SQL + """
, rows AS (SELECT s.model_version, s.label, CASE WHEN s.prob > 0.5 THEN 1 ELSE 0 END AS pred, a.code_gender,
             a.name_education_type FROM scored s JOIN applications a ON s.sk_id_curr = a.sk_id_curr
           WHERE s.endpoint = 'credit'),
long AS (
  SELECT model_version, label, pred, 'code_gender' AS attribute,
    CASE code_gender WHEN 'M' THEN 'privileged' WHEN 'F' THEN 'unprivileged' END AS side FROM rows
  UNION ALL
  SELECT model_version, label, pred, 'degree',
    CASE WHEN name_education_type = 'Degree' THEN 'privileged' ELSE 'unprivileged' END FROM rows),
per AS (SELECT model_version, attribute, side, avg(pred) AS selection_rate,
   count(*) FILTER (WHERE label = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE label = 1), 0) AS tpr,
   count(*) FILTER (WHERE label = 0 AND pred = 1) / nullif(count(*) FILTER (WHERE label = 0), 0) AS fpr,
   count(*) FILTER (WHERE label = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE pred = 1), 0) AS precision
   FROM long WHERE side IS NOT NULL GROUP BY ALL),
m AS (UNPIVOT per ON selection_rate, tpr, fpr, precision INTO NAME measure VALUE v),
w AS (SELECT model_version, attribute, measure, max(v) FILTER (WHERE side = 'privileged') AS privileged,
        max(v) FILTER (WHERE side = 'unprivileged') AS unprivileged FROM m GROUP BY ALL)
SELECT *, unprivileged - privileged AS difference, unprivileged / nullif(privileged, 0) AS ratio FROM w
"""

EXECUTION_DATES_SQL = """
SELECT DISTINCT received_at, CAST(timezone('UTC', received_at - INTERVAL 25 HOUR) AS DATE) AS execution_date,
  CAST(timezone('UTC', received_at - INTERVAL 25 HOUR) AS DATE) - 1 AS data_date FROM predictions
"""

LABEL_PROBABILITIES_SQL = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM predictions
    WHERE endpoint = 'shell_type' AND probs IS NOT NULL) WHERE rn = 1)
SELECT request_id, MAP(['F', 'I', 'M'], [probs[1], probs[2], probs[3]]) AS class_probs,
  ['F', 'I', 'M'][list_position(probs, list_max(probs))] AS predicted FROM p
"""

CALIBRATION_TABLE_SQL = SCORED_ROWS_SQL + """
SELECT endpoint, model_version, least(floor(prob * 10)::INTEGER + 1, 10) AS bin, count(*) AS n,
  avg(prob) AS mean_prob, avg(label) AS positive_rate
FROM scored GROUP BY ALL
"""
