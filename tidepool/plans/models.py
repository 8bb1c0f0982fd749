"""Model fitting, evaluation and scoring with MLlib.

Every model is a ``PipelineModel`` saved with its ordered feature names (and
class labels where it has them) — the contract between training, batch
scoring and stream scoring.  Metrics come from the exact evaluation
operators, not from sampling.
"""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import is_yes
from tidepool.operators import metrics as M
from tidepool.operators.reshape import to_long
from tidepool.operators.sampling import holdout_split, train_and_test
from tidepool.plans.churn import MODEL_FEATURES, churn_feature_table
from tidepool.plans.monitoring import SHELL_REQUEST_FIELDS, parse_bodies, shell_requests, value_histograms
from tidepool.session import cut_lineage, output_path, shared_dir
from tidepool.sources.files import write_csv, write_parquet
from tidepool.sources.tables import read_table, tables_version

SHELL_MEASURES = ["longest_shell", "diameter", "height", "whole_weight", "shucked_weight", "viscera_weight",
                  "shell_weight"]
SHELL_TYPES = ["F", "I", "M"]
SHELL_COLUMNS = ["shell_id", "type"] + SHELL_MEASURES + ["rings"]


# --- bundles and run history ---

def model_path(spark: SparkSession, name: str, root: str) -> str:
    """Where the bundle of model ``name`` trained on the tables of ``root`` lives; replaced tables get a new one."""
    return f"{shared_dir(spark).rstrip('/')}/tidepool-models/{name}-{tables_version(spark, root)}"


def save_bundle(model: PipelineModel, features: list[str], path: str, labels: list[str] | None = None,
                params: dict | None = None) -> str:
    """Save the fitted pipeline with its ordered feature names, labels and parameters."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(f"{path}/model")
    meta = {"features": features, "labels": labels or [], "params": params or {}}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    return path


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    return model, meta


def bundle_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.json(f"{path}/meta").first()
        return True
    except Exception:
        return False


def record_run(spark: SparkSession, job: str, params: dict, metrics: DataFrame | None = None) -> str:
    """Append parameters and metric rows to the shared run-history table (partitioned by run_id)."""
    run_id = f"{job}-{uuid.uuid4().hex[:12]}"
    path = f"{shared_dir(spark).rstrip('/')}/tidepool-runs"
    rows = [(run_id, 0, f"param.{k}", None, str(v)) for k, v in params.items()]
    df = spark.createDataFrame(rows, "run_id string, step int, metric string, value double, text string")
    if metrics is not None:
        df = df.unionByName(metrics.select(F.lit(run_id).alias("run_id"), F.lit(0).alias("step"), "metric",
                                           F.col("value").cast("double").alias("value"),
                                           F.lit(None).cast("string").alias("text")))
    df.write.mode("append").partitionBy("run_id").parquet(path)
    return run_id


def positive_probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("prob", vector_to_array("probability")[1])


def binary_report(scored: DataFrame, with_ap: bool = True) -> DataFrame:
    """accuracy, precision, recall, f1, roc_auc (and average_precision) as (metric, value) rows."""
    g = scored.withColumn("_g", F.lit(1))
    bm = M.binary_metrics(g, ["_g"]).first()
    auc = M.roc_auc(g, ["_g"]).first()["roc_auc"]
    rows = [("accuracy", bm["accuracy"]), ("precision", bm["precision"]), ("recall", bm["recall"]),
            ("f1", bm["f1"]), ("roc_auc", auc)]
    if with_ap:
        rows.append(("average_precision", M.average_precision(g, ["_g"]).first()["average_precision"]))
    return scored.sparkSession.createDataFrame(rows, "metric string, value double")


# --- churn ---

CHURN_PARAMS = {"maxIter": 100, "stepSize": 0.05, "maxDepth": 4, "seed": 42}


def churn_pipeline(params: dict = CHURN_PARAMS) -> Pipeline:
    """Assembler over the 66 features in model order, then boosted trees.

    Ten leaves is approximated by depth ceil(log2(10)) = 4.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="churn", **params),
    ])


def churn_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit the churn classifier, evaluate on a held-out fifth, save bundle, history and baselines."""
    subs = read_table(spark, root, "subscribers")
    wide = churn_feature_table(subs, read_table(spark, root, "calls"))
    data = holdout_split(wide, "user_id").persist()
    train, test = train_and_test(data)
    model = churn_pipeline().fit(train)
    scored = positive_probability(model.transform(test)).select("user_id", "prob", F.col("churn").alias("label"))
    scored = scored.persist()
    report = binary_report(scored)
    n_train, n_test = train.count(), test.count()
    path = save_bundle(model, MODEL_FEATURES, model_path(spark, "churn", root), ["no", "yes"], CHURN_PARAMS)
    record_run(spark, "churn_model_training", {**CHURN_PARAMS, "bundle": path}, report)
    # training-time distributions of every feature and of the score
    values = to_long(positive_probability(model.transform(train)), "user_id", [*MODEL_FEATURES, "prob"])
    write_parquet(value_histograms(values), f"{path}/baseline")
    return report.select("metric", "value", F.lit(n_train).cast("bigint").alias("n_train"),
                         F.lit(n_test).cast("bigint").alias("n_test"))


def churn_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved churn model; trained from the tables first when no bundle exists."""
    path = model_path(spark, "churn", root)
    if not bundle_exists(spark, path):
        churn_model_training(spark, root)
    return load_bundle(spark, path)[0]


def churn_batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every still-active subscriber, written as CSV with a header."""
    subs = read_table(spark, root, "subscribers")
    eligible = subs.where(~is_yes("churn"))
    wide = churn_feature_table(eligible, read_table(spark, root, "calls"))
    model = churn_model(spark, root)
    scored = positive_probability(model.transform(wide)).select("user_id", "prob")
    path = write_csv(scored, output_path(spark, "churn_batch_score"))
    return spark.read.schema("user_id bigint, prob double").option("header", True).csv(path)


# --- shells ---

def clean_shells(shells: DataFrame) -> DataFrame:
    """Shells with no null or NaN in any column."""
    cond = F.lit(True)
    for c in SHELL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    for c in SHELL_MEASURES:
        cond = cond & ~F.isnan(c)
    return shells.where(cond)


def shell_clean_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Complete shell records with the large-rings flag and the number of dropped records."""
    shells = read_table(spark, root, "shells")
    clean = clean_shells(shells)
    total, kept = shells.count(), clean.count()
    dropped = total - kept
    record_run(spark, "shell_clean_dataset", {"dropped": dropped, "kept": kept})
    return clean.select(*SHELL_COLUMNS, (F.col("rings") > 10).cast("int").alias("large_rings"),
                        F.lit(dropped).cast("bigint").alias("dropped"))


def shell_split(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(clean_shells(read_table(spark, root, "shells")), "shell_id")


def shell_type_index(spark: SparkSession, root: str) -> DataFrame:
    """Shell type names to 0-based indices in sorted order, fitted on training rows."""
    train = shell_split(spark, root).where(F.col("split") == "train")
    idx = StringIndexer(inputCol="type", outputCol="idx", stringOrderType="alphabetAsc").fit(train)
    labels = spark.createDataFrame([(lab, i) for i, lab in enumerate(idx.labels)], "type string, idx int")
    counts = train.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return labels.join(counts, "type").select("type", "idx", "n")


def fitted_scale(train: DataFrame, cols: list[str]) -> dict[str, list[float]]:
    """Mean and population standard deviation of each column over the training rows."""
    found = train.agg(*[F.array(F.avg(c), F.stddev_pop(c)).alias(c) for c in cols]).first()
    return {c: [float(x or 0.0) for x in found[c]] for c in cols}


def scaled(df: DataFrame, scale: dict[str, list[float]], prefix: str = "z_") -> DataFrame:
    """Standardised columns by a fitted scale; a column that was constant gives 0 for every value."""
    z = [((F.col(c) - mean) / deviation if deviation else F.col(c) * 0.0).alias(f"{prefix}{c}") for c, (mean, deviation) in scale.items()]
    return df.select(*df.columns, *z)


def standardize(df: DataFrame, train: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """(x - mean) / population std of the training rows; a constant column gives 0."""
    return scaled(df, fitted_scale(train, cols), prefix)


def shell_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Standardised measurements of every clean shell with training-row statistics."""
    data = shell_split(spark, root).persist()
    z = standardize(data, data.where(F.col("split") == "train"), SHELL_MEASURES)
    return z.select("shell_id", *[f"z_{c}" for c in SHELL_MEASURES])


def shell_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator columns for the shell type, levels learned from the data in sorted order."""
    from tidepool.operators.encode import learned_levels, one_hot_fixed
    shells = read_table(spark, root, "shells")
    levels = learned_levels(shells, "type")
    return shells.select("shell_id", *one_hot_fixed(F.col("type"), levels, "type"))


def _shell_type_fit(spark: SparkSession, root: str, c: float = 1.0):
    data = shell_split(spark, root)
    data = standardize(data, data.where(F.col("split") == "train"), SHELL_MEASURES).persist()
    train, test = train_and_test(data)
    n = train.count()
    zcols = [f"z_{m}" for m in SHELL_MEASURES]
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=zcols, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1.0 / (c * n), elasticNetParam=0.0,
                           standardization=False, maxIter=200),
    ])
    model = pipe.fit(train)
    return model, data, train, test, zcols


def shell_type_model(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """L2 multinomial logistic model of shell type on standardised measurements, held-out metrics."""
    model, data, train, test, zcols = _shell_type_fit(spark, root, c)
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    pred = model.transform(test).select("shell_id", F.col("type").alias("label"),
                                        vector_to_array("probability").alias("probs"),
                                        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))
    pred = pred.persist()
    k = float(len(labels))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("predicted")).alias("hits")]
    for lab in labels:
        aggs += [F.count_if((F.col("label") == lab) & (F.col("predicted") == lab)).alias(f"tp_{lab}"),
                 F.count_if(F.col("predicted") == lab).alias(f"pp_{lab}"),
                 F.count_if(F.col("label") == lab).alias(f"ap_{lab}")]
    r = pred.agg(*aggs).first()
    prec = [r[f"tp_{lab}"] / r[f"pp_{lab}"] if r[f"pp_{lab}"] else 0.0 for lab in labels]
    rec = [r[f"tp_{lab}"] / r[f"ap_{lab}"] if r[f"ap_{lab}"] else 0.0 for lab in labels]
    f1 = [2 * p * q / (p + q) if p + q else 0.0 for p, q in zip(prec, rec)]
    pairs = pred.select(F.posexplode("probs").alias("k", "p"), F.col("label").alias("truth")) \
                .select("k", F.col("p").alias("prob"),
                        (F.element_at(names, F.col("k") + 1) == F.col("truth")).cast("int").alias("label"))
    aucs = [row["roc_auc"] for row in M.roc_auc(pairs, ["k"]).collect() if row["roc_auc"] is not None]
    rows = [("accuracy", r["hits"] / r["n"] if r["n"] else 0.0), ("macro_precision", sum(prec) / k),
            ("macro_recall", sum(rec) / k), ("macro_f1", sum(f1) / k),
            ("macro_roc_auc", sum(aucs) / len(aucs) if aucs else None)]
    report = spark.createDataFrame(rows, "metric string, value double")
    scale = fitted_scale(train, SHELL_MEASURES)
    path = save_bundle(model, zcols, model_path(spark, "shell_type", root), labels, {"C": c, "scale": scale})
    record_run(spark, "shell_type_model", {"C": c}, report)
    values = to_long(model.transform(train).withColumnRenamed("prediction", "predicted_class"), "shell_id", [*zcols, "predicted_class"])
    write_parquet(value_histograms(values), f"{path}/baseline")
    return report


def linear_attributions(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Per held-out shell, class and feature: weight x (z - training mean of z), plus the base value."""
    model, data, train, test, zcols = _shell_type_fit(spark, root, c)
    labels = model.stages[0].labels
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    means = train.agg(*[F.avg(z).alias(z) for z in zcols]).first()
    rows = []
    for ci, lab in enumerate(labels):
        base = float(icpt[ci]) + sum(float(coef[ci][j]) * float(means[z]) for j, z in enumerate(zcols))
        for j, z in enumerate(zcols):
            rows.append((lab, z[2:], z, float(coef[ci][j]), float(means[z]), base))
    # classes x features rows: a proven-small broadcast side
    w = spark.createDataFrame(rows, "class string, feature string, zcol string, weight double, zmean double, base double")
    long = test.select("shell_id", *[F.col(z) for z in zcols]).unpivot("shell_id", zcols, "zcol", "z")
    return long.join(F.broadcast(w), "zcol").select(
        "shell_id", "class", "feature", (F.col("weight") * (F.col("z") - F.col("zmean"))).alias("phi"), "base")


SHELL_WEIGHT_PARAMS = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5, "seed": 42}


def with_type_flags(shells: DataFrame) -> DataFrame:
    """An indicator for each shell type; a null or unknown one sets none."""
    return shells.select("*", *[F.coalesce(F.col("type") == t, F.lit(False)).cast("int").alias(f"type_{t}") for t in SHELL_TYPES])


def _shell_weight_frame(spark: SparkSession, root: str):
    feats = [m for m in SHELL_MEASURES if m != "shell_weight"] + [f"type_{t}" for t in SHELL_TYPES]
    return with_type_flags(shell_split(spark, root)).persist(), feats


def fit_shell_weight(train: DataFrame, feats: list[str], params: dict) -> PipelineModel:
    return Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                            GBTRegressor(featuresCol="features", labelCol="shell_weight", **params)]).fit(train)


def shell_weight_model(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree regressor of shell weight; held-out MAE, MSE and R², plus a rings fairness report."""
    data, feats = _shell_weight_frame(spark, root)
    train, test = train_and_test(data)
    model = fit_shell_weight(train, feats, SHELL_WEIGHT_PARAMS)
    pred = model.transform(test).select("shell_id", "prediction", F.col("shell_weight").alias("y"), "rings").persist()
    m = M.regression_metrics(pred.withColumn("_g", F.lit(1)), ["_g"]).first()
    report = spark.createDataFrame([("mae", m["mae"]), ("mse", m["mse"]), ("r2", m["r2"])], "metric string, value double")
    save_bundle(model, feats, model_path(spark, "shell_weight", root), None, SHELL_WEIGHT_PARAMS)
    record_run(spark, "shell_weight_model", SHELL_WEIGHT_PARAMS, report)
    err = F.col("prediction") - F.col("y")
    fair = pred.groupBy(F.when(F.col("rings") > 10, "Large").otherwise("Small").alias("grp")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("prediction").alias("mean_prediction"), F.avg(err).alias("bias"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))
    write_parquet(fair, output_path(spark, "shell_weight_fairness"))
    return report


def saved_model(spark: SparkSession, root: str, name: str, train) -> tuple[PipelineModel, dict]:
    """The saved model ``name`` and its description; ``train`` makes it first where there is none."""
    path = model_path(spark, name, root)
    if not bundle_exists(spark, path):
        train(spark, root)
    return load_bundle(spark, path)


def score_shell_requests(spark: SparkSession, root: str) -> DataFrame:
    """Type probabilities by name, or the predicted shell weight, for every logged shell request.

    What a request asks for is no input of its answer, which is null when a measurement is missing.
    """
    type_model, about = saved_model(spark, root, "shell_type", shell_type_model)
    weight_model, _ = saved_model(spark, root, "shell_weight", shell_weight_model)
    asked = parse_bodies(shell_requests(spark, root), SHELL_REQUEST_FIELDS, keep=("request_id", "endpoint"))
    scale = about["params"]["scale"]
    names = F.array(*[F.lit(name) for name in about["labels"]])
    of_type = scaled(asked.where("endpoint = 'shell_type'").dropna(subset=list(scale)), scale)
    types = PipelineModel(type_model.stages[1:]).transform(of_type).select(  # the first stage only numbers the known types
        "request_id", F.map_from_arrays(names, vector_to_array("probability")).alias("class_probs"), F.lit(None).cast("double").alias("weight"))
    of_weight = with_type_flags(asked.where("endpoint = 'shell_weight'").dropna(subset=[m for m in SHELL_MEASURES if m != "shell_weight"]))
    weights = weight_model.transform(of_weight).select(
        "request_id", F.lit(None).cast("map<string,double>").alias("class_probs"), F.col("prediction").alias("weight"))
    answers = asked.select("request_id", "endpoint").join(types.unionByName(weights), "request_id", "left")
    return spark.read.parquet(write_parquet(answers, output_path(spark, "shell_answers")))


#: How far a trial may stray from the best settings so far, and the range that it stays in.
STEP_SIZES, DEPTHS = (0.01, 0.5), (2, 8)
#: Trees of a trial in each round of the search; half of the trials go on to the next one.
ROUND_TREES = (5, 10, 20)


def vary(best: dict, trials: int, seed: int) -> list[dict]:
    """The best settings so far, and random variations of them within bounds."""
    chance = random.Random(seed)
    within = lambda x, low, high: max(low, min(high, x))
    return [best] + [{"stepSize": within(best["stepSize"] * chance.uniform(0.5, 2), *STEP_SIZES),
                      "maxDepth": within(best["maxDepth"] + chance.choice([-1, 0, 1]), *DEPTHS)} for _ in range(trials - 1)]


def halving_search(trials: list[dict], evaluate: Callable[[dict, int], dict], rounds: Sequence[int], parallel: int = 4) -> list[tuple[int, int, dict]]:
    """Trial number, trees and metrics of every fit; trials run side by side, and the worse half (by ``mse``) ends after each round."""
    running, done = list(range(len(trials))), []
    for trees in rounds:
        with ThreadPoolExecutor(parallel) as pool:
            found = list(pool.map(inheritable_thread_target(lambda i: evaluate(trials[i], trees)), running))
        done += zip(running, [trees] * len(running), found)
        ranked = sorted(zip(running, found), key=lambda r: (r[1]["mse"] is None, r[1]["mse"], r[0]))
        running = [i for i, _ in ranked[:max(1, (len(ranked) + 1) // 2)]]
    return done


def search_parameters(spark: SparkSession, root: str, trials: int = 6, seed: int = 42, best: dict | None = None) -> DataFrame:
    """Held-out errors of bounded variations of the best shell-weight settings so far, each fit a row; ``best`` marks the winner."""
    data, feats = _shell_weight_frame(spark, root)
    train, test = (cut_lineage(data.where(F.col("split") == part)) for part in ("train", "test"))
    settings = vary(best or {"stepSize": 0.1, "maxDepth": 5}, trials, seed)

    def evaluate(params: dict, trees: int) -> dict:
        model = fit_shell_weight(train, feats, {**params, "maxIter": trees, "seed": seed})
        scored = model.transform(test).select("prediction", F.col("shell_weight").alias("y"), F.lit(1).alias("all"))
        return M.regression_metrics(scored, ["all"]).first().asDict()

    done = halving_search(settings, evaluate, ROUND_TREES)
    winner = min((m["mse"], i) for i, trees, m in done if trees == ROUND_TREES[-1] and m["mse"] is not None)[1]
    rows = [(i, trees, float(settings[i]["stepSize"]), settings[i]["maxDepth"], m["mae"], m["mse"], m["r2"], (i, trees) == (winner, ROUND_TREES[-1]))
            for i, trees, m in done]
    out = spark.createDataFrame(rows, "trial int, max_iter int, step_size double, max_depth int, mae double, mse double, r2 double, best boolean")
    record_run(spark, "search_parameters", {"trials": trials, "seed": seed, **settings[winner]},
               out.select(F.concat_ws(".", F.lit("trial"), "trial", "max_iter", F.lit("mse")).alias("metric"), F.col("mse").alias("value")))
    return out
