import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidepool.operators.sampling import train_and_test
from tidepool.plans import models
from tidepool.plans.monitoring import parse_shell_requests, value_histograms


def test_churn_baseline_covers_every_feature_and_the_score(spark, sf001):
    models.churn_model(spark, sf001)
    baseline = spark.read.parquet(f"{models.model_path(spark, 'churn', sf001)}/baseline")
    counts = {r["feature"]: r["n"] for r in baseline.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    assert set(counts) == {*models.MODEL_FEATURES, "prob"} and len(set(counts.values())) == 1
    assert baseline.where("bin between 1 and 10 and lo <= hi").count() == baseline.count()


def test_histograms_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(x)) for x in rng.normal(size=400)] + [("flat", 2.0)] * 5 + [("a", None)] * 3
    found = value_histograms(spark.createDataFrame(rows, "feature string, value double")).collect()
    counts, edges = np.histogram([v for f, v in rows if f == "a" and v is not None], 10)
    of_a = {r["bin"]: r for r in found if r["feature"] == "a"}
    assert {b: r["n"] for b, r in of_a.items()} == {b: n for b, n in enumerate(counts, 1) if n} | {-1: 3}
    assert all(r["lo"] == pytest.approx(edges[b - 1]) and r["hi"] == pytest.approx(edges[b]) for b, r in of_a.items() if b > 0)
    assert [(r["bin"], r["n"]) for r in found if r["feature"] == "flat"] == [(1, 5)]


def test_shell_type_model_and_its_answers(spark, sf01):
    report = {r["metric"]: r["value"] for r in models.shell_type_model(spark, sf01).collect()}
    clean = models.clean_shells(spark.read.parquet(sf01 + "/shells.parquet"))
    assert report["accuracy"] > clean.groupBy("type").count().agg(F.max("count") / F.sum("count")).first()[0]
    baseline = spark.read.parquet(f"{models.model_path(spark, 'shell_type', sf01)}/baseline").collect()
    assert {r["feature"] for r in baseline} == {f"z_{m}" for m in models.SHELL_MEASURES} | {"predicted_class"}

    answers = models.score_shell_requests(spark, sf01).collect()
    asked = {r["request_id"]: r for r in parse_shell_requests(spark, sf01).collect()}
    assert len(answers) == len(asked) and {r["request_id"] for r in answers} == set(asked)
    for r in answers:
        of_type, request = r["endpoint"] == "shell_type", asked[r["request_id"]]
        complete = all(request[m] is not None for m in models.SHELL_MEASURES if of_type or m != "shell_weight")
        assert (r["class_probs"] is not None) == (of_type and complete) and (r["weight"] is not None) == (not of_type and complete)
        assert not r["class_probs"] or (set(r["class_probs"]) == {"F", "I", "M"} and sum(r["class_probs"].values()) == pytest.approx(1))
    # The same answers from the fitted model and freshly standardised measurements.
    model, _, train, _, _ = models._shell_type_fit(spark, sf01)
    fields = spark.createDataFrame([tuple(asked[r["request_id"]]) for r in answers if r["class_probs"]], parse_shell_requests(spark, sf01).schema)
    plain = model.transform(models.standardize(fields.withColumn("type", F.lit("F")), train, models.SHELL_MEASURES))
    expected = dict(plain.select("request_id", vector_to_array("probability")).collect())
    assert all([r["class_probs"][name] for name in "FIM"] == pytest.approx(expected[r["request_id"]], abs=1e-3) for r in answers if r["class_probs"])


def test_search_finds_the_best_of_a_grid_and_ends_weak_trials():
    """Errors made up for the test: they fall with the number of trees, at a speed of each trial's own."""
    grid = [{"stepSize": s, "maxDepth": d} for s in (0.05, 0.1, 0.2, 0.4) for d in (3, 5)]
    error = lambda p, trees: {"mse": abs(p["stepSize"] - 0.2) + abs(p["maxDepth"] - 5) / 10 + 1 / trees}
    done = models.halving_search(grid, error, (5, 10, 20))
    full = min(range(len(grid)), key=lambda i: error(grid[i], 20)["mse"])
    assert [i for i, trees, _ in done if trees == 20][0] == full and [sum(t == trees for _, t, _ in done) for trees in (5, 10, 20)] == [8, 4, 2]
    varied = models.vary({"stepSize": 0.2, "maxDepth": 8}, 50, 1)
    assert all(0.01 <= v["stepSize"] <= 0.5 and 2 <= v["maxDepth"] <= 8 for v in varied) and len({v["stepSize"] for v in varied}) > 20


def test_parameter_search(spark, sf01):
    rows = models.search_parameters(spark, sf01, trials=2).collect()
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["max_iter"] == 20 and best[0]["r2"] > 0.5


def test_shell_type_indicators(spark, sf01):
    shells = {r["shell_id"]: r["type"] for r in spark.read.parquet(sf01 + "/shells.parquet").collect()}
    for r in models.shell_type_one_hot(spark, sf01).collect():
        assert [r["type_F"], r["type_I"], r["type_M"]] == [int(shells[r["shell_id"]] == t) for t in "FIM"]


def test_shell_jobs(spark, sf01):
    clean = models.shell_clean_dataset(spark, sf01)
    total = spark.read.parquet(sf01 + "/shells.parquet").count()
    n = clean.count()
    assert clean.first()["dropped"] == total - n
    idx = models.shell_type_index(spark, sf01).orderBy("idx").collect()
    assert [r["type"] for r in idx] == sorted(r["type"] for r in idx)
    z = models.shell_standardize(spark, sf01)
    assert z.count() == n
    weight = {r["metric"]: r["value"] for r in models.shell_weight_model(spark, sf01).collect()}
    assert weight["r2"] > 0.5


def test_linear_attributions_add_up(spark, sf01):
    att = models.linear_attributions(spark, sf01)
    model, data, train, test, zcols = models._shell_type_fit(spark, sf01)
    from pyspark.ml.functions import vector_to_array
    raw = model.transform(test).select("shell_id", vector_to_array("rawPrediction").alias("raw"))
    labels = model.stages[0].labels
    sums = att.groupBy("shell_id", "class").agg((F.sum("phi") + F.first("base")).alias("score")).collect()
    rawd = {r["shell_id"]: r["raw"] for r in raw.collect()}
    for r in sums:
        assert r["score"] == pytest.approx(rawd[r["shell_id"]][labels.index(r["class"])], abs=1e-9)


def test_batch_inference_equals_the_model(spark, sf01):
    from tidepool.plans import serving
    rows = serving.batch_predict_shell_requests(spark, sf01).collect()
    assert rows and all(abs(sum(r["class_probs"].values()) - 1) < 1e-9 for r in rows)
    assert all(r["predicted"] == max(r["class_probs"], key=r["class_probs"].get) for r in rows)


def test_fits_read_few_partitions(spark):
    data = spark.range(1000).repartition(50).withColumn("split", F.when(F.col("id") % 5 == 0, "test").otherwise("train"))
    train, test = train_and_test(data)
    assert (train.count(), test.count()) == (800, 200) and test.where("id % 5 <> 0").isEmpty()
    assert max(part.rdd.getNumPartitions() for part in (train, test)) <= spark.sparkContext.defaultParallelism
