import math

import pytest

from tidepool.plans import training_runs


@pytest.fixture
def root(spark, tmp_path):
    nan = float("nan")
    maps = [0.1, 0.3, nan, 0.2, 0.3, 0.4]
    rows = [(1, i, i, "map", v) for i, v in enumerate(maps)] * 2
    rows += [(1, 0, i, "train_loss", v) for i, v in enumerate([4.0, 2.0, None, 3.0])]
    rows += [(r, 0, 0, m, v) for r, fit in ((2, 0.5), (3, nan)) for m, v in (("map", fit), ("lr", 0.1 * r))]
    rows += [(1, 5, 5, "lr", 0.3), (2, 1, 7, "train_loss", 1.0)]
    spark.createDataFrame(rows, "run_id bigint, epoch int, step bigint, metric string, value double") \
         .write.parquet(f"{tmp_path}/runs.parquet")
    return str(tmp_path)


def test_best_step_skips_missing_values(spark, root):
    got = {r["step"]: r for r in training_runs.best_step(spark, root).where("run_id = 1").collect()}
    assert len(got) == 6
    assert [got[s]["best_step"] for s in range(6)] == [0, 1, 1, 1, 1, 5]
    assert [got[s]["streak"] for s in range(6)] == [0, 0, 1, 2, 3, 0]
    assert {r["stop_step"] for r in got.values()} == {4}


def test_final_metrics_come_from_the_last_step(spark, root):
    got = {(r["run_id"], r["metric"]): r["value"] for r in training_runs.final_metrics(spark, root).collect()}
    assert got == {(1, "map"): 0.4, (1, "lr"): 0.3, (2, "train_loss"): 1.0, (3, "map"): None, (3, "lr"): pytest.approx(0.3)}


def test_running_mean_skips_missing_losses(spark, root):
    got = [r["running_mean"] for r in training_runs.running_mean_loss(spark, root).where("run_id = 1").orderBy("step").collect()]
    assert got == [4.0, 3.0, 3.0, 3.0]


def test_trials_ranked_by_fitness(spark, root):
    got = training_runs.rank_trials(spark, root).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [0, 1, 2, 3]
    assert got[1]["lr"] == pytest.approx(0.2) and got[2]["lr"] == 0.3
    assert got[1]["fitness"] == pytest.approx(0.45) and not math.isnan(got[3]["fitness"])
