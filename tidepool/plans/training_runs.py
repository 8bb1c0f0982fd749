"""Reports on recorded training runs: best steps, final metrics, loss curves and the best settings.

Resumed runs repeat rows and diverged ones log NaN: repeats count once, and a
NaN is a missing value that no report takes for a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import clean_double
from tidepool.operators import runs
from tidepool.sources.tables import read_table

SETTINGS = ["lr", "momentum", "weight_decay"]
# Weight of each validation metric in a run's fitness.
FITNESS = {"precision": 0.0, "recall": 0.0, "map50": 0.1, "map": 0.9}


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs").distinct().withColumn("value", clean_double("value"))


def best_step(spark: SparkSession, root: str, metric: str = "map", patience: int = 3) -> DataFrame:
    """Per run and epoch end: the best value so far, its step, and the step where patience runs out."""
    return runs.best_step(history(spark, root), metric, patience, higher_is_better=True)


def final_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of each run's last recorded step."""
    return runs.final_metrics(history(spark, root))


def running_mean_loss(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean of the training loss within each epoch."""
    return runs.running_mean(history(spark, root).where(F.col("metric") == "train_loss"))


def rank_trials(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k fittest runs by their last known metrics, and their settings blended by fitness."""
    last = [F.max_by("value", F.when((F.col("metric") == m) & F.col("value").isNotNull(), F.col("step"))).alias(m)
            for m in [*FITNESS, *SETTINGS]]
    return runs.rank_trials(history(spark, root).groupBy("run_id").agg(*last), FITNESS, SETTINGS, k)
