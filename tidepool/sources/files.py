"""Sinks: Parquet, CSV with a header, JSON lines and one text file per record.

Every writer replaces earlier output at its path and writes from the
executors; nothing passes through the Spark driver.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.label_files import full_path


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written the whole folder ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def write_parquet(df: DataFrame, path: str, codec: str = "gzip", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite").option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header row; complex columns are rendered as JSON text."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_text_records(df: DataFrame, key: str, text: str, path: str) -> str:
    """One text file per distinct ``key`` value, holding its ``text`` column.

    Uses Hive-style partition folders (``key=value/*.txt``), so each record lands in its own
    folder without any driver-side loop.  On a mounted folder tasks write the files
    themselves: Hadoop starts a process for the permissions of every folder and file there.
    """
    # The text sink ends every record with a newline; drop one trailing
    # newline first so each file holds exactly the record's text.  Files cost
    # more than their few bytes, so the number of tasks is fixed.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = df.select(F.col(key), F.regexp_replace(F.col(text), "\n$", "").alias("value")).repartition(tasks, key)
    folder = full_path(df.sparkSession, path)
    if not folder.startswith("file:"):
        records.write.mode("overwrite").partitionBy(key).text(path)
        return path
    records.where(F.lit(False)).write.mode("overwrite").partitionBy(key).text(path)  # an empty folder in place of earlier output
    base = "/" + folder.removeprefix("file:").lstrip("/")

    def write(rows: Iterable[Row]) -> None:
        for name, same in groupby(rows, lambda r: r[0]):
            value = re.sub(r"""[\x01-\x1f"#%'*/:=?\\{\[\]^\x7f]""", lambda m: f"%{ord(m[0]):02X}", name or "") or "__HIVE_DEFAULT_PARTITION__"
            os.makedirs(f"{base}/{key}={value}", exist_ok=True)
            unfinished = f"{base}/{key}={value}/.{uuid.uuid4().hex}"
            with open(unfinished, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{r[1] or ''}\n" for r in same)
            os.replace(unfinished, f"{base}/{key}={value}/records.txt")

    records.select(F.col(key).cast("string"), "value").sortWithinPartitions(key).foreachPartition(write)
    return path
