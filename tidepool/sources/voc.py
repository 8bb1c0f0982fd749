"""XML object annotations (one ``annotation`` document per image) to normalised box labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.labels import CLASS_NAMES
from tidepool.sources.tables import read_table

VOC_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("size", T.StructType([T.StructField("width", T.DoubleType()),
                                        T.StructField("height", T.DoubleType())])),
    T.StructField("object", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("difficult", T.IntegerType()),
        T.StructField("bndbox", T.StructType([T.StructField(c, T.DoubleType())
                                              for c in ("xmin", "xmax", "ymin", "ymax")])),
    ]))),
])


def normalised_boxes(annotations: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One normalised ``class cx cy w h`` row per known, non-difficult object of an image with a size.

    ``annotations`` has the parsed columns ``size`` and ``object``; its other columns are carried along.
    cx = ((xmin + xmax) / 2 - 1) / width, w = (xmax - xmin) / width; likewise y.
    """
    keys = [c for c in annotations.columns if c not in ("size", "object")]
    sized = annotations.where((F.col("size.width") > 0) & (F.col("size.height") > 0))
    obj = sized.select(*keys, F.col("size.width").alias("W"), F.col("size.height").alias("H"),
                       F.posexplode("object").alias("obj_no", "o"))
    names = F.array(*[F.lit(c) for c in classes])
    keep = obj.where(F.col("o.name").isin(*classes) & (F.coalesce(F.col("o.difficult"), F.lit(0)) != 1))

    def centre(low: str, high: str, side: str):
        return ((F.col(f"o.bndbox.{low}") + F.col(f"o.bndbox.{high}")) / 2 - 1) / F.col(side)

    def extent(low: str, high: str, side: str):
        return (F.col(f"o.bndbox.{high}") - F.col(f"o.bndbox.{low}")) / F.col(side)

    return keep.select(*keys, "obj_no", (F.array_position(names, F.col("o.name")) - 1).cast("int").alias("cls"),
                       centre("xmin", "xmax", "W").alias("cx"), centre("ymin", "ymax", "H").alias("cy"),
                       extent("xmin", "xmax", "W").alias("w"), extent("ymin", "ymax", "H").alias("h"))


def scan_voc_files(spark: SparkSession, path: str, classes: Sequence[str]) -> DataFrame:
    """The boxes of the annotation files at ``path``, with file name and path."""
    ann = spark.read.format("xml").option("rowTag", "annotation").schema(VOC_SCHEMA).load(path)
    return normalised_boxes(ann.select(F.col("_metadata.file_path").alias("file"), "filename", "size", "object"), classes)


def scan_voc_annotations(spark: SparkSession, root: str) -> DataFrame:
    """The boxes of every image's annotation; documents that are missing or cut off have none."""
    ann = read_table(spark, root, "annotations")
    parsed = ann.select("image_id", F.from_xml("xml", VOC_SCHEMA, {"mode": "PERMISSIVE"}).alias("a"))
    return normalised_boxes(parsed.select("image_id", "a.size", "a.object"), CLASS_NAMES)
