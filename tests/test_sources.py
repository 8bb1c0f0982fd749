import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources.delimited import import_tables, read_delimited
from tidepool.sources.files import write_text_records
from tidepool.sources.voc import scan_voc_annotations


def test_texts_come_back_unchanged(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('id,text,amount\n1,"a,b ""c"" \\ d\ne",1.5\n2,"",NaN\n3,,\n4," x ",2\n5,N/A,0\n6,NaN,1e3\n', newline="")
    schema = T.StructType().add("id", "long").add("text", "string").add("amount", "double")
    rows = {r["id"]: r["text"] for r in read_delimited(spark, str(path), schema).collect()}
    assert rows == {1: 'a,b "c" \\ d\ne', 2: "", 3: None, 4: " x ", 5: "N/A", 6: "NaN"}
    got = {r["column_name"]: (r["records"], r["filled"], r["total"])
           for r in import_tables(spark, {"t": (str(path), ",")}, {"t": schema}, str(tmp_path / "out")).collect()}
    assert got == {"id": (6, 6, 21.0), "text": (6, 5, 22.0), "amount": (6, 5, 1004.5 - 1)}


def test_another_header_is_an_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,other\n1,a\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, str(tmp_path / "t.csv"), T.StructType().add("id", "long").add("text", "string")).collect()


def test_annotations_to_boxes(spark, tmp_path):
    def doc(objects, width=100):
        return f"<annotation><size><width>{width}</width><height>50</height></size>{objects}</annotation>"

    def obj(name, difficult=""):
        return (f"<object><name>{name}</name>{difficult}<bndbox><xmin>11</xmin><ymin>6</ymin><xmax>31</xmax>"
                "<ymax>16</ymax></bndbox></object>")

    rows = [(1, doc(obj("Crab") + obj("Starfish") + obj("Shrimp", "<difficult>1</difficult>"))), (2, doc(obj("Crab"), 0)),
            (3, None), (4, doc(obj("Lobster"))[:60]), (5, doc(""))]
    spark.createDataFrame(rows, "image_id bigint, xml string").write.parquet(f"{tmp_path}/annotations.parquet")
    got = [tuple(r) for r in scan_voc_annotations(spark, str(tmp_path)).select(
        "image_id", "cls", *[F.round(c, 9) for c in ("cx", "cy", "w", "h")]).collect()]
    assert got == [(1, 0, 0.2, 0.2, 0.2, 0.2)]


def test_each_text_record_is_one_plain_file(spark, tmp_path):
    rows = spark.createDataFrame([("a/b", "1 0.5\n2 0.5\n"), ("c", "é"), ("d", "")], "name string, text string")
    write_text_records(rows, "name", "text", str(tmp_path / "out"))
    write_text_records(rows.where("name <> 'd'"), "name", "text", str(tmp_path / "out"))
    found = {r["name"]: r["value"] for r in spark.read.text(str(tmp_path / "out"), wholetext=True).collect()}
    assert found == {"a/b": "1 0.5\n2 0.5\n", "c": "é\n"}
    assert [p.name for p in (tmp_path / "out" / "name=c").iterdir()] == ["records.txt"]
