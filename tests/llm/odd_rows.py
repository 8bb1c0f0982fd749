"""Small documents made up for the tests: nulls, empty and long texts, copies, and columns with clashing names."""

LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(6000))
SHARED = " ".join(f"shared{i}" for i in range(60))
PROSE = " ".join(f"prose{i}" for i in range(120))

DOCUMENTS = [
    (1, PROSE), (2, PROSE), (3, PROSE.replace("prose7 ", "other ")), (4, None), (5, ""), (6, " \n\t "), (7, "Ab"), (8, "aB"),
    (9, LONG), (10, "start " + SHARED + " end"), (11, "é漢 " + SHARED), (12, "a b"), (13, "a b c d e"), (12, "a b"),
    (14, "x.y@mail.example +1 (555) 010-2345 4111 1111 1111 1111 10.0.0.1 é password=a1b2c3d4e5f6a7b8"),
]


def documents(spark, extra: bool = False):
    rows = [(i, text, "kept", 5) for i, text in DOCUMENTS]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_hit string, toxicity int")
    return df if extra else df.select("doc_id", "text")
