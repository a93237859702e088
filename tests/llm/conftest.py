import pytest

#: Made-up documents: passages that repeat, copies with small edits, and odd rows.
WORDS = [f"word{i}" for i in range(400)]
PROSE = " ".join(WORDS[:120])
DOCUMENTS = [
    (1, PROSE), (2, PROSE), (3, PROSE.replace("word7 ", "other ")), (4, None), (5, ""), (6, " \t\n "),
    (7, "ab" * 300), (8, "x " * 60), (9, "é" * 130 + " Ünïcode 日本語 😀"), (10, " ".join(WORDS[200:260])),
    (11, "Intro\n" + " ".join(WORDS[210:250]) + "\nend."), (12, "one two"), (13, "One Two"),
    (14, "\n".join(["same line here"] * 9)), (15, " ".join(WORDS * 30)), (-3, "minus " + PROSE),
]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
