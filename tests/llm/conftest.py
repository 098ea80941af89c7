import pytest

ODD = [None, "", " \n\t ", "a", "Ünï 😀 ...", "x" * 30_000, "same words again and again " * 200]


@pytest.fixture()
def odd_documents(spark):
    """Null, empty, very long and repeated texts, a repeated row, and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 2 else "web", 7, "own") for i, t in enumerate([*ODD, *ODD])]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, lang string, source string, tile long, node string")
