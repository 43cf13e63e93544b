"""Small corpora made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, lines string"


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, "en", None, None, None, "own") for i, t in rows], DOCS)


@pytest.fixture()
def odd_docs(make_docs):
    """Null ids and texts, blank and repeated rows, control characters and one very long line."""
    return make_docs([(1, None), (2, ""), (3, " \n\t\n "), (None, "no id " * 20), (4, "x\x0b\x0cy\x00z"), (5, "same row"),
                      (5, "same row"), (6, "日本語 😀 " * 50), (7, "w" * 50_000), (8, "the of and " * 20_000)])


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
