import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, node long, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents, with further columns whose names the operators use themselves."""
    def build(texts, langs=None):
        langs = langs or [None] * len(texts)
        return spark.createDataFrame(
            [(i, t, lang, None, None if t is None else len(t), "own", 7, "x")
             for (i, t), lang in zip(texts, langs)], DOCS)
    return build
