import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def build(rows):
        rows = [(*r, "src")[:3] for r in rows]
        return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)
    return build
