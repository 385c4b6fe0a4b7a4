from __future__ import annotations

import pytest


@pytest.fixture
def folder(tmp_path, spark):
    """Writes made tables and returns their folder, as the jobs read it."""
    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


DOCS = "doc_id long, text string, lang string, source string, n_chars long, bits string"


@pytest.fixture
def odd_docs(spark):
    """Nulls, empty and repeated rows, a long text, and a column named like one the operators use themselves."""
    rows = [(1, None), (2, ""), (3, "the cat sat on the mat"), (3, "the cat sat on the mat"), (4, "12 34 !!"), (5, "ab " * 5000),
            (6, "É é ß"), (7, "a")]
    return spark.createDataFrame([(i, t, None, None, None, "x") for i, t in rows], DOCS)
