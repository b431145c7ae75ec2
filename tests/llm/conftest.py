from __future__ import annotations

import pytest

from tests.llm.plain import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row twice, a null id, and columns whose names operators might use."""
    rows = [(i, t, None if i % 3 == 0 else "en", f"s{i % 2}", "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id but some words", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, n long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
