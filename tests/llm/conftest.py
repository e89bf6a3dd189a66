"""Small corpora made for the tests, with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest

from invented_text import prose


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, near-equal and long texts, and one of a single long word."""
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    far = prose(2, 120) + " " + " ".join(base.split()[100:170]) + " " + prose(3, 40)
    odd = [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), far, prose(4, 20_000), "x" * 50_000]
    return [*odd, "ÇA É 日本 \U0001f600   é", *(prose(seed, 30 + seed) for seed in range(10, 30))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names clash with those that operators use."""
    rows = [(7 * number, text, "en" if number % 3 else None, f"s{number % 2}" if number % 5 else None, number, "x", 0) for number, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, tokens long, bucket string, n long"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
