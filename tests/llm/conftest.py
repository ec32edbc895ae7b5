"""One local Spark session and a way to build small document tables with odd rows."""

from __future__ import annotations

import os

import pytest

from planwatch.session import build_session

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents of the given texts, numbered from 0; columns beyond the usual may clash with new ones."""
    def make(texts: list[str | None], **more):
        rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else "books", len(t or "")) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, DOCUMENT)
        for name, value in more.items():
            from pyspark.sql import functions as F
            docs = docs.withColumn(name, F.lit(value))
        return docs
    return make
