"""Rows that every corpus operator must cope with."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `key` string, size string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty, blank and very long texts, repeated rows, clashing column names."""
    long_text = " ".join(f"word{i % 4001}" for i in range(60_000))
    plain = "the quick brown fox jumps over the lazy dog while seven wizards watch the quiet river below"
    rows = [
        (1, plain, "en", "a.org", 90, "x", "y"),
        (2, plain, "en", "a.org", 90, "x", "y"),
        (2, plain, "en", "a.org", 90, "x", "y"),
        (3, None, None, None, None, None, None),
        (4, "", "en", "b.org", 0, None, "z"),
        (5, " \n\t ", "en", "b.org", 4, "x", None),
        (6, long_text, "en", None, len(long_text), "x", "y"),
        (None, "another text without an id", None, "a.org", 26, "x", "y"),
        (7, "Ünïcödé ΣΑΣ ß 漢字 \U0001f600 <|endoftext|> don't,stop", "de", "c.org", 40, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
