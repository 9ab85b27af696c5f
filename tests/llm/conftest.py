"""Fixtures of the corpus tests: odd documents made up for the tests, and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id long, text string, lang string, n_words long, spans string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    long = " ".join(f"word{i % 977} of the long text," for i in range(9000))
    return [None, "", " \n\t ", "one", "The same text again, word for word.", "The same text again, word for word.", "é" * 3000,
            "a\x0bb\x0cc\x85d", "<|endoftext|> inside", "12 34  56", long, long + " and more"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Nulls, blanks, repeats and very long texts, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, -1, "x") for i, t in enumerate(odd_texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
