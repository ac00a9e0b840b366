"""Helpers for small tables of texts; the session and table folders come from the outer fixtures."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return path


#: Texts made up for the tests: null, empty, white space only, repeats, odd characters and one long text.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one two three four five six seven",
    "one two three four five six seven",
    "ONE two\nthree  four five six seven",
    "naïve café <|endoftext|> don't 　 x́ \x1c end",
    "word " * 30000,
    "0123 4567 !!! ---",
]


@pytest.fixture
def odd_docs(spark):
    """Documents with odd texts and extra columns whose names operators use themselves."""
    rows = [(i * 7, t, None, f"s{i}", 0, "x", 1.0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score string, length double"
    ).repartition(3)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
