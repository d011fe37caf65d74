"""Small document tables with odd rows, shared by the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

#: Made-up texts: empty, blank, short, repeated, with double spaces, non-ASCII white space, special strings and one very long.
TEXTS = [
    None, "", "  \n\t ", "one", "Two words", "the cat sat on the mat and the cat sat on the mat again today",
    " leading  double  spaces \n\n and\ttabs ", "nbsp\u00a0here \u2003 em space\u3000end", "<|endoftext|> inside <|endoftext|>text <|im_end|>",
    "Ünïcödé naïve ΣΑΣ e\u0301 \x1c ctrl", "don't we'll I'M 12345 +1-2 !!!???", "word " * 3000, "x" * 5000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", "a" if i % 2 else None, 7) for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (None, "a row without an id but with a text of ten words", None, "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
