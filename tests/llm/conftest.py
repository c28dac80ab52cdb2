import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public tokenizer file by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def texts(spark, small):
    """Whole texts of the small documents table."""
    return [r.text for r in spark.read.parquet(f"{small}/documents.parquet").where("text is not null").collect()]


# Made-up texts with odd white space, scripts and control strings.
ODD_TEXTS = [
    "", " ", "\n\n  a\t\tb \r\n c", "don't we'll 12½ x²", "中文 and ελληνικά 🙂🙂", "a b　c​d", "x" * 3000,
    "ab" * 700 + " end", "<|endoftext|> a<|endoftext|>b <|startoftext|>", "\x1c\x1d a\x85b", "é ́x  !!  ...",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
