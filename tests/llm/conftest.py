"""Documents made up for the tests: odd rows that every text operator has to take."""

import os

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, a very long one, repeated rows, a null id, and columns with the operators' own names."""
    long_text = " ".join(f"Word{k % 977} of, text {k}." for k in range(30_000))
    rows = [(1, None), (2, ""), (3, long_text), (4, "Ein Satz, nur   einer.\n\tDanach Ende"), (4, "Ein Satz, nur   einer.\n\tDanach Ende")]
    rows += [(5, "?! 12 ..."), (6, "EIN SATZ, nur   einer.\n\tDanach Ende"), (None, "no id here"), (7, "éà <|endoftext|> 中文 🙂 ▁x  y")]
    data = [(doc_id, text, k, k, "x") for k, (doc_id, text) in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, id int, start int, content string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
