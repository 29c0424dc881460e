import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def texts(spark: SparkSession):
    """Makes a table of documents from texts, with an extra column that operators ignore."""
    def make(values: list, first: int = 0):
        rows = [(first + i, v, "extra") for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, name string")
    return make


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


#: Rows that every operator must take: null, empty, without words, short, repeated, very long.
ODD = [None, "", "...", "one", "one", "two words", "é ñ ☃\n\n  x", "long " * 60_000, "a\x00b"]


@pytest.fixture(scope="session")
def odd(texts):
    return texts(ODD)
