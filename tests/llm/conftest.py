import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Made-up documents: copies, near copies, odd and empty texts."""
    base = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, base, "en", "a"), (2, base, "en", "b"), (3, base.replace("word30", "other"), "en", None),
        (4, None, None, "a"), (5, "", "en", "a"), (6, " \n\t ", "en", "b"), (7, "two words", "de", "b"),
        (8, "Two  WORDS", "de", "c"), (None, "no id here", "en", "c"), (9, "x " * 3000, "en", "c"), (9, "x " * 3000, "en", "c"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
