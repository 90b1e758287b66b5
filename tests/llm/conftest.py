import os

import pytest


@pytest.fixture(autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents: null, empty, blank, short, repeated and very long texts, clashing names."""
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", None), (4, "Über alles", "x"),
            (5, words, "x"), (5, words, "x"), (None, words + " end", "x"), (7, "a" * 300_000, "x"),
            (8, "same " * 60_000, "x"), (9, "It's 5%!!\x1c<|endoftext|> d'accord.\u0301 x", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")
