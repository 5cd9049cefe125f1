import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts; ids count from 1."""
    def build(texts, ids=None):
        ids = range(1, len(texts) + 1) if ids is None else ids
        return spark.createDataFrame([(i, t, "en", "test", None if t is None else len(t)) for i, t in zip(ids, texts)], SCHEMA)

    return build


@pytest.fixture
def prose():
    """Made-up prose of `n` words."""
    def write(n, seed):
        own = random.Random(seed)
        return " ".join("".join(own.choice("abcdefghijklmnop") for _ in range(own.randint(2, 8))) for _ in range(n))

    return write


# Null, empty, blank, one word, symbols, very long, and repeats.
ODD = [None, "", " \n\t ", "word", "é漢😀 '", "x" * 50_000, "ab " * 30_000, "word", None]
