import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents: two languages, copies, odd rows and a clashing column."""
    english = "the quick brown fox jumps over the lazy dog while the old man and the sea wait for the rain near town number {}"
    german = "der schnelle braune fuchs springt über den faulen hund und die alte frau wartet auf den regen vor der stadt nummer {}"
    words = ("alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa")
    rows = [(i, (english if i % 2 else german).format(words[i % 7] + words[i % 5]) * 3, "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, None, None), (101, "", "en"), (102, "12 34 !!", "en"), (103, "word " * 30000, "en"), (1, rows[1][1], "en")]
    return spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, lang string, score string")
