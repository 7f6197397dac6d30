import os
import random

import pytest

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu ve wo xa yi zo".split()


@pytest.fixture()
def prose():
    """A function that makes up text of the given number of words; the same seed gives the same text."""
    def make(seed: int, words: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(words))
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def table(spark):
    """A table of documents with two more columns whose names clash with those that operators use inside."""
    def make(texts, **more):
        rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", i) for i, t in enumerate(texts)] if not isinstance(
            texts, dict) else [(i, t, None, 0) for i, t in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, n long")
    return make
