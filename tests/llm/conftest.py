"""Made-up documents with everything that real tables may hold."""

import random

import pytest

WORDS = "river stone window letter garden morning paper silver bridge yellow market winter candle".split()


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) * (chosen.random() < 0.3) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, empty and very long text, ties and repeated rows."""
    return [(1, prose(1, 300), "a.example", "en"), (2, prose(1, 300), "a.example", "en"), (2, prose(1, 300), "a.example", "en"),
            (3, "", "a.example", None), (4, None, None, "en"), (None, prose(5, 80), "b.example", "de"), (None, None, None, None),
            (5, prose(6, 30_000), "b.example", "en"), (6, "x" * 100_000, "b.example", "en"), (7, " \t\n", "a.example", "en"),
            (8, "é😀 ß " * 50, "a.example", "en")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with further columns that bear names the operators use themselves."""
    extra = ["id", "text_hash", "row", "length", "item", "spans", "secrets", "key", "keep", "fingerprint", "host", "piece"]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"{name} string" for name in extra)
    return spark.createDataFrame([(*row, *(f"own {name}" for name in extra)) for row in odd_rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
