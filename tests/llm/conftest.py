"""Small invented tables with odd rows for the training-data operators."""

from __future__ import annotations

import random

import pytest

from ridelake.llm.workers import share_package

WORDS = ["river", "stone", "lamp", "Éclair", "go", "a", "window", "seven,", "über", "night.", "quiet", "map"]
SCHEMA = "doc_id long, text string, id string, kept boolean, bucket int"


@pytest.fixture(autouse=True)
def package(spark):
    share_package(spark)


def _texts() -> dict[int, str | None]:
    rng = random.Random(4)
    passages = [" ".join(rng.choices(WORDS, k=rng.randint(8, 40))) for _ in range(12)]
    texts: dict[int, str | None] = {}
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 5))]
        texts[3 * i] = "\n".join(parts)
    for i in range(30):  # near copies with one word changed
        words = texts[3 * i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts[1000 + i] = " ".join(words)
    texts |= {2000: None, 2001: "", 2002: " \n\t ", 2003: "one", 2004: "one", 2005: "ab " * 400, 2006: "x" * 9000, 2007: "\n" * 70, 2008: texts[0], 2009: "日本語のテキスト 𝄞 \x00 end"}
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return _texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", None, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
