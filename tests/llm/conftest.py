"""Folder and documents shared by the text tests; every text here is made up for them."""

from __future__ import annotations

import random

import pytest

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one two three"), (6, "One two three"), (7, "é" * 3000), (8, "a b " * 30000)]


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, near copies, shared passages and odd texts, with columns that operators use themselves."""
    draw = random.Random(3)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(n))
    rows = list(ODD)
    base, passage = text(90), text(30)
    for i in range(10, 50):
        words = base.split()
        words[draw.randrange(90)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(i, base) for i in range(50, 80)]
    rows += [(i, f"{text(draw.randint(1, 80))} {passage} {text(9)}") for i in range(80, 120)]
    columns = [(i, t, f"s{i % 4}" if i % 7 else None, "en", "x", i) for i, t in rows]
    return spark.createDataFrame(columns, "doc_id long, text string, source string, lang string, id string, size long").repartition(5).cache()


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
