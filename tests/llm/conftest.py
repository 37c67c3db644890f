"""Small documents with odd rows, shared by the operator tests. All texts are made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, name string"


def words(seed: int, n: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices("abcdefgh", k=own.randint(2, 7))) for _ in range(n))


def rows() -> list[tuple]:
    base = words(1, 120)
    near = base.split()
    near[60] = "changed"
    passage = words(7, 70)
    texts = [base, base, " ".join(near), None, "", " \n ", "one two", words(2, 400), words(3, 90) + " " + passage, words(4, 90) + " " + passage + " " + words(5, 9), "aaaa" * 200, words(6, 20_000), "é ñ 한글 \U0001f600 \x1c end"]
    return [(i, t, None if i % 5 == 0 else "en", None if i == 4 else f"s{i % 3}", 1, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in rows()}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
