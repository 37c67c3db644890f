"""Periodic runs against a search of every period at every place."""

import random

from millstream.llm.periodic_runs import WORD, periodic_runs


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs, taken, n = [], set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q) and (i, j + q) not in taken:
                taken.add((i, j + q))
                runs.append((i, j + q - i, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def sample_texts() -> list[str | None]:
    own = random.Random(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a b \x1c c", "a b " * 3 + "a b", "x " + "a b c " * 4 + "a b d", "a " * 3000, "a b c a b c d " * 500]
    for n in range(1500):
        letters = "abcdefgh"[: own.randint(1, 8)]
        words = own.choices(letters, k=own.randint(1, 60))
        for _ in range(own.randint(0, 3)):
            at, size = own.randrange(len(words)), own.randint(1, 9)
            words[at:at] = words[at : at + size] * own.randint(1, 9) + words[at : at + own.randint(0, size)]
        texts.append(own.choice([" ", "\n", " \t"]).join(words))
    # Fibonacci words hold many overlapping loops of different lengths.
    a, b = ["a"], ["a", "b"]
    while len(b) < 400:
        a, b = b, b + a
    texts += [" ".join(b), " ".join((b[:13] * 5 + b[:21] * 5) * 4)]
    return texts


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = sample_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert found.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["text"] == collapsed(words, runs)


def test_repeated_rows_and_empty_tables(spark, no_docs):
    rows = periodic_runs(spark.createDataFrame([(1, "b b b b b b b c")] * 3, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["text"], len(r["runs"])) for r in rows] == [(1, "b c", 1)] * 3
    assert periodic_runs(no_docs).count() == 0
