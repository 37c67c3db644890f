"""Repeated lines and whitened embeddings against brute force on small, odd rows."""

from collections import defaultdict

import numpy as np
import pytest

from millstream.llm.line_dedup import without_repeated_lines
from millstream.llm.whitening import whiten_embeddings

# Made-up pages with shared lines in several spellings.
PAGES = {
    1: "Copyright Example Ltd\nfirst page\nsame long line\nsame long line\n",
    2: " copyright example LTD\t\nsecond page text\n\n\nshort",
    3: "same long line\r\nshort\nCOPYRIGHT EXAMPLE LTD",
    4: None, 5: "", 6: "\n", 7: "same long line", 8: "ÉTAGE numéro un\nétage numéro un", 9: "éTAGE numéro un",
    10: "x" * 100_000 + "\n" + "own line of the page\n" * 3000, 11: "own line of the page\nlast line stays",
    12: "123456789\n1234567890", 13: "123456789\n1234567890\v",
}


def expected(pages: dict, min_documents: int) -> dict:
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in pages.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in pages.items():
        lines = (text or "").split("\n")
        kept = [l for l in lines if len(key(l)) < 10 or len(holders[key(l)]) < min_documents or min(holders[key(l)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("min_documents", [2, 3])
def test_lines_stay_in_the_first_document_that_holds_them(spark, min_documents):
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in PAGES.items()], "doc_id long, text string, place int, lines string")
    found = {r["doc_id"]: tuple(r)[1:] for r in without_repeated_lines(docs, min_documents=min_documents).collect()}
    assert found == expected(PAGES, min_documents)


def test_repeated_rows_and_empty_tables_of_lines(spark, no_docs):
    rows = [(1, "a shared long line"), (1, "a shared long line"), (2, "a shared long line"), (None, "a shared long line")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 1)]
    assert without_repeated_lines(no_docs).count() == 0


def whitened_rows(spark, vectors, **options):
    frame = spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string, weight int")
    return {r["vec_id"]: r for r in whiten_embeddings(frame, **options).collect()}


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors_equal_a_dense_computation(spark, weigh_copies):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((400, 8)) @ random.standard_normal((8, 8)) / 3).tolist()
    vectors += [vectors[0]] * 300
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0] * 5]
    found = whitened_rows(spark, vectors + odd, weigh_copies=weigh_copies)
    assert found.keys() == set(range(700))
    x = np.floor(np.array(vectors) * 256).astype(int)
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, directions = variances[::-1][:4], directions[:, ::-1][:, :4]
    mine = np.array([found[i]["whitened"] for i in range(700)])
    dense = (x - sums / n) @ directions / np.sqrt(variances)
    assert np.abs(np.abs(mine) - np.abs(dense)).max() < 1e-8
    assert [int(found[i]["deviation"]) for i in range(700)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found[5]["n"] == n and found[5]["identity_error"] < 1e-9
    assert np.allclose(found[5]["explained"], variances / np.trace(np.cov(fit.T, bias=True)))


def test_vectors_without_variance_and_huge_ones(spark):
    assert whitened_rows(spark, []) == {}
    assert whitened_rows(spark, [None, []]) == {}
    alone = whitened_rows(spark, [[1.0, 2.0], [1.0, 2.0]])
    assert [(r["n"], r["deviation"], r["whitened"]) for r in alone.values()] == [(1, 0, []), (1, 0, [])]
    huge = whitened_rows(spark, [[1e12, 0.0], [-1e12, 1.0], [3.0, 2.0]])
    x = np.floor(np.array([[1e12, 0.0], [-1e12, 1.0], [3.0, 2.0]]) * 256).astype(int).astype(object)
    away = 3 * x - x.sum(axis=0)
    assert [int(huge[i]["deviation"]) for i in range(3)] == list((away * away).sum(axis=1))
