"""Linked embeddings and URL filters on small, odd rows."""

from datetime import datetime

import numpy as np

from millstream.llm import embedding_dedup
from millstream.llm.embedding_dedup import linked_embeddings
from millstream.llm.url_filters import filter_captures


def test_links_and_groups_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 16))
    vectors = [(centres[i % 40] + 0.25 * random.standard_normal(16)).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    found = {r["vec_id"]: r for r in linked_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    usable = np.array(vectors[:302], dtype=np.float32).astype(float)
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    near = usable @ usable.T >= 0.9
    group = np.arange(302)
    for _ in range(302):
        group = np.array([group[row].min() for row in near])
    for i in range(302):
        assert tuple(found[i]) == (i, near[i].sum() - 1, group[i], i == group[i])
    for i in range(302, 307):
        assert tuple(found[i]) == (i, 0, i, True)


def test_links_far_apart_in_one_projection_are_found_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE", 40)
    # Two vectors that differ only along the first projection, among random ones.
    along = np.random.default_rng([11, 16]).standard_normal((16, embedding_dedup.PROJECTIONS))[:, 0]
    along /= np.linalg.norm(along)
    across = np.eye(16)[0] - along[0] * along
    across /= np.linalg.norm(across)
    half = np.arccos(0.905) / 2
    pair = [np.cos(half) * across + side * np.sin(half) * along for side in (1, -1)]
    vectors = [v.tolist() for v in (*pair, *np.random.default_rng(2).standard_normal((400, 16)))]
    found = {r["vec_id"]: r for r in linked_embeddings(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    assert found[1]["component_id"] == 0


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("ads.example", day(2), True), ("ads.example", day(5), False), ("Site.example/bad/", day(1), True), (None, day(1), True), ("x.example", None, True)]
    captures = [
        (1, "http://a.ads.example/x", day(1)), (2, "http://a.ads.example/x", day(2)), (3, "http://a.ads.example/x", day(5)), (4, "https://me@SITE.example:80/bad/page?q", day(3)),
        (5, "https://site.example/good/bad/", day(3)), (6, None, day(3)), (7, "nonsense", day(3)), (8, "http://ads.example", None), (9, "http://badads.example/", day(3)),
    ]
    found = filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "pattern string, changed_at timestamp, listed boolean"))
    assert {r["page_id"]: r["pattern"] for r in found.collect()} == {1: None, 2: "ads.example", 3: None, 4: "site.example/bad/", 5: None, 6: None, 7: None, 8: None, 9: None}
