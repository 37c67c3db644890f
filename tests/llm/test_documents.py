"""Document operators against brute-force versions on small, odd rows."""

import os
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from millstream.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from millstream.llm.mixing import mix_sources, source_rates
from millstream.llm.near_dedup import near_duplicates, without_near_duplicates
from millstream.llm.packing import pack_documents
from millstream.llm.pii import base_spans, find_spans, fit_segment_weights, personal_data
from millstream.llm.repeated_passages import repeated_passages
from millstream.llm.token_counts import UnigramVocabulary, token_counts
from millstream.llm.toxicity import toxicity_scores
from tests.llm.conftest import words


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("block_bytes", [64, 16384])
def test_equal_texts_share_the_largest_id(docs, texts, block_bytes):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    found = by_id(exact_duplicates(docs, block_bytes))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        own = groups[text]
        assert tuple(found[i])[1:] == (max(own), len(own), i == max(own), sha256(text.encode()).hexdigest())


def test_stages_keep_one_copy_with_all_columns(docs, texts):
    exact = without_exact_duplicates(docs.unionByName(docs))
    assert exact.columns == docs.columns
    assert sorted(r["doc_id"] for r in exact.collect()) == sorted({t: i for i, t in texts.items()}.values())
    near = without_near_duplicates(docs)
    assert near.columns == docs.columns
    assert {0, 1, 2} & {r["doc_id"] for r in near.collect()} == {0}


def test_near_duplicates_are_those_with_similar_shingles(docs, texts):
    def shingles(text):
        own = text.split()
        return {tuple(own[i : i + 5]) for i in range(max(len(own) - 4, min(len(own), 1)))}

    sets = {i: shingles(t) for i, t in texts.items()}
    expected = {i: min(j for j in sets if i == j or sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in sets}
    assert {i: r["group_id"] for i, r in by_id(near_duplicates(docs)).items()} == expected


def test_a_few_near_copies_among_many_alike_pages_are_found(spark):
    # Made-up pages from one template are 0.78 alike; thirty pairs share seven more words, which makes them 0.81 alike.
    template = words(50, 404)
    own = [words(1000 + i, 55).split() for i in range(630)]
    for i in range(30):
        own[600 + i][-7:] = own[i][-7:]
    rows = [(i, " ".join(w) + " " + template) for i, w in enumerate(own)]
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["group_id"] for i, r in found.items() if not r["kept"]} == {600 + i: i for i in range(30)}


def test_lines_repeated_within_a_page_do_not_hide_near_copies(spark):
    # Made-up pairs of pages, 0.81 alike, each page with a line of its own that it repeats fifty times.
    rows = [(i, words(2000 + i // 2, 124) + f" {words(3000 + i, 10)}" * 50) for i in range(60)]
    found = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["group_id"] for i, r in found.items()} == {i: i - i % 2 for i in range(60)}


def test_repeated_stretches_go_in_all_places(docs, texts):
    seen = defaultdict(int)
    for text in texts.values():
        data = text.encode()
        for i in range(len(data) - 199):
            seen[data[i : i + 200]] += 1
    found = by_id(repeated_passages(docs))
    for i, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - 199):
            if seen[data[j : j + 200]] > 1:
                gone[j : j + 200] = True
        spans = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        kept = sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
        assert tuple(found[i])[1:] == (len(data), int(gone.sum()), spans, kept)


def test_pieces_hold_the_tokenizers_ids_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = np.array(ids[start : start + 2048], "<u4")
            expected.add((i, piece, start, len(own), zlib.crc32(own.tobytes())))
    rows = pack_documents(docs).collect()
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 2048) + 1


def test_token_counts_equal_the_unigram_tokenizers(spark, docs, texts):
    from tokenizers import Tokenizer, models, normalizers

    vocabulary = UnigramVocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    least = min(vocabulary.scores.values())
    pieces = [("<unk>", 0.0), *vocabulary.scores.items(), *((f"<0x{i:02X}>", least) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    code = "  def f(x):\r\n\t\tif x:\n\n        return  [x,\t1]   \n é\n\u3000end▁ of \n"
    found = by_id(token_counts(docs.select("doc_id", "text").unionByName(spark.createDataFrame([(99, code)], "doc_id long, text string"))))
    for i, text in (texts | {99: code}).items():
        assert found[i]["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Made-up contact data in usual and broken forms.
PII_TEXT = "é a.b@c.d_x@e.f.g @no a@b 10.0.0.1.2 300.1.1.1 0010.2.3.4 +1 (555) 010-9999 +12 4111 1111 1111 1111 4111-1111-1111-1112 x@y..z"


def test_base_spans_are_the_leftmost_matches():
    spans = base_spans(PII_TEXT)
    for kind, pattern in PATTERNS.items():
        expected = [m.span() for m in re.finditer(pattern, PII_TEXT)]
        if kind == "ip":
            expected = [s for s in expected if all(int(p) <= 255 for p in PII_TEXT[slice(*s)].split("."))]
        if kind == "phone":
            expected = [s for s in expected if 9 <= len(re.sub("[^0-9]", "", PII_TEXT[slice(*s)])) <= 15]
        assert [(a, b) for k, a, b in spans if k == kind] == expected
    assert "card" not in [k for k, _, _ in spans]


def test_the_random_field_adds_respelt_spans_and_leaves_plain_numbers():
    # Made-up sentences with phone numbers, addresses and harmless numbers.
    fit = [f"call +1 (555) {i:03d}-{1000 + i} now or write to user{i}@mail{i}.example.com on day {i} of 20{i % 90 + 10}, item {i * 7919}" for i in range(80)]
    weights = fit_segment_weights(fit)
    base, every = find_spans("please call 001 (555) 123-4567 today about 1234 items in 2021", weights)
    assert base == [] and [k for k, _, _ in every] == ["phone"]


def test_poisson_rates_bring_sources_to_their_weights(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', 10) as text", "if(id % 4 = 0, 'small', 'large') as source")
    rates = {r["source"]: r["rate"] for r in source_rates(docs, {"small": 1.0, "large": 1.0}).collect()}
    assert rates == pytest.approx({"small": 2.0, "large": 2 / 3})
    mixed = mix_sources(docs, {"small": 1.0, "large": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10_000, rel=0.04) and counts["large"] == pytest.approx(10_000, rel=0.04)
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mix_sources(docs, {"small": 1.0, "large": 1.0}).collect()))


def test_toxicity_is_learnt_from_labels_that_are_not_held_out(spark):
    # Invented insults stand for toxic language.
    rows = [(i, words(i, 60) + (" you zzfool are a qqscum and zzfool" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_scores(table.drop("toxic"), table.drop("text")).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    held = [r for r in found if r["held_out"]]
    assert sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in held) >= 0.95 * len(held)
    none = toxicity_scores(table.drop("toxic"), table.drop("text").limit(0)).collect()
    assert len(none) == 600 and {r["score"] for r in none} == {0.0}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, repeated_passages, pack_documents, token_counts, personal_data, mix_sources])
def test_empty_tables_give_empty_results(no_docs, operator):
    assert operator(no_docs).count() == 0
