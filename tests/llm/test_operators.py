"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import inspect
import os
import random
import re
import sys
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyspark.llm import (bpe, imatch, jaccard_join, language, line_dedup, nearest, packing, sharding,
                            substring_dedup, url_filter)

DOCUMENTS = "doc_id long, text string, source string, id string, text_key string, host string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, nulls, empty and one-word texts."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "x.", "Mixed", "\x1c"]
    base = [[pick.choice(words) for _ in range(pick.randint(60, 200))] for _ in range(12)]
    rows = [" ".join(b) for b in base]
    for b in base[:6]:
        for _ in range(3):
            near = list(b)
            near[pick.randrange(len(near))] = "changed"
            rows.append(" ".join(near))
    rows += [" ".join(base[7][:70] + base[8][:70]), rows[0], None, "", " \n ", "one", "one", "a b c", "word " * 3000]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 2}", "clash", "clash", None) for i, t in enumerate(texts)], DOCUMENTS)


def words_of(text, lower=False):
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ranks(name):
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_equals_tiktoken_and_round_trips(spark, documents, texts):
    vocabulary = ranks("byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    pick = random.Random(1)
    odd = ["".join(pick.choice("ab 1\n\t .'s é漢\x1c") for _ in range(12)) for _ in range(3000)]
    codec = bpe.Codec(vocabulary)
    for text in [*odd, *(t or "" for t in texts)]:
        packed = codec.packed(text)
        assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()
    decoded = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()
    assert [bytes(r.decoded).decode() for r in decoded] == [r.text or "" for r in decoded]


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(t, True)) else set() for t in texts]
    parent = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_near_duplicates(documents).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("limit, most", [("REGION_SHINGLES", 200), ("REGION_DOCUMENTS", 2)])
def test_large_regions_give_the_same_groups(documents, monkeypatch, limit, most):
    whole = {tuple(r) for r in jaccard_join.link_near_duplicates(documents).collect()}
    monkeypatch.setattr(jaccard_join, limit, most)
    assert {tuple(r) for r in jaccard_join.link_near_duplicates(documents).collect()} == whole


def test_partners_related_to_different_leaders_are_paired(spark):
    """Made-up samples: 9 and 10 are near each other, and each is loosely related to another leader."""
    def ones(start, end):
        return (1 << end) - (1 << start)
    near = ones(0, 50), ones(0, 50) | ones(100, 120)
    bits = {1: 0, 2: near[1] | ones(120, 160), 3: ones(0, 208), 4: ones(1, 208), 5: ones(2, 208), 9: near[0], 10: near[1]}
    rows = [(node, [7], *np.frombuffer(b.to_bytes(32, "little"), "<i8").tolist()) for node, b in bits.items()]
    described = spark.createDataFrame(rows, "node long, bands array<long>, b0 long, b1 long, b2 long, b3 long")
    assert {(9, 10), (10, 9)} & {tuple(r) for r in jaccard_join.related_pairs(described).collect()}


def test_sets_related_to_several_leaders_give_one_pair_each(spark):
    """Made-up samples: all others are loosely related to both 1 and 2, which aren't related to each other."""
    def ones(start, end):
        return (1 << end) - (1 << start)
    bits = [0, ones(0, 60), *(ones(0, 30) ^ ones(100 + i, 101 + i) for i in range(20))]
    rows = [(node, [7], *np.frombuffer(b.to_bytes(32, "little"), "<i8").tolist()) for node, b in enumerate(bits, 1)]
    described = spark.createDataFrame(rows, "node long, bands array<long>, b0 long, b1 long, b2 long, b3 long")
    pairs = {tuple(r) for r in jaccard_join.related_pairs(described).collect()}
    assert len(pairs) == len(bits) - 1 and {node for pair in pairs for node in pair} == set(range(1, len(bits) + 1))


def test_sets_with_many_partners_need_few_pairs(spark):
    """Made-up samples: forty near copies meet in thirty bands, each time without some of the others."""
    rows = [(node, [band if (node * 7 + band * 11) % 5 else 1000 * node + band for band in range(30)], 0, 0, 0, 0) for node in range(40)]
    described = spark.createDataFrame(rows, "node long, bands array<long>, b0 long, b1 long, b2 long, b3 long")
    pairs = {tuple(r) for r in jaccard_join.related_pairs(described).collect()}
    joined = {39}
    for _ in rows:
        joined |= {node for pair in pairs if joined & {*pair} for node in pair}
    assert joined == set(range(40)) and len(pairs) < 50


def test_cells_read_in_parts_join_the_same_sets(monkeypatch):
    pick = np.random.default_rng(5)
    bases = pick.integers(0, 2**63, (6, 4))
    rows = np.array([(cell, 100 * cell + i, *(bases[cell % 6] ^ (1 << pick.integers(0, 48, 4)))) for cell in range(-20, 20) for i in range(cell % 9 + 1)])
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in rows[i:i + 7].T], names=["cell", "node", "b0", "b1", "b2", "b3"])
               for i in range(0, len(rows), 7)]

    def joined():
        graph = {}
        for found in jaccard_join._pairs_in_cells(iter(batches)):
            for a, b in zip(found["a"].to_pylist(), found["b"].to_pylist()):
                whole = graph.get(a, {a}) | graph.get(b, {b})
                graph.update(dict.fromkeys(whole, whole))
        return {frozenset(g) for g in graph.values()}
    whole = joined()
    assert whole == {frozenset(100 * c + i for i in range(c % 9 + 1)) for c in range(-20, 20) if c % 9}
    for limit in (1, 10, 25):
        monkeypatch.setattr(jaccard_join, "_ROWS_AT_ONCE", limit)
        assert joined() == whole


def test_many_related_documents_without_links_need_no_deep_stack():
    sets = [np.array([*range(8), *range(100 + 5 * i, 105 + 5 * i)], np.uint64) for i in range(2000)]
    sets.append(sets[-1])
    usual = sys.getrecursionlimit()
    sys.setrecursionlimit(len(inspect.stack()) + 50)
    try:
        first = jaccard_join.join_region(sets, 80)
    finally:
        sys.setrecursionlimit(usual)
    assert first.tolist() == [*range(2000), 1999]


def test_a_chain_of_revisions_in_a_large_region_is_one_group(spark, monkeypatch):
    """The largest component changes between rounds; links between former largest ones must be found."""
    chain = [" ".join(f"word{k}" for k in range(2 * i, 2 * i + 60)) for i in range(20)]
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", 200)
    monkeypatch.setattr(jaccard_join, "_PIVOTS_PER_ROUND", 2)
    monkeypatch.setattr(jaccard_join, "_PIVOT_GROWTH", 1)
    table = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.link_near_duplicates(table).collect()} == {0}


def test_repeated_passages_equal_brute_force(documents, texts):
    first = {}
    for i, text in enumerate(texts):
        for j in range(len(words_of(text)) - 49):
            first.setdefault(tuple(words_of(text)[j:j + 50]), i)
    for row in substring_dedup.remove_repeated(documents).collect():
        words = words_of(row.text)
        gone = {k for j in range(len(words) - 49) if first[tuple(words[j:j + 50])] < row.doc_id for k in range(j, j + 50)}
        assert row.kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.n_words, row.n_removed, row.id) == (len(words), len(gone), "clash")


def test_short_texts_keep_no_hashes_of_others_in_memory():
    found = [f[:5] for f in substring_dedup._stretches(pa.array(["word " * 40_000, "too short"]), 50)]
    assert all(part.base is None or part.base.nbytes < 10_000 for part in found[1][1:])


def _peak_bytes(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_many_texts_are_hashed_in_little_memory():
    column = pa.array(["some words of a text " * 100] * 1000)
    assert _peak_bytes(lambda: [None for _ in jaccard_join.shingle_sets(column, 5)]) < 16_000_000
    assert _peak_bytes(lambda: [None for _ in substring_dedup._stretches(column, 50)]) < 16_000_000


def test_features_of_new_words_are_not_all_held_at_once():
    model = language.train([("one two three four five six seven eight " * 4, "en"), ("un deux trois quatre cinq six sept huit " * 4, "fr")], rounds=1)
    labeller = language._Labeller(model)
    # Made-up words, all different.
    text = "\n".join(" ".join(f"word{'abcdefghij'[i % 10]}x{i}" for i in range(n, n + 100)) for n in range(0, 40_000, 100))
    assert _peak_bytes(lambda: labeller.shares([text])) < 25_000_000


def test_forms_of_a_word_with_the_same_letters_are_scored_once(monkeypatch):
    model = language.train([("one two three four five six seven eight " * 4, "en"), ("un deux trois quatre cinq six sept huit " * 4, "fr")], rounds=1)
    labeller, features, scored = language._Labeller(model), language.Model.features, []
    monkeypatch.setattr(language.Model, "features", lambda self, word: scored.append(word) or features(self, word))
    # Lower case turns the capital I with a dot into two characters; the second is no letter by itself.
    found = labeller.shares(["Three", "three,", "(THREE) 3three", None, "", "12 --", "\u0130st", "\u0130st".lower()])
    assert sorted(scored) == sorted({"", "three", "\u0130st".lower(), "ist"})
    assert np.allclose(found.sum(axis=1), [1, 1, 2, 0, 0, 0, 1, 1]) and np.allclose(found[0], found[1])


def test_texts_are_rewritten_a_part_of_a_batch_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["a  b"] * 2500, "spans": pa.nulls(2500, pa.list_(pa.int32()))})
    parts = list(substring_dedup._without_spans(iter([batch]), 50))
    assert max(map(len, parts)) <= 1000 and [k for p in parts for k in p["kept"].to_pylist()] == ["a b"] * 2500


def test_packing_keeps_every_id_once(documents, texts):
    vocabulary = ranks("byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    pieces = packing.pack_documents(documents, vocabulary, window=128, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == reference.encode_ordinary(text or "") + [0]
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 128


def test_packing_keeps_no_words_in_memory():
    # Made-up words, each of them new.
    batches = (pa.RecordBatch.from_pydict({"key": [i], "text": [" ".join(f"w{i}x{j}" for j in range(2000))]}) for i in range(20))
    rows = packing._tokenised(SimpleNamespace(value=ranks("byte_bpe_50k.tiktoken")), 1024, 0, True)(batches)
    next(rows)
    tracemalloc.start()
    try:
        assert sum(map(len, rows)) == 19
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()


def test_packed_long_documents_keep_their_pieces_in_order(spark):
    # Made-up texts: one fills windows exactly with its end id, one has many pieces, one is null.
    rows = spark.createDataFrame([(1, "a" + " a" * 14), (2, " b" * 100), (3, None)], "doc_id long, text string")
    pieces = packing.pack_documents(rows, ranks("byte_bpe_50k.tiktoken"), window=8, with_ids=True).collect()
    for i, n in ((1, 16), (2, 101), (3, 1)):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [(p.start, p.length) for p in own] == [(k, min(8, n - k)) for k in range(0, n, 8)]
        assert all((len(p.ids), zlib.crc32(p.ids), p.doc_tokens) == (4 * p.length, p.ids_crc32, n) for p in own)


def test_shards_are_even_and_keep_equal_texts_together(documents, texts):
    rows = sharding.shard_documents(documents, 3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"menu\nown {i}\n\nhalf" if i % 2 else f"menu\nown {i}", "a", None, None, None) for i in range(20)]
    rows += [(50, "menu\nx", "small", None, None, None), (51, None, "a", None, None, None), (52, "menu", None, None, None, None)]
    pages = spark.createDataFrame(rows, DOCUMENTS)
    kept = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(pages, max_ratio=0.6).collect()}
    assert kept[1] == "own 1\n\nhalf" and kept[2] == "own 2"
    assert (kept[50], kept[51], kept[52]) == ("menu\nx", None, "menu") and len(kept) == len(rows)


def test_lines_of_few_pages_or_of_near_copies_are_no_boilerplate(spark):
    """Made-up pages: two on a small host share a line; a quarter of a larger host is near copies."""
    own = [" ".join(f"p{i}x{k}" for k in range(60)) for i in range(31)]
    rows = [(i, f"shared\n{own[i]}" if i < 2 else own[i], "small", None, None, None) for i in range(12)]
    rows += [(100 + i, f"menu\n{own[i]}", "large", None, None, None) for i in range(30)]
    rows += [(200 + i, f"menu\nkept line\n{own[30]} edit{i}", "large", None, None, None) for i in range(10)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == {i: text.removeprefix("menu\n") for i, text, *_ in rows}


def test_menus_go_from_pages_made_mostly_of_template(spark):
    """Made-up pages: forty share a long menu and have five words of their own; twelve are one page with one word changed."""
    menu = "\n".join(" ".join(f"m{i}x{k}" for k in range(6)) for i in range(20))
    rows = [(i, menu + "\n" + " ".join(f"o{i}x{k}" for k in range(5)), "shop", None, None, None) for i in range(40)]
    lines = [[f"l{i}x{k}" for k in range(8)] for i in range(12)]
    rows += [(100 + i, "\n".join(" ".join(["changed", *w[1:]] if j == i else w) for j, w in enumerate(lines)), "news", None, None, None)
             for i in range(12)]
    rows += [(200 + i, " ".join(f"n{i}x{k}" for k in range(60)), "news", None, None, None) for i in range(20)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == {i: text.removeprefix(menu + "\n") for i, text, *_ in rows}


def test_distrust_spreads_against_links(spark):
    link = '<a href="https://{}/">x</a>'
    pages = spark.createDataFrame([
        (1, "http://bad.net/x", ""), (2, "http://Fan.org/y?q", link.format("BAD.net")), (3, "http://ok.org", ""),
        (4, None, None), (5, "no url", ""), (6, "http://sub.good.com/en/1#top", "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, ["net/"], ["good.com/en/"]).collect()}
    assert [got[i].verdict for i in range(1, 7)] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert (got[1].rule, got[2].rule, got[6].rule) == ("net/", None, "good.com/en/")
    assert (got[2].host, got[2].path, got[3].path, got[4].host) == ("fan.org", "/y", "", "")


def test_trust_spreads_to_the_end_on_a_cycle(spark):
    link = '<a href="https://{}/">x</a>'
    pages = spark.createDataFrame([(1, "http://good.com/", link.format("friend.org")), (2, "http://friend.org/", link.format("good.com"))],
                                  "page_id long, url string, html string")
    got = {r.host: r.trust for r in url_filter.judge_urls(pages, ["net/"], ["good.com/"]).collect()}
    assert got["good.com"] == pytest.approx(1 / (1 - 0.85**2), abs=0.01)


def test_fingerprints_follow_the_edit(documents, texts):
    rows = {r.doc_id: r for r in imatch.compare_with_edits(documents, low_idf=0.0).collect()}
    for i, text in enumerate(texts):
        text, following, half = text or "", texts[(i + 1) % len(texts)] or "", len(text or "") // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text) and 0 <= rows[i].near_edited <= 1
    copy = len(texts) - 8
    assert texts[copy] == texts[0] and rows[copy].fingerprint == rows[0].fingerprint


def test_copied_texts_keep_their_characteristic_terms(spark):
    """Made-up texts: half of the table are near copies of one text."""
    own = [[f"t{i}x{k}" for k in range(60)] for i in range(20)]
    copies = [[*own[0][:i], f"changed{i}", *own[0][i + 1:]] for i in range(20)]
    table = spark.createDataFrame([(" ".join(words),) for words in own + copies], "text string")
    known = imatch.lexicon(table, 1.5, 4.0)
    shares = table.select(F.size(F.array_intersect(imatch.terms(F.col("text")), F.lit(known))).alias("n")).collect()
    assert min(r.n for r in shares) >= 50


def test_texts_without_lexicon_terms_are_told_apart(spark):
    pairs = [("red fox", "blue owl", 0.0), ("red fox", "Fox, red!", 1.0), ("red fox", "", 0.0), ("", "!", 1.0)]
    table = spark.createDataFrame(pairs, "a string, b string, expected double")
    alike = imatch.likeness(imatch.signature(F.col("a"), [1]), imatch.signature(F.col("b"), [1]))
    assert all(r.alike == r.expected for r in table.withColumn("alike", alike).collect())


def test_nearest_vectors_reach_high_recall(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(600, 16)).astype("f4")
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1020, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(r.vec_id in np.argsort(-exact[r.query_id])[:5] for r in found)
    assert len(found) == 30 * 5 and hits >= 0.9 * len(found)


def test_languages_of_words_and_texts(spark):
    pick = random.Random(4)
    kinds = {"aa": ["lorna", "belda", "tanda", "orla"], "bb": ["kitzu", "zuvik", "ritzk", "uzik"]}
    rows = [(" ".join(pick.choice(words) + pick.choice(["", ",", "n"]) for _ in range(40)), k)
            for k, words in kinds.items() for _ in range(20)]
    model = language.train(rows)
    table = spark.createDataFrame([(1, "Belda lornan tanda"), (2, "kitzun uzik"), (3, None), (4, "12 !"), (5, "")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(table, model).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_rare_languages_are_trained_on(spark):
    """Made-up texts: one in five thousand is in a rare language, and it is not held out."""
    rows = [(i, "belda orla tanda " * 3, "rare" if i == 2584 else f"common{i % 2}") for i in range(5000)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.labels == ["common0", "common1", "rare"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    vocabulary = ranks("byte_bpe_50k.tiktoken")
    assert line_dedup.drop_boilerplate(none).count() == 0
    assert jaccard_join.link_near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeated(none).count() == 0
    assert packing.pack_documents(none, vocabulary).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert imatch.compare_with_edits(none).count() == 0
    assert language.identify(none, language.train([])).count() == 0
