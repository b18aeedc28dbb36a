"""Near duplicates, neighbours, languages, mixing and token files on small rows."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sarraf.llm import components, jobs, language_id, mixing, nearest_neighbours, simhash, simple8b, token_files


@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2 ** 64 - 1)), max_size=3000))
@settings(max_examples=60, deadline=None)
def test_packed_integers_come_back(values):
    array = np.array(values, dtype=np.uint64)
    assert (simple8b.decode(*simple8b.encode(array)) == array).all()


def plain_labels(values, max_bits):
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= max_bits
    while True:
        least = np.where(near, label, len(values)).min(axis=1)
        if (least == label).all():
            return label
        label = least


@pytest.mark.parametrize("chunk", [20_000, 7])
def test_close_fingerprints_are_connected(spark, chunk):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2 ** 63, 2 ** 63 - 1, 20)
    flips = [sum(1 << int(b) for b in rng.choice(60, rng.integers(0, 4), replace=False)) for _ in range(300)]
    values = np.unique(np.concatenate([centres, rng.choice(centres, 300) ^ np.array(flips)]))
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = components.connected_components(simhash.close_links(frame, 3, chunk)).collect()
    component = {r.node: r.component for r in found}
    got = [component.get(int(v), int(v)) for v in values]
    expected = [int(values[at]) for at in plain_labels(values, 3)]
    assert got == expected


def test_near_duplicate_groups(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (4, text + " more"), (9, None), (8, ""), (8, ""), (1, "a b"), (None, "other words here now")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component long")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {5: 3, 3: 3, 4: 3, 9: 8, 8: 8, 1: 1, None: None}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 8]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 24)))]
    vectors += [(1000 + i, [1.0] * 24) for i in range(40)]  # a group of equal vectors
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] + [1.0] * 23), (None, [1.0] * 24), (2100, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(frame, F.col("vec_id") % 100 == 0).collect()
    ids, table = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    hits = 0
    for query in ids[ids % 100 == 0]:
        distance = np.sqrt(((table - table[ids == query]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 11))
        hits += len({i for _, i in own} & set(best))
    assert hits >= 0.9 * 10 * (ids % 100 == 0).sum()
    assert {r.vec_id for r in found if r.query_id == 1000} == set(range(1001, 1011))
    few = nearest_neighbours.nearest(frame.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3


def test_languages_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet")).select("doc_id", "lang")
    judged = jobs.document_languages(spark, sf).filter("held_out").join(docs.filter("lang is not null"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in judged]) > 0.95


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr"), (3, None, "en"), (4, "12 ½ !", None), (5, "the chat the", None)],
                                 "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert got[1][0] == got[5][0] == "en" and got[2][0] == "fr" and got[3] == got[4] == ("und", 0.0)
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [1, 2, 5]
    with pytest.raises(ValueError, match="lang"):
        language_id.keep_identified(docs.filter("lang is null"))
    assert language_id.keep_identified(docs.limit(0)).count() == 0
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}


def plain_targets(sizes, weights, share, most):
    """Share out by weight again and again, until no source is above its limit."""
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    open_ = set(sizes)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in list(open_):
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_source_mix(spark):
    rng = np.random.default_rng(1)
    sources = ["a", "b", "é", "z", None]
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 60))), sources[min(int(rng.exponential(1)), 4)]) for i in range(3000)]
    rows += [(1, "one two", "a"), (1, "one two", "a"), (7, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(docs).collect()
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in sources}
    expected = plain_targets(sizes, dict(zip(sources, [3, 1, 2, 3, 1])), 1.5, 2)
    for source in sources:
        own = [r for r in got if r.source_size == sizes[source]]
        assert own[0].target == pytest.approx(expected[source])
        assert sum(r.taken for r in own) == pytest.approx(expected[source], rel=0.03)
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_report(docs.repartition(5)).collect()))
    mixed = mixing.mix_documents(docs)
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert mixed.columns == docs.columns and words == pytest.approx(1.5 * sum(sizes.values()), rel=0.02)
    assert mixing.mix_report(docs.limit(0)).count() == mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixed_documents_stay_whole(spark):
    rows = [(i, " ".join(f"{s}{n}" for n in range(1000)), s, 7) for i, s in enumerate("abcde")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed = [tuple(r) for r in mixing.mix_documents(docs).collect()]
    assert set(mixed) == set(rows) and all(mixed.count(r) <= 2 for r in rows)


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    # Made-up texts with what the tokenizer treats in special ways.
    texts = ["Don't stop, it's 12.5% off...", None, "", "ÉCOLE école école ΣΑΣ", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 5000,
             "tab\tnew space end.", "word. word, word; (word)",
             "İstanbul DİYARBAKIR. Ǆ Aİ. \u095d,"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "again"), (None, "no id")], "doc_id long, text string")
    path, content = str(tmp_path / "tokens"), jobs.read_tokenizer()
    token_files.write_token_files(docs, path, content, end_id=2, block_ids=50)
    got = token_files.read_token_files(spark.read.parquet(path)).orderBy("start").collect()
    rows = sorted(map(tuple, docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    tokenizer, start = Tokenizer.from_str(content), 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
