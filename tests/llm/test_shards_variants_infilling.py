"""Exact shards, spelling variants and infilling against plain versions.  All texts and words are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from sarraf.llm import fill_in_middle, sharding, spelling


# ---------------------------------------------------------------- shards

@pytest.mark.parametrize("good, other, draws", [(30, 70, 20), (5, 0, 3), (0, 4, 2), (3, 2, 5), (4, 9, 0), (2, 100_000, 1)])
def test_draws_without_replacement(spark, good, other, draws):
    points = 20_000
    uniform = spark.range(points).select(((F.col("id") + 0.5) / points).alias("u"))
    found = uniform.select(sharding.hypergeometric(F.lit(good), F.lit(other), F.lit(draws), F.col("u")).alias("x"))
    shares = {r.x: r["count"] / points for r in found.groupBy("x").count().collect()}
    for x in range(draws + 1):
        chance = comb(good, x) * comb(other, draws - x) / comb(good + other, draws)
        assert abs(shares.get(x, 0) - chance) < 2 / points


def test_matrix_keeps_both_margins(spark):
    sizes = [0, 7, 1, 300, 64, 2, 90, 0, 36]
    parts = spark.createDataFrame([(i * 3, n) for i, n in enumerate(sizes) if n], "part long, n long")
    drawn = []
    for seed in range(8):
        rows = {r.part: r.places for r in sharding.communication_matrix(parts, [200, 150, 100, 50], seed).collect()}
        assert {p: sum(v) for p, v in rows.items()} == {i * 3: n for i, n in enumerate(sizes) if n}
        assert [sum(v) for v in zip(*rows.values())] == [200, 150, 100, 50] and min(map(min, rows.values())) >= 0
        drawn.append(rows[9][0])
    assert len(set(drawn)) > 2 and abs(sum(drawn) / 8 - 120) < 15  # 300 of 500 rows for 200 places


def test_every_row_gets_a_slot_of_its_own(spark):
    rows = [(i % 90, None if i % 7 == 0 else f"text {i % 50}", {"k": i % 3}, i) for i in range(403)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, params map<string,int>, shard int").repartition(5)
    dealt = sharding.shuffle_into_shards(docs, 4).collect()
    assert Counter((r.doc_id, r.text) for r in dealt) == Counter((a, b) for a, b, _, _ in rows)
    slots = sorted((r.shard, r.slot) for r in dealt)
    assert slots == [(s, i) for s, n in enumerate([101, 101, 101, 100]) for i in range(n)]
    few = sharding.shuffle_into_shards(docs.limit(2).select("text"), 4)
    assert few.columns == ["text", "shard", "slot"] and sorted(r.shard for r in few.collect()) == [0, 1]
    assert sharding.shuffle_into_shards(docs.limit(0), 4).collect() == []


def test_shards_are_random(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 40)  # several blocks in a shard
    rows = spark.range(2000).repartition(7)
    dealt = {r.id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, 5).collect()}
    assert dealt == {r.id: (r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, 5).collect()}
    together = sum(dealt[i][0] == dealt[i + 1][0] for i in range(1999)) / 1999
    in_order = sum(dealt[i][1] < dealt[i + 1][1] for i in range(1999)) / 1999
    assert abs(together - 0.2) < 0.04 and abs(in_order - 0.5) < 0.05


# ---------------------------------------------------------------- spelling variants

def _plain_groups(counts, times):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    close = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best
    root = {}
    for w in counts:
        root[w] = w
        while root[w] in form:
            root[w] = form[root[w]]
    return {(w, form.get(w), root[w], n, len(close[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_comparing_all_words(spark, seed):
    rng = random.Random(seed)
    letters = "abÀÿ𝒳"  # one of them beyond 16 bits
    counts = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 2, 5, 11, 30, 100, 1000])
              for _ in range(400)}
    counts |= {"b" * 3000: 2, "b" * 3001: 40, "b" * 3002: 800}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert set(map(tuple, spelling.group_variants(words, times=3).collect())) == _plain_groups(counts, 3)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Übung übung Ubung", "x" * 50_000 + " LATELY lately", None, "", "lately–lately7lately", "x" * 50_000, "naïve_naïve ÑANDÚ ×÷"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.count_words(docs, shortest=5, least=2).collect()}
    assert got == {"lately": 5, "x" * 50_000: 2, "naïve": 2}
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).collect() == []
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], "word string, n long"), times=1)


# ---------------------------------------------------------------- infilling

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def _plain_infilling(doc_id, text, seed, rearranged, suffix_first):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or h[2] % 100 >= rearranged or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < suffix_first else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), output


def test_infilling_matches_cutting_units_one_by_one(spark):
    rng = random.Random(4)
    pieces = ["a", "Z", "word", " ", "\n", "0", "@", "[", "`", "{", "\x7f", "é", "سلام", "漢", "😀", "\x00", "<", "P>", "<S", "é"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 2, 7, 8, 9, 40, 300]))) for _ in range(600)]
    texts += ["abc" * 40_000 + " " + "é" * 50_000, "has <M> in it", "a" * 8, "é" * 4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string").repartition(4)
    rows = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(docs, seed=3, suffix_first=50)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == _plain_infilling(r.doc_id, texts[r.doc_id], 3, 90, 50)
        assert r.restored == texts[r.doc_id]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_infilling_of_nulls_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "one two"), (None, "one two"), (2, "")], "doc_id long, text string")
    rows = fill_in_middle.fill_in_middle(docs, rearranged=100).collect()
    assert sorted((r.doc_id or 0, r.n, r.form == "plain") for r in rows) == [(0, 3, False), (0, 3, False), (1, 0, True), (2, 0, True)]
    assert len({r.text for r in rows if r.doc_id is None}) == 1
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []
