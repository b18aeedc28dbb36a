"""The whole pipeline on a small corpus that the test makes up, and columns with awkward names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sarraf.llm import language_id, line_dedup, mixing, simhash

WORDS = {"en": "the of and with house river water green stone winter letter morning",
         "de": "der die und mit haus fluss wasser gruen stein zwoelf brief morgen"}


def _text(rng, lang, n=60):
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "s", "e"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two sources of 120 documents each; then a copy, a near copy, a benchmark passage, and texts without letters."""
    rng = random.Random(7)
    rows = [(i, _text(rng, lang), lang, source, 0) for i, (lang, source) in enumerate([("en", "a"), ("de", "b")] * 120)]
    passage = " ".join(f"question{i}" for i in range(12))
    rows += [(1000, rows[0][1], None, "b", 0), (1001, rows[1][1].upper(), "de", "a", 0), (1002, f"{_text(rng, 'en')} {passage} end", "en", "a", 0),
             (1003, "12 34 ...", None, "a", 0), (1004, None, None, None, 0)]
    base = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return str(base)


def test_pipeline_keeps_clean_documents_and_spreads_sources(spark, folder):
    written = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert {r.doc_id for r in written} <= set(range(240))
    assert [r.start for r in written] == [sum(r.n_tokens for r in written[:i]) for i in range(len(written))]
    # Source a weighs 3 and is full at twice its size; b gets what is left of 150%: about half of its documents twice or once.
    sources = [r.doc_id % 2 for r in written]
    assert sources.count(0) == 240 and 100 <= sources.count(1) <= 140
    for at in range(0, len(sources) - 90, 90):
        assert abs(sum(sources[at:at + 90]) / 90 - sum(sources) / len(sources)) < 0.25
    ids = [r.doc_id for r in written]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 10


def test_pipeline_of_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_other_columns_pass_whatever_their_names(spark, folder):
    names = ["_text_hash", "text_hash", "row", "dropped", "_dropped", "key", "kept", "lang_pred", "score", "component", "fingerprint",
             "slot", "block", "start", "size", "n", "order"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 40").withColumns({c: F.lit(f"own {c}") for c in names})
    for work in (language_id.keep_identified, simhash.keep_one_per_group, mixing.mix_documents, line_dedup.drop_shared_lines):
        rows = work(docs)
        assert rows.columns[:len(docs.columns)] == docs.columns, work
        found = rows.select(*names).distinct().collect()
        assert [tuple(r) for r in found] == [tuple(f"own {c}" for c in names)], work
