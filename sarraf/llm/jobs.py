"""Ready-made jobs of this subpackage: ``(spark, folder) -> DataFrame`` over the whole tables in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sarraf.llm import (decontaminate, fill_in_middle, language_id, line_dedup, mixing, nearest_neighbours, personal_data,
                        secret_scan, sharding, simhash, spelling, token_files, url_filter)
from sarraf.plans import tables

#: Documents whose crc32 of the id leaves this remainder by 4 are held out from training.
HELD_OUT = 2
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its group of near copies."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; the model learns from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))
    model = language_id.fit(docs.filter(~held_out))
    judged = language_id.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return judged.select("doc_id", "held_out", "lang_pred", "score")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file's content, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: each document's place, length and check sum."""
    return store_tokens(spark, _table(spark, folder, "documents"))


def store_tokens(spark: SparkSession, docs: DataFrame, shuffled: bool = False) -> DataFrame:
    path = tables.new_location(spark, "token_files")
    token_files.write_token_files(docs, path, read_tokenizer(), END_OF_DOCUMENT, shuffled=shuffled)
    return token_files.read_token_files(spark.read.schema(token_files.BLOCK).parquet(path))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """What of each document occurs in the benchmark's items, by windows of ten words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_matches(docs, _table(spark, folder, "benchmark"), window=10).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "match_start", "match_item")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents by source weights 3, 1, 2 in turn takes of each, at 150% of all words."""
    return mixing.mix_report(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document; a document counts as a repository of its source, the owner."""
    docs = _table(spark, folder, "documents")
    return secret_scan.summary(secret_scan.scan(docs, repository="doc_id", owner="source"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that three or more documents share, as counts and a hash of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, shortest=20, documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    return personal_data.summary(personal_data.find_personal_data(_table(spark, folder, "documents")))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Each document's shard and place in it, after a uniform shuffle into shards of equal numbers of documents."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = sharding.shuffle_into_shards(docs, shards)
    # Shards keep their sizes, not their documents, when there is one more; so no shard is known for that case.
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """All longer words of the documents with their usual spelling and the root of their group."""
    return spelling.group_variants(spelling.count_words(docs, shortest=7, least=2), times=10)


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for infilling, with hashes of the new text and of the one rebuilt from it."""
    rows = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(_table(spark, folder, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
