"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits agree on at
least ``BLOCKS - max_bits`` of ``BLOCKS`` blocks of bits.  Every choice of
that many blocks is a key; fingerprints that share a key are compared bit by
bit.  Equal fingerprints are merged before, so copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.llm.components import connected_components
from sarraf.llm.hot_keys import join_by_key
from sarraf.plans import tables

BLOCKS = 6
#: Fingerprints compared in one task; a larger group is cut into pairs of chunks of this size.
CHUNK = 20_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (long): bit i is set if it is set in over half of the word shingles' XXH64 hashes."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprint("text"))


def _block_masks(max_bits: int) -> list[int]:
    """For each choice of BLOCKS - max_bits blocks, the mask of their bits, as signed 64-bit integers."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what pairs of close members connect: one fewer than members, at most."""
    links, waiting = [], members
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            close = np.bitwise_count(waiting ^ at) <= max_bits
            near, waiting = waiting[close], waiting[~close]
            links += zip(repeat(int(at)), near.tolist())
            reached += list(near)
    return links


def _link_groups(max_bits: int):
    """Search sorted rows (key, member) group by group; a group may go on in the next Arrow batch."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_key, rest = np.empty((0, 4), np.int64), np.empty(0, np.int64)
        for batch in batches:
            key = np.concatenate([rest_key, np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)])
            member = np.concatenate([rest, batch.column(4).to_numpy()])
            ends = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            start, links = 0, []
            for end in ends:
                links += _spanning_links(member[start:end], max_bits)
                start = end
            rest_key, rest = key[start:], member[start:]
            yield _links_batch(links)
        yield _links_batch(_spanning_links(rest, max_bits))

    return search


def _links_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def close_links(fingerprints: DataFrame, max_bits: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other, directly or by steps.

    ``fingerprints`` has distinct non-null values in ``fingerprint``.  Within
    a group that shares a key, only a spanning set of links is made, not all
    pairs.  A group of more than ``chunk`` members is dealt over several
    tasks, one for each pair of its chunks, so no task holds it whole.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    keys = F.array(*[F.struct(F.lit(i).cast("long").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_block_masks(max_bits))])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("key.*", "fingerprint")
    shared = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / chunk)
    own = F.pmod(F.xxhash64("fingerprint"), chunks)
    other = F.explode(F.when(chunks > 1, F.filter(F.sequence(F.lit(0), chunks - 1), lambda c: c != F.col("own")))
                      .otherwise(F.array(F.lit(0).cast("long"))))
    members = (keyed.join(shared, ["choice", "bits"]).withColumn("own", own).withColumn("other", other)
               .select("choice", "bits", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                       "fingerprint"))
    group = ["choice", "bits", "one", "two"]
    return (members.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_link_groups(max_bits), "a long, b long").distinct())


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """doc_id, text_hash, fingerprint, the group's label ``component`` and its least doc_id, for each row."""
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = tables.stage(with_fingerprint(source, shingle).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    labels = connected_components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    ids = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return join_by_key(prints, labelled.join(ids, "component").drop("least_id"), "fingerprint", "copies")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """For each document: doc_id, ``fingerprint`` (long) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the least doc_id reachable over links.  Null,
    empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows each give a row.  Other columns of ``docs`` are ignored.
    """
    return _grouped(docs, shingle, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: a row with the group's least doc_id.

    All columns are kept.  Where rows repeat that doc_id, one of them stays;
    null ids come first.
    """
    kept = (_grouped(docs, shingle, max_bits).groupBy("component")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows["doc_id"].eqNullSafe(kept["doc_id"]) & (rows["text_hash"] == kept["text_hash"])
    # Only identical keys meet in the last step; the join has brought them to one partition already.
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
