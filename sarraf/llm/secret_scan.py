"""Secrets in texts, told apart by how many repositories and owners hold the same value.

A value that many owners hold in many repositories is an example that was
copied around; one that few hold looks live, also when a document with it was
mirrored.  All secrets are reported, each with the class it falls into.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.llm.hot_keys import join_by_key
from sarraf.plans import tables

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
#: Known forms, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")
SHORTEST_VALUE = 6
#: Bits for each character above which a string with digits, upper and lower case looks random.
RANDOM_BITS = 3.8
SPANS = "array<struct<start: long, rank: int, kind: string, end: long, value: string>>"


def _looks_random(value: str) -> bool:
    if not (any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= RANDOM_BITS


def candidates(text: str | None) -> list[tuple[int, int, str, int, str]]:
    """Spans (start, rank of the kind, kind, end, hash of the value) by start, in code points."""
    text = text or ""
    found = [(m, 0, m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m, rank, m[0]) for rank, kind in ((1, ACCESS_KEY), (2, HEX)) for m in kind.finditer(text)]
    covered = sorted(m.span() for m, _, _ in found)
    starts, reached = [a for a, _ in covered], [0, *accumulate((b for _, b in covered), max)]
    # Of the known spans that begin before a match ends, none may reach into it.
    found += [(m, 3, m[0]) for m in RANDOM.finditer(text)
              if _looks_random(m[0]) and reached[bisect_left(starts, m.end())] <= m.start()]
    return sorted((m.start(), rank, (*KINDS, "random")[rank], m.end(), hashlib.sha256(value.encode()).hexdigest())
                  for m, rank, value in found)


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> F.Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan(docs: DataFrame, repository: str, owner: str, most_owners: int = 4, most_repositories: int = 9) -> DataFrame:
    """For each row: doc_id, ``base`` and ``spans`` (arrays of spans by start, then kind) and counts.

    ``base`` has the known forms; ``spans`` adds random-looking strings.  A
    span is ``widely_copied`` if more than ``most_owners`` owners hold its
    value, in more than ``most_repositories`` repositories, and else specific
    to its owners; ``n_widely_copied`` and ``n_owner_specific`` count the two.
    ``repository`` and ``owner`` name columns; a null owner or repository
    counts as one of its own.  A null text has no spans.  Values are compared
    by their SHA-256 hash and never written.
    """

    @F.pandas_udf(SPANS)
    def in_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([candidates(t) for t in texts], dtype=object)

    found = tables.stage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.struct(repository).alias("repository"),
        F.struct(owner).alias("owner"), in_texts("text").alias("found")), "secret_candidates")
    single = found.select("row", "repository", "owner", F.explode("found").alias("span")).withColumn(
        "value", F.col("span.value"))
    # Hot values shrink step by step: to one row for each repository, then for each owner.
    held = (single.groupBy("value", "owner", "repository").agg(F.count("*").alias("spans"))
            .groupBy("value", "owner").agg(F.count("*").alias("n"), F.sum("spans").alias("spans"))
            .groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"),
                                  F.sum("spans").alias("n_spans")))
    widely_copied = (F.col("owners") > most_owners) & (F.col("repositories") > most_repositories)
    judged = join_by_key(single, held.withColumn("widely_copied", widely_copied), "value", "n_spans")
    span = F.struct("span.start", "span.rank", "span.kind", "span.end", "owners", "repositories", "widely_copied")
    by_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.count_if(~F.col("widely_copied")).alias("n_owner_specific"),
        F.count_if("widely_copied").alias("n_widely_copied"))
    return found.join(by_row, "row", "left").select(
        "doc_id", F.filter("found", lambda s: s["rank"] < len(KINDS)).alias("base"),
        F.coalesce("spans", F.array()).alias("spans"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_owner_specific", "n_widely_copied")])


def summary(scanned: DataFrame) -> DataFrame:
    """Counts by known form, a hash of the base spans, and all spans as text ``kind:start:end,...``."""
    return scanned.select("doc_id", *map(_count, KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                          _listed(F.col("spans")).alias("spans"), "n_owner_specific", "n_widely_copied")
