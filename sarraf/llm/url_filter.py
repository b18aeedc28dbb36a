"""Block and allow lists for URLs, in a trie over reversed host labels and then path segments."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Judges all urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: Entries of one trie; every task holds a copy, so longer lists are refused.
MOST_RULES = 1_000_000
HOST = r"://([^/?#]*)"
PATH = r"://[^/?#]*([^?#]*)"
#: Key of a node's rules: (rest of the path, rule), longest rest first.  No label or segment is None.
ENDS = None


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: host labels from the last to the first, ``/``, then whole path segments."""
    root: dict = {}
    for n, rule in enumerate(rules):
        if n >= MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules: filter by a join on host suffixes instead")
        *segments, rest = rule.path.split("/")
        node = root
        for label in [*reversed(rule.host.split(".")), "/", *segments]:
            node = node.setdefault(label, {})
        node.setdefault(ENDS, []).append((rest, rule))
        node[ENDS].sort(key=lambda end: -len(end[0]))
    return root


def _longest_in_path(node: dict, segments: list[str]) -> Rule | None:
    best = None
    for segment in segments:
        best = next((rule for rest, rule in node.get(ENDS, ()) if segment.startswith(rest)), best)
        if segment not in node:
            break
        node = node[segment]
    return best


def longest_match(trie: dict, host: str, path: str) -> Rule | None:
    """The rule with most host labels, and of these the longest path, that fits."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        if label not in node:
            break
        node = node[label]
        if "/" in node:
            best = _longest_in_path(node["/"], segments) or best
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the rule that fits, or null) and ``verdict``.

    The host is lower-cased (A-Z) and keeps a port or user name, so such a url
    fits no rule.  A null url or one without ``://`` has an empty host and
    path.  ``verdict`` is the rule's, or ``otherwise``.  Existing columns of
    these names are replaced.
    """
    trie = build_trie(rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie, h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                             "verdict": [r.verdict if r else otherwise for r in found]})

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce("url", F.lit(""))
    parted = pages.withColumns({
        "host": F.translate(F.regexp_extract(url, HOST, 1), letters, letters.lower()), "path": F.regexp_extract(url, PATH, 1)})
    judged = parted.withColumn("_judged", judge.asNondeterministic()("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
