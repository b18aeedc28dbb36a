"""Benchmark decontamination with suffix arrays over shards of the training text.

Each shard (some documents of one Arrow batch) gets an array of its word suffixes
in lexicographic order, to the depth of a window.  Every suffix of every
benchmark item is then looked up by binary search, which finds all places
where the window that begins there occurs.  Windows that follow each other in
both texts join to the longest verbatim match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sarraf.plans import tables

#: In UTF-8, with A-Z lower-cased: runs of digits, a-z and all characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Benchmark words that are searched for at once and held by each task.
BLOCK_WORDS = 2_000_000
#: Words of a shard, unless one document has more.
SHARD_WORDS = 1_000_000

FOUND = {"n_words": "long", "n_hit": "long", "items": "array<string>", "longest_match": "long", "match_start": "long",
         "match_item": "string", "spans": "array<struct<start: long, end: long>>"}
FOUND_TYPE = ", ".join(f"{name} {kind}" for name, kind in FOUND.items())


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Suffixes:
    """The windows of benchmark items, each distinct word sequence once."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        ids_of: dict[tuple[bytes, ...], set] = defaultdict(set)
        for item_id, item in items:
            ids_of[tuple(item)].add(item_id)
        ids_of.pop((), None)
        self.vocabulary: dict[bytes, int] = {}
        self.items = [sorted(i for i in ids if i is not None) for ids in ids_of.values()]
        rows, lengths, owners, places = [], [], [], []
        for owner, item in enumerate(ids_of):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in item]
            length = min(window, len(numbers))
            for i in range(len(numbers) - length + 1):
                rows.append(numbers[i:i + length] + [0] * (window - length))
                lengths.append(length)
                owners.append(owner)
                places.append(i)
        self.window = window
        windows, self.which = np.unique(np.array(rows, dtype=">u4").reshape(-1, window), axis=0, return_inverse=True)
        self.which = self.which.ravel()
        self.owners, self.places = np.array(owners, np.int64), np.array(places, np.int64)
        self.lengths = np.zeros(len(windows), np.int64)
        self.lengths[self.which] = lengths
        # Text positions are compared as byte strings; the upper bound has the largest bytes after the window.
        beyond = np.arange(window) >= self.lengths[:, None]
        self.low = as_strings(windows)
        self.high = as_strings(np.where(beyond, 0xFFFFFFFF, windows))
        # Benchmark places by distinct window.
        self.by_window = np.argsort(self.which, kind="stable")
        self.window_ends = np.cumsum(np.bincount(self.which, minlength=len(windows)))


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(rows, dtype=">u4")
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges [start, end), and the index of each one's range."""
    counts = ends - starts
    which = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[which], which


def numbered(text: str | None, suffixes: Suffixes) -> np.ndarray:
    """The text's words as numbers; a word that no item has is 0, as no match can hold it."""
    found = words(text)
    return np.fromiter(map(suffixes.vocabulary.get, found, repeat(0)), np.uint32, len(found))


def search_shard(docs: list[np.ndarray], suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a benchmark window: its place in the shard, whose documents a zero parts, and its number."""
    window = suffixes.window
    if not len(suffixes.lengths):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    zero = np.zeros(1, np.uint32)
    text = np.concatenate([part for d in docs for part in (d, zero)] + [np.zeros(window, np.uint32)])
    gaps = np.flatnonzero(text == 0)
    known = gaps[np.searchsorted(gaps, np.arange(len(text) - window))] - np.arange(len(text) - window)
    places = np.flatnonzero(known >= suffixes.lengths.min())
    keys = as_strings(np.lib.stride_tricks.sliding_window_view(text, window)[places])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at, which = _spread(np.searchsorted(keys, suffixes.low), np.searchsorted(keys, suffixes.high, side="right"))
    return places[order[at]], which


def _find(suffixes: Suffixes, texts: pd.Series, earlier: pd.Series) -> pd.DataFrame:
    rows, shard, size = [], [], 0
    for text in texts:
        shard.append(numbered(text, suffixes))
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            rows += _find_in_shard(suffixes, shard, earlier.iloc[len(rows):])
            shard, size = [], 0
    rows += _find_in_shard(suffixes, shard, earlier.iloc[len(rows):])
    return pd.DataFrame(rows, columns=list(FOUND))


def _find_in_shard(suffixes: Suffixes, docs: list[np.ndarray], earlier: pd.Series) -> list[tuple]:
    sizes = np.array([len(d) for d in docs], dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    place, window = search_shard(docs, suffixes)
    doc = np.searchsorted(begins, place, side="right") - 1
    rows = [_merge(n, [], [], (0, None, None), before) for n, before in zip(sizes.tolist(), earlier)]
    order = np.argsort(doc, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
        d = doc[own[0]]
        start, kind = place[own] - begins[d], window[own]
        items = {i for owner in np.unique(suffixes.owners[suffixes.by_window[_places_of(suffixes, np.unique(kind))[0]]])
                 for i in suffixes.items[owner]}
        spans = np.stack([start, start + suffixes.lengths[kind]], axis=1).tolist()
        rows[d] = _merge(int(sizes[d]), items, spans, _longest(suffixes, start, kind), earlier.iloc[d])
    return rows


def _places_of(suffixes: Suffixes, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.where(kind > 0, suffixes.window_ends[kind - 1], 0)
    return _spread(starts, suffixes.window_ends[kind])


def _longest(suffixes: Suffixes, start: np.ndarray, kind: np.ndarray) -> tuple[int, int, str | None]:
    """Length, place and item of the longest match: windows on one diagonal of text and item, without a gap."""
    at, hit = _places_of(suffixes, kind)
    place = suffixes.by_window[at]
    owner, start, kind = suffixes.owners[place], start[hit], kind[hit]
    diagonal = start - suffixes.places[place]
    order = np.lexsort((start, diagonal, owner))
    owner, start, diagonal, kind = owner[order], start[order], diagonal[order], kind[order]
    breaks = np.flatnonzero((np.diff(owner) != 0) | (np.diff(diagonal) != 0) | (np.diff(start) != 1)) + 1
    first = np.concatenate([[0], breaks])
    last = np.concatenate([breaks, [len(start)]]) - 1
    length = start[last] - start[first] + suffixes.lengths[kind[last]]
    best = int(length.argmax())
    ids = suffixes.items[owner[first[best]]]
    return int(length[best]), int(start[first[best]]), ids[0] if ids else None


def _merge(n_words: int, items, spans: list, longest: tuple, before: dict | None) -> tuple:
    """One document's result, joined with what earlier blocks of the benchmark gave."""
    if before is not None:
        items = {*items, *before["items"]}
        spans = spans + [[s["start"], s["end"]] for s in before["spans"]]
        longest = max(longest, (before["longest_match"], before["match_start"], before["match_item"]), key=lambda x: x[0])
    joined: list[list[int]] = []
    for a, b in sorted(spans):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    return (n_words, sum(b - a for a, b in joined), sorted(items), *longest,
            [{"start": a, "end": b} for a, b in joined])


def _benchmark_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of bounded size, one after another."""
    items, size, first = [], 0, True
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((row["item_id"], words(row["text"])))
        size += len(items[-1][1])
        if size >= block_words:
            yield Suffixes(items, window)
            items, size, first = [], 0, False
    if size or first:
        yield Suffixes(items, window)


def _searcher(suffixes: Suffixes) -> Callable:
    @F.pandas_udf(FOUND_TYPE)
    def find(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        return _find(suffixes, texts, earlier["found"])

    return find.asNondeterministic()


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS,
                 into: str = "contamination") -> DataFrame:
    """Add a struct column ``into`` that says what of each whole text occurs in ``benchmark``.

    ``n_words``: words of the text.  ``n_hit``: those inside an occurrence of
    ``window`` consecutive words of an item, or of a whole shorter item.
    ``items``: ids of the items found, sorted as strings.  ``longest_match``,
    ``match_start``, ``match_item``: length, first word and item of the
    longest verbatim match.  ``spans``: the hit words, as ranges.

    Words are runs of letters and digits, with A-Z lower-cased.  Null and
    blank texts have no words; null or blank items find nothing; an item
    without id is found, but not listed.  A benchmark of more than
    ``block_words`` words is searched block by block, with a written table
    between the blocks.
    """
    found = docs.withColumn(into, F.lit(None).cast(StructType.fromDDL(FOUND_TYPE)))
    for i, suffixes in enumerate(_benchmark_blocks(benchmark, window, block_words)):
        if i:
            found = tables.stage(found, "contamination")
        found = found.withColumn(into, _searcher(suffixes)("text", F.struct(F.col(into).alias("found"))))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents that hold a window of the benchmark; columns stay as they are."""
    found = with_matches(docs, benchmark, window, into="_contamination")
    return found.filter(F.coalesce(F.col("_contamination.n_hit"), F.lit(0)) == 0).drop("_contamination")
