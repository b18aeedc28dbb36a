"""Spelling variants: words that differ by one inserted, deleted or replaced character, grouped under the commonest.

All words go into two tries, one of the words and one of the reversed words,
whose nodes are numbered.  A position in a word is then a pair of numbers: the
node of what stands before it and the node of what stands after it.  Where a
word with one character skipped has the same pair as another word with none
skipped, the one is the other with a character inserted; where both skip one,
a character is replaced.  So neighbours meet on equal pairs of integers, and
no words are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.plans import tables

#: Letters of Latin-1 with A-Z lower-cased; in that encoding every character is a byte.
LETTERS = re.compile(rb"[a-z\xc0-\xff]+")
#: Different words that a task counts before it hands them on.
MEMORY = 100_000
#: Words that share this many first characters are numbered in one task, so nodes less deep have fixed numbers.
SHARED = 4


def _counted(shortest: int):
    """Counts of the words in a task's texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def hand_on() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in words.items() if len(w) >= shortest}
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                words.update(LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(words) > MEMORY:
                    yield hand_on()
        yield hand_on()

    return count


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of Latin letters in all whole texts with their number of occurrences: (word, n).

    Only A-Z are lower-cased.  Words of fewer than ``shortest`` characters or
    ``least`` occurrences are left out.  Null texts have no words; repeated
    rows count again; other columns are ignored.
    """
    counted = docs.select("text").mapInArrow(_counted(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted words -> ``no``, in their order, and ``path``: the trie nodes from the root to each word.

    Words that share a node follow one another, so the path to the last word
    is all that is remembered.
    """
    first = (TaskContext.get().partitionId() + 1) << 40
    next_node = next_word = first
    last, path = "", []
    for batch in batches:
        words, numbers, paths = batch.column(0).to_pylist(), [], []
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            own = path[:shared + 1] or [0]
            for depth in range(len(own), len(word) + 1):
                if depth < SHARED:  # found in several tasks: numbered by its characters, 21 bits each
                    own.append((own[-1] << 21) - ord(word[depth - 1]))
                else:
                    own.append(next_node)
                    next_node += 1
            last, path = word, own
            numbers.append(next_word)
            paths.append(own)
            next_word += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), pa.array(paths, pa.list_(pa.int64()))],
                                         names=[*batch.schema.names, "no", "path"])


def _with_paths(words: DataFrame, column: str, others: str) -> DataFrame:
    """Add ``no`` (words in ascending order) and ``path`` for the trie of ``column``; ``others`` declares the other columns."""
    start = F.substring(column, 1, SHARED)
    rest = [c for c in words.columns if c != column]
    ordered = words.select(column, *rest, start.alias("start")).repartitionByRange("start").sortWithinPartitions(column).drop("start")
    return ordered.mapInArrow(_number_nodes, f"{column} string, {others}, no long, path array<long>")


def number_words(words: DataFrame) -> DataFrame:
    """Add to distinct words (word, n): ``no`` in ascending order, and the nodes ``before`` and ``after`` each position.

    ``before[i]`` is the node of the first i characters, ``after[i]`` that of
    what follows them.
    """
    forward = _with_paths(words.select("word", "n"), "word", "n long")
    both = _with_paths(forward.select(F.reverse("word").alias("reversed"), "n", F.col("no").alias("word_no"), F.col("path").alias("before")),
                       "reversed", "n long, word_no long, before array<long>")
    return both.select(F.reverse("reversed").alias("word"), "n", F.col("word_no").alias("no"), "before", F.reverse("path").alias("after"))


#: What a word does at a position: it stands whole, skips the character there, or skips the first of a run of equal
#: characters.  Skipping any other of the run would leave the same word again.
WHOLE, SKIP, SHORTEN = 0, 1, 2


def _positions(numbered: DataFrame) -> DataFrame:
    """A row for each position in each word, whole and skipping: (before, after, kind, n, no)."""
    spelled = numbered.withColumn("letters", F.split("word", ""))
    length = F.length("word")

    def at(i: F.Column, after: F.Column, kind: F.Column) -> F.Column:
        return F.struct(F.get("before", i).alias("before"), F.get("after", after).alias("after"), kind.cast("int").alias("kind"))

    def skipping(i: F.Column) -> F.Column:
        again = (i > 0) & (F.get("letters", i - 1) == F.get("letters", i))
        return at(i, i + 1, F.when(again, SKIP).otherwise(SHORTEN))

    whole = F.transform(F.sequence(F.lit(0), length), lambda i: at(i, i, F.lit(WHOLE)))
    places = F.concat(F.transform(F.sequence(F.lit(0), length - 1), skipping), whole)
    return spelled.select(F.inline(places), "n", "no")


def _near_in_groups(pairs: np.ndarray, kind: np.ndarray, n: np.ndarray, no: np.ndarray) -> np.ndarray:
    """Rows sorted by pair, then whole words first, then best first -> columns no, near, best_n, best_no.

    A pair has at most one whole word.  Skipping words are near each other,
    and the whole word is near those that shorten.
    """
    starts = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1)))
    sizes = np.diff(np.append(starts, len(pairs)))
    group, row = np.repeat(np.arange(len(starts)), sizes), np.arange(len(pairs))
    has_whole = kind[starts] == WHOLE
    first_skip, skips = starts + has_whole, sizes - has_whole
    shortens = np.add.reduceat(kind == SHORTEN, starts, dtype=np.int64)
    first_shorten = np.minimum.reduceat(np.where(kind == SHORTEN, row, len(pairs)), starts)
    # Another skipping word: the best one, or for that one the second best.
    other = first_skip[group] + (row == first_skip[group])
    found = [(row, other, skips[group] - 1, (kind != WHOLE) & (skips[group] > 1)),
             (row, starts[group], np.ones_like(row), (kind == SHORTEN) & has_whole[group]),
             (row, first_shorten[group], shortens[group], (kind == WHOLE) & (shortens[group] > 0))]
    return np.concatenate([np.stack([no[r[ok]], near[ok], n[best[ok]], no[best[ok]]]) for r, best, near, ok in found], axis=1)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted positions -> near words of each; a group may go on in the next Arrow batch."""
    rest = np.empty((5, 0), dtype=np.int64)

    def result(rows: np.ndarray) -> pa.RecordBatch:
        near = _near_in_groups(rows[:2].T, *rows[2:]) if rows.shape[1] else np.empty((4, 0), dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in near], names=["no", "near", "best_n", "best_no"])

    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        if rows.shape[1]:
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            end = last[-1] + 1 if len(last) else 0
            yield result(rows[:, :end])
            rest = rows[:, end:]
    yield result(rest)


def neighbours(numbered: DataFrame) -> DataFrame:
    """For each word with near words: ``no``, ``n_near`` and ``best``, the near word of largest n, ties to the first by order.

    A pair of nodes is shared by at most one whole word and by as many
    skipping words as there are letters, so groups stay small, and each word
    takes its count and best partner from its group without forming pairs.
    """
    places = _positions(numbered).repartition("before", "after").sortWithinPartitions(
        "before", "after", F.col("kind") != WHOLE, F.desc("n"), "no")
    near = places.mapInArrow(_near_words, "no long, near long, best_n long, best_no long")
    best = F.max(F.struct(F.col("best_n").alias("n"), (-F.col("best_no")).alias("minus_no")))
    return near.groupBy("no").agg(F.sum("near").alias("n_near"), best.alias("best"))


def _follow(forms: DataFrame) -> DataFrame:
    """For each word with a form (no, form): the last one reached over forms (no, root).

    Each round doubles the steps taken, and n grows tenfold with each step, so
    few rounds do.
    """
    reached = forms.select("no", F.col("form").alias("root"))
    while True:
        reached = tables.stage(reached, "spelling_roots")
        further = reached.select(F.col("no").alias("root"), F.col("root").alias("further"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(further, "root", "left").select("no", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, times: float = 10) -> DataFrame:
    """Group words (word, n) under their usual spelling.

    Two words are near if one inserted, deleted or replaced character turns
    one into the other.  A word's ``form`` is its near word of largest n (ties:
    the first in code-point order), if that has at least ``times`` its n, else
    null; ``root`` is the last word reached over forms.  Returns word, form,
    root, n, ``n_near`` (number of near words) and ``form_n``.  Words are
    distinct and not null; very long ones cost in proportion to their length.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could go round in circles")
    numbered = tables.stage(number_words(words), "numbered_words")
    near = tables.stage(numbered.select("no", "n").join(neighbours(numbered), "no").select(
        "no", "n_near", F.when(F.col("best.n") >= F.col("n") * times, -F.col("best.minus_no")).alias("form")), "near_words")
    roots = _follow(near.filter("form IS NOT NULL"))
    named = numbered.select("no", "word", "n")
    ends = near.join(roots, "no", "left")
    form = named.select(F.col("no").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    root = named.select(F.col("no").alias("root"), F.col("word").alias("root_word"))
    return named.join(ends, "no", "left").join(form, "form", "left").join(root, "root", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
