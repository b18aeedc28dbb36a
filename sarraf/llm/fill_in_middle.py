"""Rearrange texts so that a model learns to fill in a middle part from what stands around it.

A text is cut at units: runs of ASCII letters, and single other characters.
To find where the k-th unit ends, a whole Arrow batch of UTF-8 text is viewed
as 64-bit words.  Arithmetic on all eight bytes of a word at once marks those
that end a unit; the marks are counted word by word, a binary search over the
running counts finds the word that holds the k-th mark, and a halving search
finds the mark within it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
#: The top bit of every byte.
TOP = np.uint64(0x8080808080808080)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
ONES = np.uint64(0x0101010101010101)


def _marks(words: np.ndarray) -> np.ndarray:
    """For each little-endian word of UTF-8 text, the top bits of the bytes that end a unit.

    The text goes on from word to word.  What follows the last word counts as
    neither a letter nor the rest of a character.
    """
    lower = (words | (ONES * np.uint64(0x20))) & LOW
    from_a, after_z = lower + ONES * np.uint64(0x80 - ord("a")), lower + ONES * np.uint64(0x7F - ord("z"))
    letter = from_a & ~after_z & ~words & TOP
    continued = words & ~(words << np.uint64(1)) & TOP

    def of_next_byte(marks: np.ndarray) -> np.ndarray:
        following = np.append(marks[1:], np.uint64(0))
        return (marks >> np.uint64(8)) | (following << np.uint64(56))

    return TOP & ~of_next_byte(continued) & ~(letter & of_next_byte(letter))


class UnitEnds:
    """Where the units of consecutive texts end in their joined UTF-8 bytes; ``bounds`` are the texts' edges."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        padded = np.zeros(-(-len(data) // 8) * 8, dtype=np.uint8)
        padded[:len(data)] = data
        self.marks = _marks(padded.view("<u8"))
        # Every text ends a unit, also where the next one goes on with a letter.
        last = np.unique(bounds[1:][bounds[1:] > bounds[:-1]]) - 1
        np.bitwise_or.at(self.marks, last >> 3, np.uint64(0x80) << (last & 7).astype(np.uint64) * np.uint64(8))
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """How many units end before each byte offset."""
        word, byte = offsets >> 3, (offsets & 7).astype(np.uint64)
        marks = np.append(self.marks, np.uint64(0))[word] & ((np.uint64(1) << byte * np.uint64(8)) - np.uint64(1))
        return self.upto[word] + np.bitwise_count(marks)

    def after(self, counts: np.ndarray) -> np.ndarray:
        """The byte offset just after each count-th unit, counted from 1; 0 after none."""
        word = np.searchsorted(self.upto, counts, side="left") - 1
        inside = np.maximum(word, 0)
        wanted = counts - self.upto[inside]
        marks, byte = np.append(self.marks, np.uint64(0))[inside], np.zeros(len(counts), dtype=np.int64)
        for width in (4, 2, 1):
            half = marks & np.uint64((1 << 8 * width) - 1)
            in_half = np.bitwise_count(half).astype(np.int64)
            beyond = wanted > in_half
            wanted = np.where(beyond, wanted - in_half, wanted)
            byte += np.where(beyond, width, 0)
            marks = np.where(beyond, marks >> np.uint64(8 * width), half)
        return np.where(counts > 0, inside * 8 + byte + 1, 0)


def arrange(form: str, prefix: bytes, middle: bytes, suffix: bytes) -> bytes:
    """The parts in the order of ``form``: ``psm`` or ``spm``, each after its mark."""
    p, s, m = MARKS
    return p + prefix + s + suffix + m + middle if form == "psm" else s + suffix + p + prefix + m + middle


def _draws(doc_ids: list, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers for each document, from the SHA-256 of ``<seed>:<doc_id>``."""
    hashes = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(hashes, dtype=">u4").reshape(-1, 4).astype(np.int64)


def _rearranged(seed: int, rearranged: int, suffix_first: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, texts = batch.column(0), batch.column(1).cast(pa.large_string()).fill_null("")
            _, offsets, data = texts.buffers()
            bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            text = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
            whole, bounds = text.tobytes(), bounds - bounds[0]
            ends = UnitEnds(text, bounds)
            before = ends.before(bounds)
            units = np.diff(before)
            draws = _draws(ids.to_pylist(), seed)
            cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
            # After no unit of its own, a text's cut is its start.
            first, second = (np.where(cut > 0, ends.after(before[:-1] + cut), bounds[:-1]) for cut in cuts.T)
            rows = []
            for i, (a, b, c, d) in enumerate(zip(bounds[:-1].tolist(), first.tolist(), second.tolist(), bounds[1:].tolist())):
                own = whole[a:d]
                if a == d or draws[i, 2] % 100 >= rearranged or any(mark in own for mark in MARKS):
                    rows.append((own.decode(), "plain", None, None))
                else:
                    form = "spm" if draws[i, 3] % 100 < suffix_first else "psm"
                    prefix, middle = whole[a:b], whole[b:c]
                    rows.append((arrange(form, prefix, middle, whole[c:d]).decode(), form, len(prefix.decode()), len(middle.decode())))
            output, form, prefix_chars, middle_chars = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(units), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()),
                 pa.array(output, pa.string())], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return work


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """Cut every whole text into prefix, middle and suffix at units, and put the middle last.

    Returns doc_id, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and the new ``text``.  Of 100 texts about ``rearranged``
    change, and of those about ``suffix_first`` of 100 begin with the suffix
    (form ``spm``), the others with the prefix (``psm``).  Forms and cuts
    depend on doc_id and ``seed`` alone, so reruns and repeated rows agree;
    each row gives a row.  A null text is empty.  Empty texts and texts that
    hold one of the marks stay ``plain``, with null lengths.  A null doc_id
    draws like an empty one.  Other columns are ignored.  Very long texts are
    cut like others; memory holds one Arrow batch.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _rearranged(seed, rearranged, suffix_first),
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def with_restored(rows: DataFrame) -> DataFrame:
    """Add ``restored``: the original text, rebuilt from ``text`` and ``form`` alone."""

    def part(before: str, after: str | None) -> F.Column:
        begin = F.instr("text", before) + len(before)
        length = F.instr("text", after) - begin if after else F.length("text")
        return F.substring("text", begin, length)

    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))
    return rows.withColumn("restored", F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")))
