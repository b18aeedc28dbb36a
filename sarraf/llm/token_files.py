"""Token ids of a corpus in one global order, stored as Simple-8b blocks.

The files are a Parquet table with one row for each block:

``part``, ``first``  the block's part of the order, and the ids of that part before the block
``doc_ids``, ``lengths``  its documents, in order, and the number of ids of each
``words``, ``escapes``  the packed ids of all its documents, 64-bit little-endian (see ``simple8b``)

A block decodes on its own, without a loop over ids, and ``lengths`` cut it
into documents.  Spark commits the files, so a lost executor leaves no half
of a block, and any store that Spark writes to will do.
"""

from __future__ import annotations

import string
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.llm import simple8b

#: Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 18
BLOCK = ("part int, first long, doc_ids array<long>, lengths array<long>, words binary, escapes binary")
#: Rows of a batch that are Python objects at once.
ROWS = 500
#: Chunks whose ids a task remembers; the half used last stays when it is full.
MEMORY = 400_000
PUNCTUATION = string.punctuation.encode()
#: First byte in UTF-8 of the marks that join letters of the Latin alphabet.
COMBINING = b"\xcc"


class ChunkIds(dict):
    """Chunk of text without white space -> its token ids, as little-endian 32-bit bytes.

    For tokenizers that split at white space and drop it, and that keep
    letters apart from punctuation, a text's ids are those of its chunks in
    turn; few chunks are new, so most of a text is looked up.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.in_bytes = {i: as_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(0x80, 0x250)}

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self._encode(chunk)
        self[chunk] = ids
        return ids

    def _encode(self, chunk: bytes) -> bytes:
        word = chunk.rstrip(PUNCTUATION)
        if chunk.isalpha():  # ASCII letters only
            tokens = self.model.tokenize(chunk.decode().lower())
        elif word and word != chunk and self._ends_in_letter(word):
            return self[word] + self[chunk[len(word):]]
        elif (text := chunk.decode()).isalpha() and max(text) < "ɐ" and (lower := text.lower()).isalpha() and unicodedata.is_normalized("NFC", text):
            # One word of Latin letters, in lower case too (İ gets a mark): only the model's merges are left to do.
            tokens = self.model.tokenize(lower.translate(self.in_bytes))
        else:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for t in tokens]).tobytes()

    @staticmethod
    def _ends_in_letter(word: bytes) -> bool:
        """Whether punctuation after ``word`` stands apart.  Normalised, a few letters end in a mark, which the tokenizer puts with it."""
        return word[-1:].isalpha() or unicodedata.normalize("NFC", word.decode()[-1]).lower()[-1].isalpha()

    def of_text(self, text: str | None) -> bytes:
        if len(self) > MEMORY // 2:
            self.older = dict(self)
            self.clear()
        data = (text or "").encode()
        if COMBINING not in data:  # a mark may join a small letter but not the capital
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


def _blocks(tokenizer_json: str, end_id: int, block_ids: int) -> Callable:
    """Rows (part, doc_id, text) in order -> blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ChunkIds(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        first, part, doc_ids, ids = 0, None, [], []

        def block() -> pa.RecordBatch:
            nonlocal first, doc_ids, ids
            lengths = [len(x) // 4 for x in ids]
            words, escapes = simple8b.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
            row = [part, first, doc_ids, lengths, words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()]
            first, doc_ids, ids = first + sum(lengths), [], []
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["part", "first", "doc_ids", "lengths", "words", "escapes"]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

        waiting = 0
        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            for part_id, doc_id, text in zip(*(c.to_pylist() for c in rows.columns)):
                part = part_id
                doc_ids.append(doc_id)
                ids.append(chunks.of_text(text) + end)
                waiting += len(ids[-1]) // 4
                if waiting >= block_ids:
                    yield block()
                    waiting = 0
        if ids:
            yield block()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, block_ids: int = BLOCK_IDS,
                      shuffled: bool = False) -> None:
    """Encode every whole text, append ``end_id``, and write all ids at ``path`` in ascending doc_id order.

    With ``shuffled``, documents come in random order instead, each copy of a
    repeated row at a place of its own; ``docs`` must be a stored table then,
    so that its rows are the same whenever they are read.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose
    tokenizer drops white space and splits words from punctuation.  A null
    text is empty and has the end id alone.  Null doc_ids come first; rows of
    equal doc_id follow their text's order.  Other columns are ignored.
    """
    order = ["place"] if shuffled else ["doc_id", "text"]
    place = F.xxhash64("doc_id", F.monotonically_increasing_id()) if shuffled else F.lit(0)
    rows = (docs.select("doc_id", "text", place.alias("place")).repartitionByRange(order[0]).sortWithinPartitions(*order)
            .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    rows.mapInArrow(_blocks(tokenizer_json, end_id, block_ids), BLOCK).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with their first id's place in the whole order -> documents with their ids' sum check."""
    for batch in batches:
        for row in range(batch.num_rows):
            start, doc_ids, lengths, words, escapes = (c[row].as_py() for c in batch.columns)
            ids = simple8b.decode(np.frombuffer(words, "<u8"), np.frombuffer(escapes, "<u8")).astype("<u4")
            ends = np.cumsum(lengths)
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()),
                 pa.array(crcs, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Decode written files: for each document its ``start`` in the whole order, ``n_tokens`` and ``ids_crc32``."""
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    # `parts` has a row for each partition that was written, so a copy for each task stays small; blocks stay in place.
    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "words", "escapes")
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
