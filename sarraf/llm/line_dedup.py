"""Drop lines that many documents share, and keep each in one of them."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sarraf.llm.hot_keys import join_by_key
from sarraf.plans import tables

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """128-bit hash of the line without outer white space and with A-Z lower-cased; None if it is short."""
    key = line.strip(SPACE).lower()
    if len(key) < shortest or len(key) < 4 * shortest and len(key.decode()) < shortest:
        return None
    return xxhash.xxh3_128_digest(key)


def drop_shared_lines(docs: DataFrame, shortest: int = 20, documents: int = 3) -> DataFrame:
    """Drop lines of ``shortest`` characters or more that ``documents`` or more documents hold.

    The document with the largest doc_id among them keeps its lines.  Lines
    are compared without outer white space and case of A-Z.  The others stay,
    in order, in ``text``; new columns ``n_lines`` and ``n_dropped`` count
    them before and after.  A null or empty text is one empty line.  Rows
    with one doc_id are one document.  Rows without doc_id keep all lines and
    do not count.  Other columns pass through.
    """

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({k for line in (t or "").encode().split(b"\n") if (k := line_key(line, shortest))})
                          for t in texts], dtype=object)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, dropped):
            lines = (text or "").encode().split(b"\n")
            gone = set() if gone is None else set(gone)
            kept = [x for x in lines if line_key(x, shortest) not in gone] if gone else lines
            rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    lines = tables.stage(docs.filter("doc_id is not null").select("doc_id", F.explode(keys("text")).alias("key")),
                         "line_keys")
    shared = (lines.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"),
                                        F.count("*").alias("rows"))
              .filter(F.col("n") >= documents).drop("n"))
    dropped = (join_by_key(lines, shared, "key", "rows").filter("doc_id <> keeper")
               .groupBy("doc_id").agg(F.collect_set("key").alias("dropped")))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*others).alias("row"), "doc_id", "text").join(dropped, "doc_id", "left")
    result = rows.select("row", without.asNondeterministic()("text", "dropped").alias("kept"))
    return result.select(*[F.col("kept.text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns
                           if c not in ("n_lines", "n_dropped")], "kept.n_lines", "kept.n_dropped")
