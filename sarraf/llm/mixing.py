"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

Each source's documents, in shuffled order, form one stream of words that is
cut into equal blocks.  The schedule is a row of slots; slot t takes its
source from the golden-ratio point frac(t * phi) on the line of cumulative
weights, so every stretch of the schedule holds the sources in proportion.
The n-th slot of a source takes its n-th block, and begins again at the
stream's start when all are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sarraf.plans import tables

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Words of a block in large sources; a small source has at least LEAST_BLOCKS smaller ones.
BLOCK_WORDS = 1024
LEAST_BLOCKS = 256
#: Slots ranked together; the ranks of later ones add the counts before.
SLOT_CHUNK = 1 << 16
#: Parts of a source's shuffled order whose running sums are taken apart.
HASH_BITS = 12
CELLS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """For each source: source_no, source_size and ``target`` words, from rows (source, size).

    Sources by code point, null last, get ``weights`` in turn and divide
    ``share`` times all words by them.  A target stops at ``most`` times its
    source's size; the others then share what is left, by weight.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most `most`")
    # From here on there is one row for each source.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (sources.withColumn("source_no", number).withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    # With the sources that reach their limits first counted as full, the rest share one level of words by weight.
    # The true level is the greatest of these.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) * share - full) / open_weight)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _positions(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Each document's ``start`` in its source's stream; documents with words have a start of their own."""
    placed = docs.join(sources.select("source", "source_no"), docs["source"].eqNullSafe(sources["source"])).drop(
        sources["source"])
    order = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    placed = placed.withColumn("order", order).withColumn("part", F.shiftrightunsigned("order", 64 - HASH_BITS))
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("source_no", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("order", "doc_id", "text_hash", "size")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("end", within).join(parts, ["source_no", "part"])
            .withColumn("start", F.col("before") + F.col("end") - F.col("size")).drop("order", "part", "end", "before"))


def _schedule(sources: DataFrame, most: float) -> DataFrame:
    """Slots of the mix: ``slot``, source_no, the ``block`` it takes and the ``turn`` through the source's stream."""
    slots = F.col("target") / F.col("block_words")
    upto = F.sum(slots).over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    line = sources.filter("target > 0").withColumn("slots", slots).withColumn("upto", upto)
    total = line.agg(F.sum("slots")).first()[0] or 0.0
    high, low = F.col("upto") / total if total else F.lit(0.0), (F.col("upto") - F.col("slots")) / (total or 1.0)
    cells = F.explode(F.sequence(F.floor(low * CELLS), F.floor(high * CELLS)))
    line = line.select("source_no", "blocks", low.alias("low"), high.alias("high"), cells.alias("cell"))
    points = sources.sparkSession.range(round(total)).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0)).alias("point"))
    taken = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(line, "cell")
             .filter("point >= low and point < high")
             .select("slot", "source_no", "blocks", F.floor(F.col("slot") / SLOT_CHUNK).alias("chunk")))
    chunks = taken.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("source_no", "chunk", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = taken.withColumn("within", within).join(chunks, ["source_no", "chunk"]).withColumn(
        "rank", F.col("within") + F.col("before"))
    return ranked.filter(F.col("rank") < F.col("blocks") * F.lit(int(most))).select(
        "slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
        F.floor(F.col("rank") / F.col("blocks")).alias("turn"))


def _mixed(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' sizes and targets, and the pieces of them that slots take.

    ``first`` marks the piece with a document's first word.
    """
    sizes = tables.stage(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                     F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                         "document_sizes")
    block_words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    sources = tables.stage(source_targets(sizes, weights, share, most).withColumn("block_words", block_words)
                           .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_words"))), "mixed_sources")
    placed = tables.stage(_positions(sizes, sources, seed), "document_positions")
    placed = placed.join(sources.drop("source"), "source_no")
    end, words = F.col("start") + F.col("size"), F.col("block_words")
    pieces = placed.filter("size > 0").select(
        "source_no", "start", "size", "block_words",
        F.explode(F.sequence(F.floor(F.col("start") / words), F.floor((end - 1) / words))).alias("block"))
    inside = (F.least(end, (F.col("block") + 1) * words) - F.greatest("start", F.col("block") * words)).cast("long")
    pieces = pieces.select("source_no", "start", "block", inside.alias("words"),
                           (F.col("start") >= F.col("block") * words).alias("first"))
    return placed, pieces.join(_schedule(sources, most), ["source_no", "block"])


def mix_report(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
               seed: int = 1) -> DataFrame:
    """What the mix takes of each document: doc_id, ``size`` in words, source_size, ``target`` and ``taken``.

    ``target`` is the source's (see ``source_targets``).  ``taken`` counts
    repeats and is at most ``most`` times ``size``; texts that are null or
    have no words have size 0.  Repeated rows are documents of their own, and
    a null source is a source.  The same rows give the same mix again.
    """
    placed, pieces = _mixed(docs, weights, share, most, seed)
    taken = pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    # A document without words stands at the start of the next one.
    own = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return placed.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", own.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                  seed: int = 1) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for each time that a document is taken.

    Texts stay whole: a document is taken each time that the schedule takes
    its first word, which exceeds a source's target by less than one document
    for each turn through the source.  Of rows alike in doc_id, source and
    text, one stands for all.
    """
    placed, pieces = _mixed(docs, weights, share, most, seed)
    turns = pieces.filter("first").select("source_no", "start", "turn")
    turns = placed.filter("size > 0").join(turns, ["source_no", "start"]).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash")).dropDuplicates(
        ["doc_id", "source", "text_hash"])
    same = (rows["doc_id"].eqNullSafe(turns["_id"]) & rows["source"].eqNullSafe(turns["_source"])
            & (rows["text_hash"] == turns["_hash"]))
    return rows.join(turns, same).select("row.*")
