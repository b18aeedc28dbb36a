"""Shuffle rows uniformly into shards of exact sizes, knowing before the exchange how many rows go where.

The rows of each partition are put in random order where they lie.  A matrix
then says how many of them each shard gets.  Among all ways to deal the rows,
such a matrix is distributed like draws without replacement from the places
that the shards offer, so it is drawn that way: the partitions are halved
again and again, and of the places left to a group, one half's share in each
shard is a hypergeometric number.  After the exchange, the rows of a shard are
put in random order once more.  Random numbers are hashes, so a repeated task
gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sarraf.plans import tables

#: Rows of a shard that are put in order together.
BLOCK_ROWS = 100_000
#: Standard deviations around its mode within which a number is drawn; less than 1e-15 lies beyond.
SPREAD = 8
#: After so many halvings, the groups of partitions are dealt over as many tasks as there are groups.
SPREAD_OUT = 6


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hypergeometric(good: Column, other: Column, draws: Column, uniform: Column) -> Column:
    """How many of ``draws`` items, taken without replacement from ``good`` and ``other`` ones, are good.

    Looks for the number at which the chances of it and all smaller ones reach
    ``uniform``, from 0 up to 1.  Chances of neighbouring numbers follow from
    each other by a ratio, so a sum over them comes first.
    """

    def limits(c: Column) -> Column:
        total = F.greatest(c["good"] + c["other"], F.lit(1.0))
        mode = F.floor((c["draws"] + 1) * (c["good"] + 1) / (total + 2))
        variance = c["draws"] * (c["good"] / total) * (c["other"] / total) * ((total - c["draws"]) / F.greatest(total - 1, F.lit(1.0)))
        width = F.ceil(F.sqrt(variance) * SPREAD) + SPREAD
        low = F.greatest(F.lit(0).cast("long"), (c["draws"] - c["other"]).cast("long"), mode - width)
        high = F.least(c["draws"].cast("long"), c["good"].cast("long"), mode + width)
        return F.struct(c.alias("c"), low.alias("low"),
                        F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<long>")).alias("numbers"))

    def drawn(case: Column) -> Column:
        c = case["c"]

        def following(chance: Column, x: Column) -> Column:
            return chance * (c["good"] - x) * (c["draws"] - x) / ((x + 1) * (c["other"] - c["draws"] + x + 1))

        def add(state: Column, x: Column) -> Column:
            return _let(following(state["chance"], x), lambda chance: F.struct(
                chance.alias("chance"), (state["sum"] + chance).alias("sum")))

        def seek(state: Column, x: Column) -> Column:
            return F.when(state["left"] < 0, state).otherwise(_let(following(state["chance"], x), lambda chance: F.struct(
                chance.alias("chance"), (state["left"] - chance).alias("left"), (x + 1).alias("number"))))

        one = F.lit(1.0)
        whole = F.aggregate(case["numbers"], F.struct(one.alias("chance"), one.alias("sum")), add, lambda state: state["sum"])
        start = F.struct(one.alias("chance"), (c["uniform"] * whole - 1).alias("left"), case["low"].alias("number"))
        return F.aggregate(case["numbers"], start, seek, lambda state: state["number"])

    case = F.struct(good.cast("double").alias("good"), other.cast("double").alias("other"), draws.cast("double").alias("draws"),
                    uniform.alias("uniform"))
    return _let(_let(case, limits), drawn)


def _halved(nodes: DataFrame, level: int, seed: int) -> DataFrame:
    """Split each group of partitions in two and deal its ``places`` in the shards to the halves."""
    middle = F.ceil(F.size("parts") / 2).cast("int")
    left, right = F.slice("parts", F.lit(1), middle), F.slice("parts", middle + 1, F.size("parts"))

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)

    def deal(state: Column, places: Column) -> Column:
        hashed = F.xxhash64(F.lit(seed), F.lit(level), F.get("parts", F.lit(0))["part"], F.size(state["taken"]))
        uniform = F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))
        return _let(hypergeometric(places, state["others"] - places, state["rows"], uniform), lambda taken: F.struct(
            F.array_append(state["taken"], taken).alias("taken"), (state["others"] - places).alias("others"),
            (state["rows"] - taken).alias("rows")))

    start = F.struct(F.array().cast("array<long>").alias("taken"), total(F.col("places")).alias("others"),
                     total(F.transform("left", lambda part: part["n"])).alias("rows"))
    split = nodes.withColumns({"left": left, "right": right}).withColumn(
        "taken", F.when(F.size("right") > 0, F.aggregate("places", start, deal, lambda state: state["taken"])).otherwise(F.col("places")))
    rest = F.zip_with("places", "taken", lambda places, taken: places - taken)
    halves = F.array(F.struct(F.col("left").alias("parts"), F.col("taken").alias("places")),
                     F.struct(F.col("right").alias("parts"), rest.alias("places")))
    return split.select(F.inline(F.filter(halves, lambda half: F.size(half["parts"]) > 0)))


def communication_matrix(parts: DataFrame, sizes: list[int], seed: int = 1) -> DataFrame:
    """How many rows of each partition every shard gets: (part, ``places``, an array with a number for each shard).

    ``parts`` has a row (part, n) for each partition with n rows; ``sizes``
    are the shards' sizes, with the same sum.
    """
    listed = F.array_sort(F.collect_list(F.struct("part", "n")))  # a row for each task that wrote rows
    nodes = parts.agg(listed.alias("parts")).select("parts", F.array(*[F.lit(int(n)).cast("long") for n in sizes]).alias("places"))
    for level in range(max(parts.count() - 1, 0).bit_length()):
        nodes = _halved(nodes.repartition(1 << level) if level == SPREAD_OUT else nodes, level, seed)
    return nodes.filter(F.size("parts") > 0).select(F.get("parts", F.lit(0))["part"].alias("part"), "places")


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in it, so that every order of all rows is equally likely.

    The first shards have one row more than the others where ``shards`` does
    not divide the number of rows.  All columns pass through; own columns of
    these names are replaced.  Nulls and repeated rows are dealt like others.
    An empty table gives no rows, and fewer rows than shards leave shards
    empty.  Each partition's rows are sorted where they are, then written;
    a shard's rows are ordered in blocks, so no task holds a whole shard.
    """
    hashed = [F.to_json(F.struct(c)) if "map<" in kind or kind == "variant" else F.col(f"`{c}`") for c, kind in rows.dtypes]
    placed = (rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.xxhash64(F.lit(seed), *hashed).alias("order"))
              .sortWithinPartitions("order").withColumn("id", F.monotonically_increasing_id()))
    # The id's upper part numbers the partition, its lower 33 bits the row within.
    placed = tables.stage(placed.select("row", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND((1 << 33) - 1).alias("place")),
                          "locally_shuffled")
    parts = tables.stage(placed.groupBy("part").agg(F.count("*").alias("n")), "partition_sizes")
    total = parts.agg(F.sum("n")).first()[0] or 0
    sizes = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix(parts, sizes, seed)
    upto = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: F.aggregate(
        F.slice("places", F.lit(1), s), F.lit(0).cast("long"), lambda a, b: a + b))
    matrix = tables.stage(matrix.select("part", upto.alias("upto")), "communication_matrix")

    blocks = max(1, -(-sizes[0] // BLOCK_ROWS))
    order = F.xxhash64(F.lit(seed + 1), "part", "place")
    sent = placed.join(matrix, "part").select(
        "row", "part", "place", F.size(F.filter("upto", lambda n: n <= F.col("place"))).alias("shard"), order.alias("order")).withColumn(
        "block", F.pmod(F.shiftright("order", 32), F.lit(blocks)))
    counts = sent.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("shard", "block", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "part", "place")) - 1
    ordered = sent.withColumn("within", within).join(counts, ["shard", "block"])
    kept = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    return ordered.select(*kept, "shard", (F.col("before") + F.col("within")).alias("slot"))
