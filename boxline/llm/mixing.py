"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source form one stream, cut into blocks of equal length.  Every
output shard draws how many of its slots each source fills.  A source's slots, counted
over all shards, run through its blocks in a pseudorandom order, again and again:
slot and block meet in a join on the block's index.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, unused_name

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are dealt to this many stretches of its stream, which are summed side by side.
STRETCHES = 4096
#: Slots of one range, and of one task, when slots are made.
RANGE_SLOTS, TASK_SLOTS = 1 << 14, 1 << 18
#: Rounds of a permutation, and the odd number it multiplies by.
PERMUTATION_ROUNDS, MULTIPLIER = 5, 741_457


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words to take from each source: (source, source_size) gains ``number`` and ``target``.

    Sources in code-point order, null last, get the weights in turn and share the
    total by weight.  A target stops at ``most`` times its source's size, and the
    excess goes to the others by weight until none is above.  That is a common
    level: target = min(cap, level * weight), where the level is the largest of
    those found by capping the sources with the lowest caps per weight one by one.
    The windows here span one row per source.
    """
    cap, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("number", nth).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int")))
    upwards = Window.orderBy(cap / weight, "number")
    every = Window.partitionBy()
    capped, used = F.sum(cap).over(upwards) - cap, F.sum(weight).over(upwards) - weight
    level = (F.sum("source_size").over(every) - capped) / (F.sum(weight).over(every) - used)
    return weighed.withColumn("level", level) \
        .withColumn("target", F.least(cap, F.max("level").over(every) * weight)).drop("level", "weight")


def _located(docs: DataFrame, text: str, source: str, block_words: int, weights: tuple, most: float, keep: list,
             identity: list):
    """Documents with their place in their source's stream, and the sources with targets and block counts."""
    rows = stored(docs.select(
        *[F.col(c).alias(f"kept_{n}") for n, c in enumerate(keep)], F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*identity).alias("place"), F.monotonically_increasing_id().alias("row")), "words")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    sources = stored(sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words)), "sources")

    stretch = F.pmod("place", F.lit(STRETCHES)).cast("int")
    rows = rows.withColumn("stretch", stretch)
    in_stretch = Window.partitionBy("source", "stretch").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    ahead = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    ahead = ahead.withColumn("ahead", F.sum("words").over(Window.partitionBy("source").orderBy("stretch")) - F.col("words"))
    ahead = ahead.join(sources, ahead.source.eqNullSafe(sources.source)).select(
        ahead.source.alias("of"), F.col("stretch").alias("at"), "ahead", "number", "source_size", "target").hint("merge")  # grows with the number of sources
    placed = rows.withColumn("within", F.sum("size").over(in_stretch) - F.col("size"))
    return placed.join(ahead, placed.source.eqNullSafe(ahead.of) & (placed.stretch == ahead["at"])) \
        .withColumn("start", F.col("ahead") + F.col("within")).drop("of", "at", "ahead", "within", "stretch", "place"), sources


def _slots(ranges: DataFrame, total: int) -> DataFrame:
    """One row ``k`` for each number from ``first`` up to ``end``, made side by side in about equal tasks."""
    parts = ranges.where("first < end").withColumn("first", F.explode(F.sequence("first", F.col("end") - 1, F.lit(RANGE_SLOTS).cast("long")))) \
        .withColumn("end", F.least(F.col("first") + RANGE_SLOTS, "end"))
    # A stated number of tasks, as these few rows look too small to be worth more than one.
    spread = parts.repartition(1 + total // TASK_SLOTS, F.xxhash64("number", "first"))
    return spread.withColumn("k", F.explode(F.sequence("first", F.col("end") - 1))).drop("first", "end")


def permuted(place, size, bits, *keys):
    """Where a pseudorandom permutation of 0 to ``size`` - 1 puts ``place``; every set of keys gives another one.

    2 ** ``bits`` is the largest power of two in ``size``.  Each round scrambles the bits of the numbers below it,
    and then turns all numbers round by as far as brings the others there.  The rounds are a fold over
    an array, as Spark plans long chains of columns slowly.
    """
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def scrambled(x, key):
        mixed = (x.bitwiseXOR(key).bitwiseAND(mask) * MULTIPLIER).bitwiseAND(mask)
        low = mixed.bitwiseXOR(F.call_function("shiftright", mixed, F.call_function("shiftright", bits, F.lit(1)) + 1))
        return (F.when(x <= mask, low).otherwise(x) + size - mask - 1) % size

    rounds = F.array(*[F.xxhash64(*keys, F.lit(n)) for n in range(1, PERMUTATION_ROUNDS + 1)])
    return F.aggregate(rounds, place.cast("long"), scrambled)


def draw_slots(sources: DataFrame, shards: int, most: int) -> DataFrame:
    """The block that fills each slot of the mix: (number, block, shard, k).

    A source has as many slots as its target needs blocks, at most ``most`` for each of its blocks.  Every slot
    falls to a random shard: so a shard's counts by source are a multinomial draw, given each
    source's total.  A source's slots, shard after shard, then run through its blocks in a random order, and
    through all of them before any comes again.
    """
    draws = F.when(F.col("source_size") > 0, F.least(
        F.round(F.col("target") * F.col("blocks") / F.col("source_size")), F.col("blocks") * most)).otherwise(0).cast("long")
    drawn = sources.select("number", "blocks", F.lit(0).cast("long").alias("first"), draws.alias("end"))
    total = drawn.agg(F.sum("end")).first()[0] or 0
    shard = F.pmod(F.xxhash64("number", "k"), F.lit(shards)).cast("int").alias("shard")
    counts = _slots(drawn, total).groupBy("number", "blocks", shard).agg(F.count("*").alias("n"))
    end = F.sum("n").over(Window.partitionBy("number").orderBy("shard"))  # a row per shard
    ranges = counts.withColumn("end", end).withColumn("first", F.col("end") - F.col("n")).withColumn("bits", F.length(F.bin("blocks")) - 1)
    slots = _slots(ranges.drop("n"), total)
    block = permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.col("bits"), "number", F.floor(F.col("k") / F.col("blocks")))
    return slots.select("number", block.alias("block"), "shard", "k")


def _pieces(located: DataFrame, block_words: int) -> DataFrame:
    """One row for each document and block that share words."""
    last = F.col("start") + F.col("size") - 1
    found = located.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor(last / block_words))))
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    return found.withColumn("low", low).withColumn(
        "words", F.least(last + 1, (F.col("block") + 1) * block_words) - low)


def mixed_words(docs: DataFrame, text: str = "text", source: str = "source", keep: list = ("doc_id",),
                identity: list | None = None, weights: tuple = (5, 2, 1), most: int = 3, block_words: int = 64,
                shards: int = 64) -> DataFrame:
    """What the mix takes of each document: the ``keep`` columns, ``size``, ``source_size``, ``target``, ``taken``.

    ``identity`` lists the columns whose hash orders a source's documents (text, source and ``keep`` by default).
    ``taken`` counts words with repeats and is at most ``most`` times ``size``.  Equal
    input gives equal results.  Null and empty texts have no words and give none; a
    null source is a source; repeated rows are documents of their own; an empty table gives no rows.
    """
    keep = list(keep)
    located, sources = _located(docs, text, source, block_words, weights, most, keep,
                                identity or [text, source, *keep])
    located = stored(located, "located")
    times = draw_slots(sources, shards, most).groupBy("number", "block").agg(F.count("*").alias("times"))
    taken = _pieces(located.select("row", "number", "start", "size"), block_words).join(times.hint("merge"), ["number", "block"]) \
        .groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return located.join(taken.hint("merge"), "row", "left").select(
        *[F.col(f"kept_{n}").alias(c) for n, c in enumerate(keep)], "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_blocks(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple = (5, 2, 1),
                 most: int = 3, block_words: int = 64, shards: int = 64) -> DataFrame:
    """The mix itself: (shard, slot, source, text), each text a block of words joined by spaces."""
    located, sources = _located(docs, text, source, block_words, weights, most, [text], [text, source])
    words = F.regexp_extract_all("kept_0", F.lit(f"({WORD})"))
    parts = _pieces(located, block_words).select("number", "source", "block", F.struct(
        "low", F.slice(words, (F.col("low") - F.col("start") + 1).cast("int"), F.col("words").cast("int")).alias("words")).alias("part"))
    blocks = parts.groupBy("number", "source", "block").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return draw_slots(sources, shards, most).join(blocks, ["number", "block"]).select(
        "shard", F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("number", "k"), "number", "k")).alias("slot"),
        "source", F.array_join(F.flatten("parts.words"), " ").alias("text"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """Whole documents in the mix's proportions, with the input's columns.

    A document comes as often as the mix takes its words on average, rounded up or
    down by a hash of the document, so the sources keep their expected shares.
    """
    row = unused_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    share = F.col("taken") / F.col("size") + F.pmod(F.xxhash64(row), F.lit(1 << 20)) / (1 << 20)
    copies = mixed_words(rows, text, source, [row], docs.columns, **options).where("taken > 0") \
        .select(F.col(row).alias("of"), F.floor(share).cast("int").alias("copies")).where("copies > 0")
    # One row per document: the plan is a merge join at every size, never a broadcast.
    return rows.join(copies.hint("merge"), rows[row] == copies.of).withColumn("of", F.explode(F.sequence(F.lit(1), "copies"))) \
        .select(*[rows[c] for c in docs.columns])
