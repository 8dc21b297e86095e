"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.llm.ordering import in_order
from tillwright.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

#: Each source's documents are dealt into so many parts by hash, so that running totals of a
#: source that holds most rows are taken in many tasks.
PARTS = 1024

#: The golden ratio's fraction: multiples of it fall evenly into any interval.
GOLDEN = 0.6180339887498949


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to sources ``(source_size, weight)``: ``share`` times all sizes dealt out
    by weight, where no source gets over ``most`` times its size and what is over goes to
    the others by weight.

    Each pass settles the sources that their share per weight fills, and only three sums
    return from it; the share per weight rises until no further source is full.
    """
    full = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, known = 0.0, -1
    while True:
        is_full = full <= F.col("weight") * F.lit(per_weight)
        settled, count, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(is_full, full)), F.lit(0.0)),
            F.count(F.when(is_full, 1)),
            F.sum(F.when(~is_full, F.col("weight"))).cast("double"),
        ).first()
        if count == known or not open_weight:
            return sources.withColumn("target", F.when(is_full, full).otherwise(F.col("weight") * F.lit(per_weight)))
        per_weight, known = (share * total - settled) / open_weight, count


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """The order in which a mix takes blocks: ``(slot, source, turn)``.

    ``sources`` has one row per source with its ``target``. Slot j looks up the fraction of j
    times the golden ratio in the cumulated targets, so any stretch of slots holds each
    source close to its share. ``turn`` numbers a source's slots from 0. Slots past the last one
    that was dealt out can be shared by several sources.
    """
    spark = sources.sparkSession
    placed = sources.where("target > 0").select("source", "target")
    placed = materialize(in_order(placed, [F.col("source").asc_nulls_last()], "target"), "sources")
    total = placed.agg(F.max("running_total")).first()[0] or 0.0
    slots = int(-(-total // block))
    if not slots:
        return spark.createDataFrame([], "slot long, source string, turn long")
    # Both sides are cut into cells of the unit interval and meet on the cell's number.
    cells = max(1, slots // 256)
    at = F.col("running_total") / F.lit(total)
    ends = placed.select("source", ((F.col("running_total") - F.col("target")) / F.lit(total)).alias("low"), at.alias("high"))
    ranges = ends.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1))))
    )
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    dealt = points.join(ranges, "cell").where("point >= low and point < high").select("slot", "source")
    # Slots of one source are numbered in stretches, so that a large source has many tasks.
    stretch = dealt.withColumn("_part", F.floor(F.col("slot") / 65536))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stretch.groupBy("source", "_part").agg(F.count("*").alias("_n")).select(
        "source", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = stretch.withColumn("_no", F.row_number().over(Window.partitionBy("source", "_part").orderBy("slot")))
    same = numbered["source"].eqNullSafe(shifts["source"]) & (numbered["_part"] == shifts["_part"])
    turns = numbered.join(shifts, same).select(
        "slot", numbered["source"], (F.col("_no") - 1 + F.col("_before")).alias("turn")
    )
    # Rounding leaves a few sources some blocks short of their targets; those blocks end the mix.
    given = turns.groupBy("source").agg(F.count("*").alias("_given")).withColumnRenamed("source", "_source")
    needed = F.ceil(F.col("target") / block)
    short = placed.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        "_given", F.coalesce("_given", F.lit(0))
    )
    late = short.where(F.col("_given") < needed).select("source", F.explode(F.sequence("_given", needed - 1)).alias("turn"))
    return turns.unionByName(late.select((F.lit(slots) + F.col("turn")).alias("slot"), "source", "turn"))


def in_source_order(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source's documents by a hash of ``doc_id`` and add ``start``, the number
    of the source's words before each one."""
    dealt = docs.withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id")).withColumn("_part", F.pmod("_hash", F.lit(PARTS)))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("source", "_part").agg(F.sum("size").alias("_n")).select(
        F.col("source").alias("_source"), F.col("_part").alias("_shift"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("source", "_part").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_upto", F.sum("size").over(within))
    same = placed["source"].eqNullSafe(shifts["_source"]) & (F.col("_part") == F.col("_shift"))
    return placed.join(shifts, same).withColumn("start", F.col("_before") + F.col("_upto") - F.col("size")).select(*docs.columns, "start")


def mix_sources(sizes: DataFrame, sources: DataFrame, block: int = 4096, seed: int = 7) -> DataFrame:
    """The pieces of a mix, in order of ``slot``: ``(slot, source, doc_id, first_word, words)``.

    ``sizes`` has ``doc_id, source, size``; ``sources`` one row per source with its
    ``source_size`` and ``target`` in words. Every slot takes the next ``block`` words of its
    source, whose shuffled documents are read round and round, until the source's target,
    rounded up, is reached. Empty documents have no pieces. The same rows give the same mix.
    """
    blocks = schedule(sources, block).join(
        sources.select(F.col("source").alias("_source"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_source"))
    )
    first = F.col("turn") * block
    blocks = blocks.withColumn("_from", first).withColumn("_to", F.least(first + block, F.ceil("target")))
    # A block may run over the end of its source into the next round of reading.
    rounds = F.sequence(F.floor(F.col("_from") / F.col("source_size")), F.floor((F.col("_to") - 1) / F.col("source_size")))
    blocks = blocks.where("_to > _from").withColumn("_round", F.explode(rounds))
    low = F.greatest(F.col("_from") - F.col("_round") * F.col("source_size"), F.lit(0))
    high = F.least(F.col("_to") - F.col("_round") * F.col("source_size"), F.col("source_size"))
    blocks = blocks.select("slot", "_source", low.alias("_low"), high.alias("_high"))
    blocks = blocks.withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_low") / block), F.floor((F.col("_high") - 1) / block))))
    docs = in_source_order(sizes.where("size > 0"), seed)
    last = F.col("start") + F.col("size")
    docs = docs.withColumn("_cell", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((last - 1) / block))))
    # Within a cell a document and a block meet once; the later start of both tells in which.
    from_word, to_word = F.greatest("start", "_low"), F.least(last, F.col("_high"))
    met = docs.join(blocks, docs["source"].eqNullSafe(blocks["_source"]) & (docs["_cell"] == blocks["_cell"])).where(
        (from_word < to_word) & (F.floor(from_word / block) == docs["_cell"])
    )
    return met.select("slot", "source", "doc_id", (from_word - F.col("start")).alias("first_word"), (to_word - from_word).alias("words"))
