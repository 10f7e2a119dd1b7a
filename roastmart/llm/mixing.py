"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  A document of a source then has the
expected number of copies ``target / source size``, usually a fraction.  Rounding each
document on its own would miss the target by a random amount that grows with the
corpus.  Pivotal rounding settles documents in pairs instead: words move from one
document of the pair to the other, in a random direction, until one of them is taken
whole or not at all, and the other carries the remainder on.  The words taken from a
source are thereby kept, and only the very last document of a source is rounded.

The pairs form a reduction tree: blocks of a few hundred documents are settled side by
side, each leaves one undecided document, and those are settled in blocks again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastmart.llm.store import stored
from roastmart.sources.feeds import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Target words per source: all words shared by weight, none above ``cap`` times its source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources take the
    weights in turn, in code point order, a missing source last.  What a capped source
    cannot take goes to the others by weight.  Sources fill up in the order of
    ``cap * size / weight``, so prefix sums over that order give the final level at once.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    most = F.col("source_size") * F.lit(cap)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).withColumn(
        "full_at", most / F.col("weight")
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    levels = ranked.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("full_at"))).over(everything)
    chosen = F.max(F.when(F.col("full_at") == F.col("final"), F.col("level"))).over(everything)
    return (
        levels.withColumn("final", final)
        .withColumn("chosen", chosen)
        .select("source", "source_size", F.least(most, F.col("chosen") * F.col("weight")).alias("target"))
    )


def uniform(*of: Column | str) -> Column:
    """A number from 0 to 1 that depends on ``of`` alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _settle(items: Column) -> Column:
    """Settle one block: ``done`` has every decided document, ``held`` the one left undecided.

    An item has ``draw`` (its place in the block), ``unit``, ``words`` and ``share``, the words
    it is expected to give.  Each step moves words between the held item and the next one
    until either gives all of its words or none.  The direction is drawn for the pair, apart
    from the order, so that every item is taken with a probability of ``share / words``.
    """
    done_type = "array<struct<unit:long,taken:int>>"
    item_type = "struct<draw:double,unit:long,words:double,share:double>"

    def decided(item: Column, taken: int) -> Column:
        return F.array(F.struct(item["unit"].alias("unit"), F.lit(taken).alias("taken"))).cast(done_type)

    def holding(item: Column, share: Column) -> Column:
        return F.struct(item["draw"].alias("draw"), item["unit"].alias("unit"), item["words"].alias("words"),
                        share.alias("share")).cast(item_type)

    def step(acc: Column, b: Column) -> Column:
        a = acc["held"]
        room_a, room_b = a["words"] - a["share"], b["words"] - b["share"]
        to_a, to_b = F.least(room_a, b["share"]), F.least(room_b, a["share"])
        grow_a = uniform(a["unit"], b["unit"]) * (to_a + to_b) < to_b
        case = (
            F.when(grow_a & (room_a <= b["share"]), F.struct(decided(a, 1).alias("d"), holding(b, b["share"] - room_a).alias("h")))
            .when(grow_a, F.struct(decided(b, 0).alias("d"), holding(a, a["share"] + b["share"]).alias("h")))
            .when(room_b <= a["share"], F.struct(decided(b, 1).alias("d"), holding(a, a["share"] - room_b).alias("h")))
            .otherwise(F.struct(decided(a, 0).alias("d"), holding(b, a["share"] + b["share"]).alias("h")))
        )
        return F.struct(F.concat(acc["done"], case["d"]).alias("done"), case["h"].alias("held")).cast(
            f"struct<done:{done_type},held:{item_type}>"
        )

    start = F.struct(F.array().cast(done_type).alias("done"), items[0].cast(item_type).alias("held")).cast(
        f"struct<done:{done_type},held:{item_type}>"
    )
    return F.aggregate(F.slice(items, F.lit(2), F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def pivotal_rounding(units: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Round ``share / words`` of every unit to 0 or 1, keeping the sum of shares of its ``source``.

    ``units`` has ``unit`` (a unique long), ``source``, ``words`` > 0 and ``share`` within
    0 and ``words``.  Returns ``unit`` and ``taken``.  Draws come from hashes of the
    unit, so that a repeated run decides alike.
    """
    draw = uniform("unit", F.lit(seed))
    counts = units.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    left = (
        units.join(counts, F.col("source").eqNullSafe(F.col("of")))
        .select("source", "unit", "words", "share", F.pmod(F.xxhash64("unit", F.lit(seed + 1)), "blocks").alias("block"))
    )
    blocks = counts.agg(F.max("blocks")).first()[0] or 0
    settled = []
    while blocks:
        items = F.array_sort(F.collect_list(F.struct(draw.alias("draw"), "unit", F.col("words").cast("double").alias("words"),
                                                     F.col("share").cast("double").alias("share"))))
        folded = left.groupBy("source", "block").agg(items.alias("items")).select("source", "block", _settle(F.col("items")).alias("s"))
        folded = stored(folded.select("source", "block", "s.done", "s.held"), "pivotal-level")
        settled.append(folded.select(F.explode("done").alias("d")).select("d.unit", "d.taken"))
        held = folded.select("source", "held.unit", "held.words", "held.share", F.floor(F.col("block") / block).alias("block"))
        if blocks == 1:
            settled.append(held.select("unit", (F.col("share") * 2 >= F.col("words")).cast("int").alias("taken")))
            break
        left, blocks, seed = held, -(-blocks // block), seed + 2
    if not settled:
        return units.select("unit", F.lit(0).alias("taken"))
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def row_key(docs: DataFrame) -> Column:
    """One number for each different row of ``doc_id``, ``source`` and ``text``."""
    return F.xxhash64("doc_id", F.coalesce(F.length("source"), F.lit(-1)), "source", F.coalesce(F.length("text"), F.lit(-1)), "text")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns per row of ``docs``: ``row_key``, ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies`` (0 to ``cap``) and ``taken`` (``size * copies``).
    Identical rows are decided together.  Texts that are missing or have no words have
    size 0 and no copies.  The text is read once; all later steps work on one small row
    per document.  An empty table gives an empty plan.
    """
    rows = stored(docs.select(row_key(docs).alias("row_key"), "doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, cap), "mix-targets")
    copies = F.least(F.col("target") / F.col("source_size"), F.lit(cap))
    units = (
        rows.where("size > 0").groupBy(F.col("row_key").alias("unit"), "source").agg(F.sum("size").alias("words"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("unit", "source", "words", F.floor(copies).cast("int").alias("whole"), (F.col("words") * (copies - F.floor(copies))).alias("share"))
    )
    units = stored(units, "mix-units")
    rounded = pivotal_rounding(units.where("share > 0"), seed)
    decided = units.join(rounded, "unit", "left").select(
        F.col("unit").alias("row_key"), (F.col("whole") + F.coalesce("taken", F.lit(0))).alias("copies")
    )
    return (
        rows.join(decided, "row_key", "left")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.coalesce("copies", F.lit(0)))
        .select("row_key", "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all their columns."""
    plan = mixing_plan(docs, weights, cap, seed).where("copies > 0").groupBy(F.col("row_key").alias("__key")).agg(F.max("copies").alias("__copies"))
    keyed = docs.withColumn("__key", row_key(docs)).join(plan, "__key")
    return keyed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[keyed[f"`{c}`"] for c in docs.columns])


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that an even mix of all sources takes from each document of ``documents``."""
    plan = mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")
