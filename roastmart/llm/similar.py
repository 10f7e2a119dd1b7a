"""Near-duplicate documents by a chosen-path join over word n-grams.

Two texts are alike by the Jaccard similarity of their sets of five-word shingles.  To find
alike sets without comparing all, every set walks down a random tree: at a node it chooses
the shingle with the least hash for that node, and goes on to the child of that shingle.
Sets of similarity ``s`` choose alike with probability ``s``.  A bucket stops splitting as soon
as it is small enough for comparing all of its sets exactly.  ``RUNS`` independent trees
bring the recall at a similarity of 0.8 to ``1 - 0.2 ** 8`` for buckets of the first level.
Sets of buckets that split meet less often, with ``0.8 ** depth`` a run.  They go down more
trees, ``ALL_RUNS`` in all, so that no more than a share of ``0.2 ** 8`` misses each other there.

Sets that stay together all the way down are nearly equal.  Their buckets are compared in
blocks, every pair of blocks in a task of its own, so nothing is capped or left out.
Equal sets are one class from the start, and pairs are counted where they meet first, never
written out: the join returns links per document and a tree of links per bucket.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastmart.llm.hashing import ODD, mixed, word_hashes
from roastmart.llm.store import stored
from roastmart.sources.feeds import read_table

WORDS = 5
RUNS = 8
DEPTH = 4
#: Runs for sets in split buckets: (1 - 0.8 ** DEPTH) ** ALL_RUNS is no more than 0.2 ** RUNS.
ALL_RUNS = math.ceil(RUNS * math.log(0.2) / math.log(1 - 0.8**DEPTH))
#: Work in one bucket: sets times shingles of all sets.
WORK = 1 << 30

_SEEDS = mixed(np.arange(1, ALL_RUNS + 1, dtype=np.uint64) * ODD)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` words in lower case; a shorter text is one shingle, an empty one none."""
    found = (text or "").lower().split()
    if not found:
        return np.empty(0, np.uint32)
    hashes = word_hashes(found, len(found)).astype(np.uint64)
    n = max(1, len(found) - words + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(words, len(found))):
        out = mixed(out + hashes[k : k + n] + ODD)
    return np.unique((out >> np.uint64(32)).astype(np.uint32))


def paths(items: np.ndarray) -> np.ndarray:
    """Nodes that a set visits, by run and depth."""
    out = np.zeros((ALL_RUNS, DEPTH), np.uint64)
    node = _SEEDS
    wide = items.astype(np.uint64)[None, :]
    for d in range(DEPTH):
        chosen = wide[0, mixed((wide + np.uint64(1)) * ODD ^ node[:, None]).argmin(axis=1)]
        node = mixed(node + mixed(chosen + np.uint64(d + 1)))
        out[:, d] = node
    return out


def _signature(items: np.ndarray) -> tuple[int, int, list[int]]:
    """A number for the set, its size and its paths; sets without shingles have no path."""
    key = int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)
    return key, len(items), paths(items).ravel().astype(np.int64).tolist() if len(items) else []


def links_in_bucket(members: list[tuple], least: float) -> list[tuple[int, int, int]]:
    """Compare the sets of one bucket.

    A member has its set's number, its copies, its buckets by run, its block (or -1) and its
    shingles.  Returns for each set with a partner: its number, the least number among the
    sets it hangs together with, and the documents it links to that no earlier run has
    brought together with it.
    """
    members = sorted({m[0]: m for m in members}.values(), key=lambda m: (len(m[4]), m[0]))
    if len(members) < 2:
        return []
    sizes = np.array([len(m[4]) for m in members])
    ends = np.cumsum(sizes)
    _, codes = np.unique(np.concatenate([m[4] for m in members]), return_inverse=True)
    copies, blocks = np.array([m[1] for m in members]), np.array([m[3] for m in members])
    met = np.array([m[2] for m in members], np.int64)
    marked = np.zeros(codes.max() + 1, np.int32)
    root, links = list(range(len(members))), np.zeros(len(members), np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(members) - 1):
        last = int(np.searchsorted(sizes, sizes[i] / least + 1e-9, side="right"))
        if last <= i + 1:
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[ends[i] : ends[last - 1]]], ends[i : last - 1] - ends[i])
        marked[own] = 0
        alike = common >= least * (sizes[i] + sizes[i + 1 : last] - common) - 1e-9
        if blocks[i] >= 0:
            alike &= blocks[i + 1 : last] != blocks[i]
        for j in np.flatnonzero(alike) + i + 1:
            root[max(top(i), top(j))] = min(top(i), top(j))
        # Buckets in ``met`` are those of earlier runs; 0 stands for none.
        new = np.flatnonzero(alike & ~((met[i + 1 : last] == met[i]) & (met[i] != 0)).any(axis=1)) + i + 1
        links[i] += copies[new].sum()
        links[new] += copies[i]
    least_of: dict[int, int] = {}
    for i, m in enumerate(members):
        least_of[top(i)] = min(m[0], least_of.get(top(i), m[0]))
    hangs = np.bincount([top(i) for i in range(len(members))], minlength=len(members))
    return [(m[0], least_of[top(i)], int(links[i])) for i, m in enumerate(members) if hangs[top(i)] > 1]


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node of its component, from ``edges`` of ``a`` and ``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the least node it knows.  Works on joins and minima only, so
    a node with very many neighbours is no group in memory.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).where("a != b").distinct()
        edges = stored(small, "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _buckets(sets: DataFrame, work: int) -> DataFrame:
    """The bucket of every set in every run: ``set_key``, ``run``, ``bucket``, ``part`` to compare in and ``block``.

    Sets alone in a bucket are left out.
    """
    found = []

    def place(members: DataFrame, first: int, last: int) -> DataFrame | None:
        """Add the buckets of some runs to ``found``; returns the sets whose first bucket splits, if any."""
        runs = F.transform(F.sequence(F.lit(first), F.lit(last - 1)), lambda r: F.struct(r.alias("run"), F.slice("paths", r * DEPTH + 1, DEPTH).alias("nodes")))
        open_sets = members.where("size > 0").select("set_key", "size", F.explode(runs).alias("r")).select("set_key", "size", "r.run", "r.nodes")
        split = None
        for depth in range(DEPTH):
            at = open_sets.withColumn("bucket", F.col("nodes")[depth])
            loads = at.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets"), (F.count(F.lit(1)) * F.sum("size")).alias("work")).where("sets > 1")
            placed = stored(at.join(loads, "bucket"), "buckets")
            done = placed.where(F.col("work") <= work) if depth < DEPTH - 1 else placed
            found.append(done.select("set_key", "run", "bucket", "work"))
            open_sets = placed.where(F.col("work") > work).select("set_key", "size", "run", "nodes")
            if depth < DEPTH - 1 and open_sets.isEmpty():
                break
            split = open_sets.select("set_key").distinct() if depth == 0 else split
        return split

    split = place(sets, 0, RUNS)
    if split is not None:
        place(sets.join(split, "set_key", "left_semi"), RUNS, ALL_RUNS)
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    blocks = F.ceil(F.sqrt(F.col("work") / work)).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    out = out.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
    # Two blocks in one task compare across; a block with itself compares all.
    return out.select("set_key", "run", "bucket", part.alias("part"), F.when(F.col("own") == F.col("other"), F.lit(-1)).otherwise(F.col("own")).alias("block"),
                      (F.col("blocks") > 1).alias("split"))


def near_duplicates(docs: DataFrame, least: float = 0.8, work: int = WORK) -> DataFrame:
    """Classes of near-duplicate rows of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text),
    ``class_id``, ``n_links`` (other rows with a similarity of ``least`` or more) and
    ``first`` (whether the row is the one to keep of its class).  A class joins all rows that
    links connect; its id is its least ``doc_id``.  Texts without words, missing ones
    included, are one class.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_signature(shingles(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "set_key": [r[0] for r in rows], "size": [r[1] for r in rows], "paths": [r[2] for r in rows]})

    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    signed = stored(texts.mapInPandas(sign, "doc_id long, text_key long, set_key long, size int, paths array<long>"), "signatures")
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "text_key")
    sets = signed.groupBy("set_key").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("head"), F.first("size").alias("size"), F.first("paths").alias("paths"))
    sets = stored(sets, "sets")

    buckets = stored(_buckets(sets, work), "set-buckets")
    each = F.struct("run", "bucket", "part", "block")
    held = buckets.groupBy("set_key").agg(F.array_sort(F.collect_set(each)).alias("buckets")).join(sets.select("set_key", "copies", "head"), "set_key")
    ids = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1))
    members = texts.withColumn("id", ids).join(
        held.select("set_key", "copies", "buckets", F.col("head.id").alias("id"), F.col("head.text_key").alias("text_key")), ["id", "text_key"]
    )

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: shingles(t).tobytes())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out: list[tuple[int, int, int]] = []
        for _, group in groupby(rows, key=itemgetter(0)):
            out += links_in_bucket([(key, copies, met, block, np.frombuffer(items, np.uint32)) for _, key, copies, met, block, items in group], least)
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["set_key", "root", "links"])
                out = []
        yield pd.DataFrame(out, columns=["set_key", "root", "links"])

    def earlier(b):
        """The set's bucket in each run before this one, 0 for none."""
        return F.transform(F.sequence(F.lit(0), F.lit(ALL_RUNS - 1)), lambda r: F.when(r < b["run"], F.coalesce(F.get(F.filter("buckets", lambda c: c["run"] == r), F.lit(0))["bucket"], F.lit(0))).otherwise(F.lit(0)))

    spread = members.select("set_key", "copies", "buckets", packed("text").alias("items")).select("set_key", "copies", "items", "buckets", F.explode("buckets").alias("b"))
    spread = spread.select(F.col("b.part").alias("part"), "set_key", "copies", earlier(F.col("b")).alias("met"), F.col("b.block").alias("block"), "items")
    links = stored(spread.repartition("part").sortWithinPartitions("part").mapInPandas(compare, "set_key long, root long, links long"), "set-links")

    roots = components(links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    joined = sets.select("set_key", "copies", "head").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").join(counts, "set_key", "left")
    joined = joined.withColumn("root", F.coalesce("root", "set_key"))
    heads = joined.groupBy("root").agg(F.min("head").alias("first_row"))
    classes = joined.join(heads, "root").select("set_key", "first_row", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key", "set_key").join(classes, "set_key").select(
        "doc_id", "text_key", F.when(F.col("first_row.id") < 2**63 - 1, F.col("first_row.id")).alias("class_id"), "n_links",
        ((ids == F.col("first_row.id")) & (F.col("text_key") == F.col("first_row.text_key"))).alias("first"),
    )


def distinct_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row of every class of near duplicates, unchanged."""
    kept = near_duplicates(docs, least).where("first").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    keyed = docs.withColumn("__text", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = keyed.join(kept, keyed["doc_id"].eqNullSafe(F.col("__id")) & (keyed["__text"] == F.col("__key")))
    return found.dropDuplicates(["__id", "__key"]).select(*[f"`{c}`" for c in docs.columns])


def link_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).select("doc_id", "class_id", "n_links")
