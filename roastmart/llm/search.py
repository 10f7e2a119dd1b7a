"""Exact top-k search by BM25 with block-max pruning, in shards.

Every task indexes its own documents in shards of a few thousand, cut into blocks of
neighbouring documents.  What a word adds to the score of a document is the same for all
queries, so a shard is searched for many queries at once.  The short lists of rare words are
read first.  For the common words, a block knows the most that each can add there.  Where these
maxima and the rare words together stay below the k-th best score so far, a query passes over
the common words of the shard: no document there can be in the result.  For the other queries,
common words are added as a product of two matrices.  A task carries the k-th best scores from
one shard to the next.

Document counts of terms, the number of documents and their mean length are those of the
whole table, so scores of all shards compare, and the k best of their results are exact.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastmart.llm.hashing import wide_word_hashes
from roastmart.llm.store import stored
from roastmart.session import new_run_root
from roastmart.sources.feeds import read_table

SHARD = 4096
BLOCK = 64
#: Different words of all texts after which a shard is full, whatever its number of documents.
POSTINGS = 1 << 19
#: Different words of all queries that are searched for at once.
ASKED = 1 << 20
#: A task reads its shards one by one, and each file of shards has its own task.
ONE_BY_ONE = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.files.maxPartitionBytes": str(1 << 26),
    "spark.sql.files.openCostInBytes": str(1 << 26),
}
#: Queries that are searched for together in a shard.
TOGETHER = 128
#: Words in more than this share of a shard's documents are common: there, a matrix is faster than lists.
COMMON = 0.04
#: What words add to scores are multiples of this, so that sums are the same in any order and equal texts tie.
UNIT = 2.0**-36
K1, B = 1.2, 0.75
SHARDS = "ids binary, length binary, doc binary, term binary, tf binary, n long, words long"
RESULT = "query_id long, doc_id long, score double"
WORD = re.compile(r"\w+")


def terms_of(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted term numbers of a text, how often each occurs, and the text's length in words."""
    counts = Counter(WORD.findall((text or "").lower()))
    terms, where = np.unique(wide_word_hashes(counts, len(counts)), return_inverse=True)
    return terms, np.bincount(where, np.fromiter(counts.values(), float, len(counts)), len(terms)).astype(np.int32), counts.total()


def index(docs: DataFrame) -> DataFrame:
    """Shards of postings, ordered by term and document: packed arrays of document, term and frequency."""

    def pack(ids: list, texts: list[tuple[np.ndarray, np.ndarray, int]]) -> pd.DataFrame:
        doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t[0]) for t in texts])
        term, tf = (np.concatenate([t[i] for t in texts]) for i in (0, 1))
        order = np.argsort(term, kind="stable")
        length = np.array([t[2] for t in texts], np.int32)
        arrays = {"ids": np.array(ids, np.int64), "length": length, "doc": doc[order].astype(np.uint16), "term": term[order], "tf": tf[order]}
        return pd.DataFrame({k: [v.tobytes()] for k, v in arrays.items()} | {"n": [len(ids)], "words": [int(length.sum(dtype=np.int64))]})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(i)
                texts.append(terms_of(text))
                size += len(texts[-1][0])
                if len(ids) == SHARD or size >= POSTINGS:
                    yield pack(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield pack(ids, texts)

    known = docs.where("doc_id is not null").select("doc_id", "text")
    return known.mapInPandas(build, SHARDS)


class Shard:
    """One shard ready for queries made of the words ``terms``, which are in order and weigh ``idf``."""

    def __init__(self, row: dict, mean: float, terms: np.ndarray, idf: np.ndarray) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        length = np.frombuffer(row["length"], np.int32)
        doc, term = np.frombuffer(row["doc"], np.uint16), np.frombuffer(row["term"], np.int64)
        tf = np.frombuffer(row["tf"], np.int32)
        first = np.flatnonzero(np.diff(term, prepend=term[:1] - 1))
        size = np.diff(np.append(first, len(term)))
        at = np.minimum(np.searchsorted(terms, term[first]), len(terms) - 1)
        asked = terms[at] == term[first]
        # The list of each word of the queries; empty where the shard lacks the word.
        self.first, self.size = np.zeros((2, len(terms)), np.int64)
        self.first[at[asked]], self.size[at[asked]] = first[asked], size[asked]
        impact = tf * (K1 + 1) / (tf + (K1 * (1 - B + B * length / mean))[doc])
        self.doc = doc.astype(np.int64)
        self.gain = np.ceil(np.repeat(np.where(asked, idf[at], 0.0), size) * impact / UNIT) * UNIT
        common = np.flatnonzero(self.size > COMMON * len(self.ids))
        self.row = np.full(len(terms), -1)
        self.row[common] = np.arange(len(common))
        where = _ranges(self.first[common], self.size[common])
        self.dense = np.zeros((len(common), len(self.ids)))
        self.dense[np.repeat(np.arange(len(common)), self.size[common]), self.doc[where]] = self.gain[where]
        self.blocks = np.arange(0, len(self.ids), BLOCK)
        self.most = np.maximum.reduceat(self.dense, self.blocks, axis=1)

    def best(self, words: np.ndarray, edges: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score wherever one of the ``k`` best documents may score ``least`` of its query or more.

        Query ``i`` has the words ``words[edges[i]:edges[i + 1]]``, given by their places in ``terms``.
        """
        n = len(self.ids)
        query, row = np.repeat(np.arange(len(least)), np.diff(edges)), self.row[words]
        common = row >= 0
        held = np.zeros((len(least), len(self.dense)))
        np.add.at(held, (query[common], row[common]), 1)
        rare, size = words[~common], self.size[words[~common]]
        at = _ranges(self.first[rare], size)
        scores = np.bincount(np.repeat(query[~common] * n, size) + self.doc[at], self.gain[at], len(least) * n).reshape(-1, n)
        reach = (np.maximum.reduceat(scores, self.blocks, axis=1) + held @ self.most) * (1 + 1e-9)
        going = np.flatnonzero((reach >= np.maximum(least, UNIT)[:, None]).any(axis=1))
        scores, least = scores[going] + held[going] @ self.dense, np.maximum(least[going], UNIT)
        fresh = np.flatnonzero(least == UNIT)
        if n > k and len(fresh):
            least[fresh] = np.maximum(UNIT, np.partition(scores[fresh], n - k, axis=1)[:, n - k])
        query, doc = np.nonzero(scores >= least[:, None])
        return going[query], self.ids[doc], scores[query, doc]


def _best_of_each(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of each query with the highest scores, in order; ties go to the smaller document number."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], doc[order][kept], score[order][kept]


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of every range, one after another."""
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(start - before, size)


def _one_by_one(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose tasks read few large rows singly."""
    own = spark.newSession()
    for name, value in ONE_BY_ONE.items():
        own.conf.set(name, value)
    return own


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``query_id`` and ``text``.  A query is
    the set of its text's words.  Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``.  Documents without a common word are no result, so queries may have fewer than
    ``k`` or none.  Rows without an id are left out; texts may be missing.  Queries are
    dealt to the shards in blocks of about ``ASKED`` words.  The driver passes on one block at a
    time and lets go of it before the next.
    """
    spark = docs.sparkSession
    folder = new_run_root(spark, "search-index")
    index(docs).write.parquet(folder)
    shards = spark.read.schema(SHARDS).parquet(folder)
    n, words = shards.agg(F.sum("n"), F.sum("words")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    mean = max(1.0, words / n)

    def query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"query_id": batch["query_id"], "terms": [terms_of(t)[0].tolist() for t in batch["text"]]})

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["term"]:
                term, df = np.unique(np.frombuffer(packed, np.int64), return_counts=True)
                yield pd.DataFrame({"term": term, "df": df})

    asked = queries.where("query_id is not null").select("query_id", "text").mapInPandas(query_terms, "query_id long, terms array<long>")
    asked = asked.select("query_id", F.explode("terms").alias("term"))
    df = shards.select("term").mapInPandas(counts, "term long, df long").join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = asked.join(df, "term").groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("term", idf.alias("idf")))).alias("terms"))
    weighed = stored(weighed, "search-queries")
    blocks = math.ceil((weighed.agg(F.sum(F.size("terms"))).first()[0] or 0) / ASKED)
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    one_by_one = _one_by_one(spark).read.schema(SHARDS).parquet(folder)
    results = new_run_root(spark, "search-results")
    for block in range(blocks):
        rows = weighed.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).select("query_id", "terms.term", "terms.idf").toArrow()
        ids, term, weight = (rows.column(i).combine_chunks() for i in range(3))
        edges = np.concatenate(([0], np.cumsum(term.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        terms, first, words = np.unique(term.flatten().to_numpy(), return_index=True, return_inverse=True)
        shared = spark.sparkContext.broadcast((ids.to_numpy(), edges, words, terms, weight.flatten().to_numpy()[first]))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            asked, edges, words, terms, idf = shared.value
            best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            least = np.zeros(len(asked))
            for batch in batches:
                for row in batch.to_dict("records"):
                    shard, found = Shard(row, mean, terms, idf), [best]
                    for a in range(0, len(asked), TOGETHER):
                        own = edges[a : a + TOGETHER + 1]
                        query, doc, score = shard.best(words[own[0] : own[-1]], own - own[0], least[a : a + TOGETHER], k)
                        found.append((query + a, doc, score))
                    best = _best_of_each(*[np.concatenate(part) for part in zip(*found, strict=True)], k)
                    last = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
                    least[last] = best[2][np.searchsorted(best[0], last, "right") - 1]
            yield pd.DataFrame({"query_id": asked[best[0]], "doc_id": best[1], "score": best[2]})

        one_by_one.mapInPandas(search, RESULT).write.parquet(f"{results}/{block}")
        shared.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id"))
    out = spark.read.schema(RESULT).parquet(*[f"{results}/{block}" for block in range(blocks)])
    return out.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50, among all of ``documents``."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return top_documents(docs, docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))
