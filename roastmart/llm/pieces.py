"""SentencePiece encoding and decoding of documents of any length.

Texts up to a chunk's length are encoded as they are.  A giant text is split into chunks
that tasks encode side by side, with the same pieces as if it had been encoded in one go.

A chunk cannot know where the piece across its left edge begins, so it tries every piece
that could lie there.  A sequence of pieces is the encoding of a text exactly when every two
neighbours are the encoding of their joined text.  In max-plus terms such a step weighs 0
and any other minus infinity.  The chunk's transfer matrix holds the best weight from each
piece across its left edge to each across its right edge.  Matrices are combined
associatively: runs of neighbours are multiplied side by side, then the products of a
document's runs.  That leaves one way through the document, which gives every run and then
every chunk its two edge pieces, and from them each chunk traces its own pieces back,
independently of the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart.llm.store import stored
from roastmart.sources.feeds import read_table

SPACE = "▁"
#: A private character that is in no vocabulary, so nothing merges with it.
WALL = ""
CHUNK = 1 << 16
CACHE = 1 << 17
#: Neighbouring chunks whose matrices are multiplied in one task.  The longest text that a row can hold has 512 such runs.
RUN = 64
#: Ids of a text that are turned into Python objects at a time.
MANY = 1 << 16

#: Texts that a task handles at a time as Python objects.
FEW = 100
IDS = pa.list_(pa.int32())

#: A piece across an edge: where it starts and ends, counted from the edge.  (0, 0) at the start of a text.
Edge = tuple[int, int]

#: The finite entries of a transfer matrix: left edge piece, right edge piece.
Matrix = list[tuple[int, int, int, int]]


class Pieces:
    """A SentencePiece model with byte fallback, from the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(len(names))]
        self.ids = {name: [i] for i, name in enumerate(names) if not special[i]}
        self.longest = max(map(len, self.ids))
        #: The length of the longest piece that begins with two given characters.
        self.reach: dict[str, int] = {}
        for name in self.ids:
            self.reach[name[:2]] = max(len(name), self.reach.get(name[:2], 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.wall = len(self.model.encode(WALL))
        #: What an id stands for by itself; empty for special ones and the bytes of longer characters.
        self.plain = [name.replace(SPACE, " ") if not special[i] else "" for i, name in enumerate(names)]
        for i in filter(self.model.is_byte, range(len(names))):
            self.plain[i] = chr(int(names[i][1:-1], 16)) if int(names[i][1:-1], 16) < 128 else ""
        self.bound = np.array([not text for text in self.plain])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, a few texts at a time; a missing text has none."""
        found = [pa.array([], IDS)]
        for i in range(0, len(texts), FEW):
            found.append(pa.array(self.model.encode([t or "" for t in texts.slice(i, FEW).to_pylist()], num_threads=1), IDS))
        return pa.concat_arrays(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, a stretch at a time; a stretch ends where no character spans several ids."""
        out, at = [], 0
        while at < len(ids):
            end = at + MANY
            while end < len(ids) and self.bound[ids[end]]:
                end += 1
            part = ids[at:end]
            if self.bound[part].any():
                out.append(self.model.decode([*self.ids[SPACE], *part.tolist()] if at else part.tolist()))
            else:
                text = "".join(map(self.plain.__getitem__, part.tolist()))
                out.append(text[1:] if not at and text[:1] == " " else text)
            at = end
        return "".join(out)

    def ids_of(self, piece: str) -> list[int]:
        return self.ids.get(piece) or self.model.encode(WALL + piece)[self.wall :]

    def adjacent(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` are the encoding of their joined text."""
        known = self.pairs.get((a, b))
        if known is None:
            known = self.model.encode(WALL + (a + b).replace(SPACE, " "))[self.wall :] == self.ids_of(a) + self.ids_of(b)
            if len(self.pairs) < CACHE:
                self.pairs[a, b] = known
        return known

    def starting(self, text: str, at: int) -> list[str]:
        """All pieces that the text has at a place; a character in no piece is one by itself."""
        most = min(self.reach.get(text[at : at + 2], 1), len(text) - at)
        return [text[at : at + 1], *(p for n in range(2, most + 1) if (p := text[at : at + n]) in self.ids)]

    def edges(self, text: str, edge: int) -> list[Edge]:
        """The pieces that hold the character before ``edge``."""
        if edge == 0:
            return [(0, 0)]
        return [(a - edge, a + len(p) - edge) for a in range(max(0, edge - self.longest), edge) for p in self.starting(text, a) if a + len(p) >= edge]

    def steps(self, text: str, begin: int, end: int, entries: list[Edge]) -> tuple[dict[tuple[int, int], int], dict[tuple[int, int], tuple[int, int]]]:
        """Follow every entry to the right edge.

        Returns the pieces across the right edge, each with a bit for every entry that
        leads there, and for each piece on the way the one before it.
        """
        at: dict[int, list[tuple[int, int, int]]] = {}
        exits: dict[tuple[int, int], int] = {}
        before: dict[tuple[int, int], tuple[int, int]] = {}

        def put(a: int, b: int, bits: int) -> None:
            if b >= end:
                exits[a, b] = exits.get((a, b), 0) | bits
            else:
                at.setdefault(b, []).append((a, b, bits))

        for k, (a, b) in enumerate(entries):
            put(begin + a, begin + b, 1 << k)
        for p in range(begin, end):
            last = at.pop(p, None)
            if not last:
                continue
            for piece in self.starting(text, p):
                bits = 0
                for a, b, known in last:
                    if a == b or self.adjacent(text[a:b], piece):
                        bits |= known
                        before[p, p + len(piece)] = (a, b)
                if bits:
                    put(p, p + len(piece), bits)
        return exits, before

    def transfer(self, text: str, begin: int, end: int) -> Matrix:
        """A chunk's transfer matrix."""
        entries = self.edges(text, begin)
        exits, _ = self.steps(text, begin, end, entries)
        return [(*e, a - end, b - end) for (a, b), bits in exits.items() for k, e in enumerate(entries) if bits >> k & 1]

    def trace(self, text: str, begin: int, end: int, left: Edge, right: Edge) -> list[int]:
        """The ids after the left edge piece up to the right edge piece."""
        _, before = self.steps(text, begin, end, [left])
        stop, here, pieces = (begin + left[0], begin + left[1]), (end + right[0], end + right[1]), []
        while here != stop:
            pieces.append(text[slice(*here)])
            here = before[here]
        return [i for piece in reversed(pieces) for i in self.ids_of(piece)]


def product(left: Matrix, right: Matrix) -> Matrix:
    """The matrix of two neighbouring stretches of text as one."""
    onward: dict[Edge, list[Edge]] = {}
    for a, b, c, d in right:
        onward.setdefault((a, b), []).append((c, d))
    return sorted({(a, b, *end) for a, b, c, d in left for end in onward.get((c, d), ())})


def way_through(matrices: list[Matrix], first: Edge = (0, 0), last: Edge | None = None) -> list[tuple[int, int, int, int]]:
    """The edge pieces of every stretch on the one way of weight 0 from ``first`` to ``last``, by default to the end of the text."""
    reached = [{first}]
    for m in matrices:
        reached.append({(c, d) for a, b, c, d in m if (a, b) in reached[-1]})
    right = last or next(e for e in reached[-1] if e[1] == 0)
    out = []
    for m, left in zip(reversed(matrices), reversed(reached[:-1]), strict=True):
        entry = next((a, b) for a, b, c, d in m if (c, d) == right and (a, b) in left)
        out.append((*entry, *right))
        right = entry
    return out[::-1]


def as_matrix(entries: Iterable[dict[str, int]]) -> Matrix:
    return [(e["a"], e["b"], e["c"], e["d"]) for e in entries]


def as_rows(matrix: Matrix) -> list[dict[str, int]]:
    return [dict(zip("abcd", e, strict=True)) for e in matrix]


def model_bytes(path: str | None = None) -> bytes:
    """The model file on the driver; by default ``piece_bpe_32k.model`` in the folder of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """Token ids of every row of ``docs``.

    Returns the columns of ``docs`` without ``text``, with ``token_ids``, which replaces a
    column of that name.  Texts of more than ``chunk`` code points are encoded in chunks.
    Missing and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    held: dict[str, Pieces] = {}

    def pieces() -> Pieces:
        if not held:
            held["it"] = Pieces(shared.value)
        return held["it"]

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pieces().encode(texts)

    edge_pair = "struct<a:int,b:int,c:int,d:int>"

    @F.pandas_udf(f"array<{edge_pair}>")
    def matrix(text: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([as_rows(pieces().transfer(*x)) for x in zip(text, begin, end, strict=True)], dtype=object)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def traced(text: pd.Series, begin: pd.Series, end: pd.Series, way: pd.DataFrame) -> pd.Series:
        rows = zip(text, begin, end, way.itertuples(index=False), strict=True)
        return pd.Series([pieces().trace(t, i, j, (w.a, w.b), (w.c, w.d)) for t, i, j, w in rows], dtype=object)

    def multiplied(run: pd.DataFrame) -> pd.DataFrame:
        whole_run = reduce(product, map(as_matrix, run.sort_values("chunk")["matrix"]))
        return pd.DataFrame({"text_key": run["text_key"].iloc[:1], "run": run["run"].iloc[:1], "matrix": [as_rows(whole_run)]})

    def between_runs(text: pd.DataFrame) -> pd.DataFrame:
        text = text.sort_values("run")
        return pd.DataFrame({"text_key": text["text_key"], "run": text["run"], "ends": as_rows(way_through([as_matrix(m) for m in text["matrix"]]))})

    def between_chunks(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("chunk")
        ends = run["ends"].iloc[0]
        way = way_through([as_matrix(m) for m in run["matrix"]], (ends["a"], ends["b"]), (ends["c"], ends["d"]))
        return pd.DataFrame({"text_key": run["text_key"], "chunk": run["chunk"], "way": as_rows(way)})

    # Other columns travel as one, so that their names meet none of those used here.
    names = [c for c in docs.columns if c not in ("text", "token_ids")]
    others = F.struct(*[F.col(f"`{c}`") for c in names]).alias("others")
    small = F.coalesce(F.length("text"), F.lit(0)) <= chunk
    short = docs.where(small).select(others, whole("text").alias("token_ids"))

    # Chunks carry the characters around them that a piece across an edge may hold.
    margin = 64
    giant = docs.where(~small).select(others, F.sha2("text", 256).alias("text_key"), "text")
    marked = giant.select("text_key", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)).alias("marked"))
    last = F.floor((F.length("marked") - 1) / chunk).cast("int")
    chunks = marked.withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
    begin = F.col("chunk") * chunk
    start = F.greatest(begin - margin, F.lit(0))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal texts are encoded once.
    chunks = chunks.select(
        "text_key", "chunk", F.floor(F.col("chunk") / RUN).cast("int").alias("run"), F.substr("marked", start + 1, F.lit(chunk + 2 * margin)).alias("part"),
        (begin - start).alias("begin"), (F.least(begin + chunk, F.length("marked")) - start).alias("end"),
    ).repartition(tasks, "text_key", "chunk").dropDuplicates(["text_key", "chunk"])
    chunks = stored(chunks.withColumn("matrix", matrix("part", "begin", "end")), "text-chunks")
    matrices = chunks.select("text_key", "chunk", "run", "matrix")
    runs = matrices.groupBy("text_key", "run").applyInPandas(multiplied, f"text_key string, run int, matrix array<{edge_pair}>")
    ends = runs.groupBy("text_key").applyInPandas(between_runs, f"text_key string, run int, ends {edge_pair}")
    ways = matrices.join(ends, ["text_key", "run"]).groupBy("text_key", "run").applyInPandas(between_chunks, f"text_key string, chunk int, way {edge_pair}")
    # Chunks are few bytes but much work, so their number of tasks is fixed.
    parts = chunks.join(ways, ["text_key", "chunk"]).repartition(tasks, "text_key", "chunk").select("text_key", "chunk", traced("part", "begin", "end", "way").alias("ids"))
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda p: p["ids"]))
    long = giant.drop("text").join(parts.groupBy("text_key").agg(ids.alias("token_ids")), "text_key").select("others", "token_ids")
    return short.unionByName(long).select(*[F.col(f"others.`{c}`") for c in names], "token_ids")


def decoded_column(spark: SparkSession, model: bytes):
    """A function from ``token_ids`` to the text they stand for."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StringType())
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        for ids in batches:
            values, edges = ids.values.to_numpy(), ids.offsets.to_numpy()
            found = [pa.array([], pa.string())]
            for i in range(0, len(ids), FEW):
                found.append(pa.array([pieces.decode(values[edges[k] : edges[k + 1]]) for k in range(i, min(i + FEW, len(ids)))], pa.string()))
            yield pa.concat_arrays(found)

    return of


def encode_documents(docs: DataFrame) -> DataFrame:
    """``encoded`` with the default model."""
    return encoded(docs, model_bytes())


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document of ``documents``, with the digest of the text decoded from them."""
    model = model_bytes()
    tokens = encoded(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), model)
    text = decoded_column(spark, model)("token_ids")
    return tokens.withColumn("n_tokens", F.size("token_ids")).withColumn("decoded_sha256", F.sha2(text, 256))
