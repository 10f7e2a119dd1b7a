"""Collocations: phrases whose words stand together far more often than by chance.

Every task numbers the words of its texts and builds an FM-index over the numbers, shard by
shard, once for reading forward and once for reading backward.  An interval of each index
stands for all places of a phrase.  Extending the intervals by one word, to the right and to
the left in turn, lists all phrases up to a length with their counts.

Counts add up over shards.  Most phrases are rare, so shards first exchange only 32-bit
hashes of their phrases, packed by bucket.  Each bucket tells the shards which of their
hashes are frequent in total, and for these alone they hand in words and counts, packed as
well.  So a clash of hashes costs a line and never a wrong count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote, unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastmart.llm.hashing import ODD, mixed, wide_word_hashes
from roastmart.llm.store import stored
from roastmart.sources.feeds import read_table

#: Signs that end a piece of text; phrases do not go across them.
SIGNS = b".,;:!?\n\v\f\r"
#: No byte of UTF-8.
WALL = b"\xff"
WALLS = bytes.maketrans(SIGNS, WALL * len(SIGNS))
#: Words in a shard, bytes of a text that are cut into words at a time, and bytes of text for each bucket of hashes.
SHARD, SLICE, BUCKET = 1 << 20, 1 << 22, 1 << 23
GAP = re.compile(rb"[ \t" + SIGNS + rb"]")


def words_of(text: bytes) -> list[bytes]:
    """The words of a text with A to Z in lower case, and a wall wherever a piece ends."""
    return text.lower().translate(WALLS).replace(WALL, b" \xff ").split()


def slices(text: bytes, context: int, size: int = SLICE) -> Iterator[tuple[bytes, bytes]]:
    """A long text in slices, each with up to ``context`` words that follow it in the same piece."""
    following = re.compile(rb"(?:[ \t]+[^ \t" + SIGNS + rb"]+){0,%d}" % context)
    at = 0
    while len(text) - at > size and (gap := GAP.search(text, at + size)):
        yield text[at : gap.start()], following.match(text, gap.start()).group()
        at = gap.start()
    yield text[at:], b""


class Index:
    """Places of a text of word numbers, in the order of the ``longest`` words that begin there."""

    def __init__(self, text: np.ndarray, longest: int) -> None:
        width = int(text.max()) + 1
        key, size = text.astype(np.int64), width
        for k in range(1, longest):
            if size * width >= 2**63:
                key = np.unique(key, return_inverse=True)[1]
                size = int(key.max()) + 1
            key, size = key * width + np.roll(text, -k), size * width
        self.order = np.argsort(key).astype(np.int32)
        place = np.empty(len(text), np.int32)
        place[self.order] = np.arange(len(text), dtype=np.int32)
        #: The word before each place (the Burrows-Wheeler transform), and where the place of that word stands in the order.
        self.before, self.link = text[self.order - 1], place[self.order - 1]


def extended(near: Index, low: np.ndarray, far_low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """All phrases longer by the word before them as ``near`` reads.

    Phrases are intervals that begin at ``low`` in ``near`` and at ``far_low`` in the index that
    reads the other way.  Returns the number of the phrase extended, the new word, and the
    longer phrase's interval.
    """
    begin = np.cumsum(size) - size
    phrase = np.repeat(np.arange(len(size)), size)
    places = np.arange(len(phrase)) + (low - begin)[phrase]
    words = near.before[places]
    key = phrase * (int(near.before.max()) + 1) + words
    by_word = np.argsort(key)
    key = key[by_word]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    old, word = phrase[by_word[first]], words[by_word[first]]
    new_low = np.minimum.reduceat(near.link[places[by_word]], first) if len(first) else first
    new = old, word, new_low.astype(np.int64), far_low[old] + first - begin[old], np.diff(np.append(first, len(key)))
    return tuple(a[word > 0] for a in new)


def phrases(text: np.ndarray, own: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the phrases of ``text`` as rows of word numbers, and how many begin at an ``own`` place.

    Walls are 0; there is one at either end.
    """
    forward, backward = Index(text, longest), Index(text[::-1], longest)
    begun = np.concatenate(([0], np.cumsum(own[forward.order])))
    size = np.bincount(text)
    low = np.cumsum(size) - size
    found = np.flatnonzero(size[1:]) + 1
    words, size, low = found[:, None].astype(np.int32), size[found], low[found]
    ahead, back = low, low
    for length in range(1, longest + 1):
        counts = begun[ahead + size] - begun[ahead]
        yield words[counts > 0], counts[counts > 0]
        if length == longest:
            break
        if length % 2:
            old, word, back, ahead, size = extended(backward, back, ahead, size)
            words = np.column_stack((words[old], word))
        else:
            old, word, ahead, back, size = extended(forward, ahead, back, size)
            words = np.column_stack((word, words[old]))


def phrase_hashes(words: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    found = mixed(word_hash[words[:, 0]])
    for column in words.T[1:]:
        found = mixed(found * ODD + word_hash[column])
    return found


def bucketed(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A hash's bucket in the upper, and its number there in the lower 32 bits."""
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(2**32 - 1)


def packed_numbers(rising: np.ndarray) -> bytes:
    """Sorted 32-bit numbers by their gaps, byte by byte, so that the high bytes shrink to nothing."""
    gaps = np.diff(rising.astype(np.uint32), prepend=np.uint32(0))
    return zstandard.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked_numbers(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view(np.uint32)[:, 0], dtype=np.uint32)


class Shard:
    """Words of some texts as numbers.  A word has one number in each language."""

    def __init__(self) -> None:
        number = count(1)
        self.numbers: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(number.__next__, {WALL: 0}))
        self.text, self.own, self.size = [np.zeros(1, np.int32)], [np.zeros(1, bool)], 0

    def add(self, lang: str, text: bytes, following: bytes) -> None:
        numbers = self.numbers[lang]
        for own, part in ((True, words_of(text)), (False, [*words_of(following), WALL])):
            self.text.append(np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)))
            self.own.append(np.full(len(part), own))
            self.size += len(part)

    def packed(self) -> dict[str, object]:
        langs = list(self.numbers)
        words = [(i, w, lang) for lang, lang_name in enumerate(langs) for w, i in self.numbers[lang_name].items() if i]
        words.sort()
        text, own = np.concatenate(self.text), np.concatenate(self.own)
        lang = np.array([0, *(w[2] for w in words)], np.int32)
        counts = np.bincount(lang[text[own & (text > 0)]], minlength=len(langs))
        data = {"text": text.tobytes(), "own": np.packbits(own).tobytes(), "words": b"\n".join(w[1] for w in words), "word_langs": lang.tobytes()}
        return {k: zstandard.compress(v, 1) for k, v in data.items()} | {"langs": langs, "lang_words": counts.tolist()}


class Opened:
    """A packed shard, ready for listing its phrases."""

    def __init__(self, row: dict[str, object]) -> None:
        data = {k: zstandard.decompress(row[k]) for k in ("text", "own", "words", "word_langs")}
        self.text = np.frombuffer(data["text"], np.int32)
        self.own = np.unpackbits(np.frombuffer(data["own"], np.uint8), count=len(self.text)).astype(bool)
        self.langs, self.word_langs = list(row["langs"]), np.frombuffer(data["word_langs"], np.int32)
        self.words = [b"", *data["words"].split(b"\n")] if data["words"] else [b""]
        named = (self.langs[i] + "\n" + w.decode("utf-8", "surrogateescape") for i, w in zip(self.word_langs.tolist(), self.words, strict=True))
        self.word_hash = wide_word_hashes(named, len(self.words)).view(np.uint64)


SHARD_ROW = "shard long, bucket long, text binary, own binary, words binary, word_langs binary, langs array<string>, lang_words array<long>, hashes binary, counts binary"
ARROW_ROW = pa.schema(
    [("shard", pa.int64()), ("bucket", pa.int64()), *((name, pa.binary()) for name in ("text", "own", "words", "word_langs"))]
    + [("langs", pa.list_(pa.string())), ("lang_words", pa.list_(pa.int64())), ("hashes", pa.binary()), ("counts", pa.binary())]
)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``least`` times or more in a language: ``lang``, ``phrase``, ``f``; and ``lang``, ``n``, its words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET))

    def rows(packed: dict[str, object], number: int) -> Iterator[pa.RecordBatch]:
        """The shard itself in bucket -1, and the hashes of its phrases by bucket."""
        yield pa.RecordBatch.from_pylist([{"shard": number, "bucket": -1} | packed], ARROW_ROW)
        opened = Opened(packed)
        found = [(phrase_hashes(w, opened.word_hash), n) for w, n in phrases(opened.text, opened.own, longest)]
        hashes, counts = (np.concatenate(a) for a in zip(*found, strict=True))
        key = bucketed(hashes, buckets)
        order = np.argsort(key)
        key, counts = key[order], counts[order].astype(np.uint32)
        edges = np.searchsorted(key, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        out = [
            {"shard": number, "bucket": b, "hashes": packed_numbers(key[i:j]), "counts": zstandard.compress(counts[i:j].tobytes(), 1)}
            for b, (i, j) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if i < j
        ]
        yield pa.RecordBatch.from_pylist(out, ARROW_ROW)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers = count(TaskContext.get().partitionId() << 32)
        shard = Shard()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for part, following in slices(text.as_py(), longest - 1):
                    shard.add(lang.as_py(), part, following)
                    if shard.size >= SHARD:
                        # The words go before the index comes.
                        packed, shard = shard.packed(), Shard()
                        yield from rows(packed, next(numbers))
        if shard.size:
            packed, shard = shard.packed(), None
            yield from rows(packed, next(numbers))

    shards = stored(texts.mapInArrow(index, SHARD_ROW), "phrase-index")
    indexes = shards.where("bucket = -1")

    def frequent(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [unpacked_numbers(h) for h in group["hashes"]]
        total, where = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.concatenate([np.frombuffer(zstandard.decompress(c), np.uint32) for c in group["counts"]])
        kept = (np.bincount(where, counts, len(total)) >= least)[where]
        ends = np.cumsum([len(h) for h in hashes])
        parts = [packed_numbers(h[kept[end - len(h) : end]]) for h, end in zip(hashes, ends, strict=True)]
        return pd.DataFrame({"shard": group["shard"], "bucket": group["bucket"], "hashes": parts})

    wanted = shards.where("bucket >= 0").select("shard", "bucket", "hashes", "counts").groupBy("bucket").applyInPandas(frequent, "shard long, bucket long, hashes binary")

    def count_exactly(index_row: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        opened = Opened(index_row.iloc[0].to_dict())
        by_bucket = {b: unpacked_numbers(h).astype(np.uint64) | np.uint64(b << 32) for b, h in zip(kept["bucket"], kept["hashes"], strict=True)}
        keys = np.concatenate([np.empty(0, np.uint64), *(by_bucket[b] for b in sorted(by_bucket))])
        langs = [quote(lang).encode() for lang in opened.langs]
        lines: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        for words, counts in phrases(opened.text, opened.own, longest):
            key = bucketed(phrase_hashes(words, opened.word_hash), buckets)
            at = np.searchsorted(keys, key)
            same = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == key) if len(keys) else np.empty(0, np.int64)
            rows = zip((key[same] >> np.uint64(32)).tolist(), opened.word_langs[words[same, 0]].tolist(), words[same].tolist(), counts[same].tolist(), strict=True)
            for bucket, lang, row, n in rows:
                lines[bucket].append((b" ".join([langs[lang], *map(opened.words.__getitem__, row)]), n))
        out = []
        for bucket, found in lines.items():
            found.sort()
            out.append((bucket, zstandard.compress(b"\n".join(t for t, _ in found), 1), zstandard.compress(np.array([n for _, n in found], np.uint32).tobytes(), 1)))
        return pd.DataFrame(out, columns=["bucket", "phrases", "counts"])

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        total: Counter[bytes] = Counter()
        for packed, counts in zip(group["phrases"], group["counts"], strict=True):
            numbers = np.frombuffer(zstandard.decompress(counts), np.uint32).tolist()
            for phrase, n in zip(zstandard.decompress(packed).split(b"\n"), numbers, strict=True):
                total[phrase] += n
        found = [(*phrase.decode("utf-8", "replace").split(" ", 1), n) for phrase, n in total.items() if n >= least]
        return pd.DataFrame([(unquote(lang), phrase, n) for lang, phrase, n in found], columns=["lang", "phrase", "f"])

    exact = indexes.drop("bucket", "hashes", "counts").groupBy("shard").cogroup(wanted.groupBy("shard")).applyInPandas(count_exactly, "bucket long, phrases binary, counts binary")
    totals = exact.groupBy("bucket").applyInPandas(add_up, "lang string, phrase string, f long")
    sizes = indexes.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("l")).groupBy(F.col("l.langs").alias("lang")).agg(F.sum("l.lang_words").alias("n"))
    return stored(totals, "phrases"), sizes


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in a language of ``docs`` (``lang``, ``text``).

    Words are separated by spaces and tabs, and phrases lie within pieces that signs or line
    ends close.  Only A to Z lose their case.  A missing language is ``und``, a missing text
    empty.  A phrase may be cut in two at several places.  Its score is the least of
    ``1000000 * a * a / (l * r)``, rounded down, where ``a``, ``l`` and ``r`` count the phrase and its
    two parts; among equal cuts the first one holds.  A phrase is left out if a longer one that
    contains it occurs at least ``share`` percent as often.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    found, sizes = frequent_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    long = found.withColumn("words", words).where(F.size("words") > 1)

    cuts = long.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumn("up", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("down", wide["l"] * wide["r"])
    scored = cuts.withColumn("score", F.expr("up div down")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")),
    )))
    around = long.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    return kept.join(sizes, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language by score, then count, then phrase, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of every language of ``documents``."""
    return best_collocations(read_table(spark, tables_dir, "documents", ["lang", "text"]))
