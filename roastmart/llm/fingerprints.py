"""Document fingerprints that survive edits: I-Match over randomised lexicons.

I-Match keeps the terms of a text whose inverse document frequency lies in a chosen
band, sorts them and hashes them into one value.  One changed term changes the value, so
fixed random subsets of the lexicon are hashed beside the whole: ``DRAWS`` of each size in
``SIZES``.  Large subsets hold many terms of a text and tell close copies apart, small ones
still agree after long edits.  Two fingerprints are alike by the share of equal hashes
among the subsets that hold a term of either text.

The lexicon is hashed: a term is one of ``2**TERM_BITS`` numbers.  Its document counts are
a table of fixed size however large the corpus is, and collisions add less than
``terms per document / 2**TERM_BITS`` to a term's share of documents, which stays below
the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart.llm.hashing import ODD, mixed, word_hashes

TERM_BITS = 20
SLICES = 256
#: Subsets hold one in 2**size terms of the lexicon.
SIZES = (3, 5, 7, 9)
DRAWS = 16
HASHES = 1 + DRAWS * len(SIZES)
#: Hexadecimal digits of a hash; zeros stand for a subset without terms of the text.
DIGITS = 4
EDGE = ".,;:!?\"'()[]{}<>*#%$&|-_/\\"

_SEEDS = (np.arange(1, DRAWS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))[:, None]


def term_ids(text: str | None) -> np.ndarray:
    """Sorted distinct term numbers of a text: words in lower case without punctuation around them.

    A text of punctuation alone counts as one term, an empty or missing text as none.
    """
    words = {w.strip(EDGE) for w in set((text or "").lower().split())}
    words.discard("")
    if not words and text:
        words = {text}
    return np.unique(word_hashes(words, len(words)) >> np.uint32(32 - TERM_BITS))


def fingerprint(ids: np.ndarray) -> str:
    """The hash of all terms, then one for every subset of the lexicon."""
    if not len(ids):
        return "0" * (DIGITS * HASHES)
    draws = mixed((ids.astype(np.uint64) + np.uint64(1)) * ODD ^ _SEEDS)
    terms = mixed(draws + np.uint64(1))
    sums = [terms[:1].sum(axis=1, dtype=np.uint64)]
    sums += [np.where(draws < np.uint64(1 << (64 - size)), terms, np.uint64(0)).sum(axis=1, dtype=np.uint64) for size in SIZES]
    found = np.concatenate(sums)
    return np.where(found > 0, np.maximum(found >> np.uint64(48), np.uint64(1)), np.uint64(0)).astype(">u2").tobytes().hex()


def lexicon(texts: DataFrame, column: str, least_share: float = 0.001, most_share: float = 0.1) -> np.ndarray:
    """Which term numbers lie in the band: in at least ``least_share`` and at most ``most_share`` of all texts.

    Counts every text.  Tasks send counts in slices, each slice is summed as a stream,
    and only one bit per term number reaches the driver: ``2**TERM_BITS / 8`` bytes.
    """
    width = 2**TERM_BITS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(2**TERM_BITS, np.int32), 0
        for batch in batches:
            for text in batch.column(0):
                counts[term_ids(text.as_py())] += 1
                n += 1
        if n:
            yield pa.RecordBatch.from_pydict(
                {"slice": pa.array(range(SLICES), pa.int32()), "n": pa.array([n] * SLICES, pa.int64()),
                 "counts": pa.array([c.tobytes() for c in counts.reshape(SLICES, width)], pa.binary())}
            )

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held = sums.setdefault(row["slice"], [0, np.zeros(width, np.int64)])
                held[0] += row["n"]
                held[1] += np.frombuffer(row["counts"], np.int32)
        for k, (n, c) in sums.items():
            inside = (c >= least_share * n) & (c <= most_share * n) & (c > 0)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "inside": pa.array([np.packbits(inside).tobytes()], pa.binary())})

    parts = texts.select(column).mapInArrow(count, "slice int, n long, counts binary")
    rows = parts.repartition("slice").mapInArrow(total, "slice int, inside binary").collect()
    inside = np.zeros((SLICES, width), bool)
    for r in rows:
        inside[r["slice"]] = np.unpackbits(np.frombuffer(r["inside"], np.uint8)).astype(bool)
    return inside.reshape(-1)


def fingerprint_column(spark, inside: np.ndarray):
    """A function from a text column to its fingerprint column.

    Equal texts have equal fingerprints.  A text without a term in the band is hashed
    over all of its terms; missing and empty texts share one fingerprint.
    """
    shared = spark.sparkContext.broadcast(np.packbits(inside).tobytes())

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        band = np.unpackbits(np.frombuffer(shared.value, np.uint8)).astype(bool)
        for texts in batches:
            out = []
            for text in texts:
                ids = term_ids(text)
                kept = ids[band[ids]]
                out.append(fingerprint(kept if len(kept) else ids))
            yield pd.Series(out, dtype=object)

    return of


def hashes(fingerprints: pa.Array) -> np.ndarray:
    """A row of hashes for each fingerprint, missing ones as those of texts without terms."""
    filled = fingerprints.fill_null("0" * (DIGITS * HASHES)).to_pylist()
    return np.frombuffer("".join(filled).encode(), f"S{DIGITS}").reshape(-1, HASHES)


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal hashes among the subsets with a term of either text, 0 to 1.

    It is 1 for two texts without terms, and null where a fingerprint is missing.
    """
    ours, theirs, none = hashes(a), hashes(b), b"0" * DIGITS
    held = (ours != none) | (theirs != none)
    same, n = ((ours == theirs) & held).sum(axis=1), held.sum(axis=1)
    missing = np.logical_or(*(x.is_null().to_numpy(zero_copy_only=False) for x in (a, b)))
    return pa.array(np.where(n > 0, same / np.maximum(n, 1), 1.0), mask=missing)
