"""Byte-pair encoding by a walk through a trie of words, and decoding.

A text is cut into words by the tokenizer's pattern, and each distinct word is encoded once.
The words new to a task go into a radix tree.  A beginning of a word has one encoding, and
the last token of that encoding follows from the last tokens of shorter beginnings: it is
the one token that ends here and may stand behind the encoding of what lies before it.  So
a walk from the root carries one token per byte, and words that begin alike share the work
for their common beginning.  A word's tokens are read back from its end.

Two tokens may stand side by side if no merge joins them while they are being built up.
Merges apply in the order of their ranks, so it is enough to follow the pieces on both sides
of the boundary as they grow.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roastmart.llm.radix import Node
from roastmart.sources.feeds import read_table

#: How byte-level tokenizers cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of text whose new words share a tree, and how many words and pairs of tokens a task remembers.
TOGETHER, WORDS_KEPT, PAIRS_KEPT = 1 << 19, 250_000, 1 << 19
#: Words above this many bytes are not remembered.
SHORT = 64
NEVER = sys.maxsize


def byte_names() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE tokenizer from the text of its JSON file.

    ``unlike`` are the characters that its pattern takes for others than ``WORDS`` does, if known already.
    """

    def __init__(self, source: str, unlike: str | None = None) -> None:
        spec, self.library = json.loads(source), Tokenizer.from_str(source)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("the tokenizer is not a plain byte-level one")
        names = byte_names()

        def as_bytes(name: str) -> bytes:
            return bytes(names[c] for c in name)

        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {as_bytes(name): i for name, i in vocabulary.items() if name not in self.added}
        self.text = dict.fromkeys(range(max([*vocabulary.values(), *self.added.values()]) + 1), b"")
        self.text |= {i: name for name, i in self.tokens.items()} | {i: name.encode() for name, i in self.added.items()}
        if missing := [b for b in range(256) if bytes([b]) not in self.tokens]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.packed = {i: i.to_bytes(4, "little") for i in self.text}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

        #: By the last three bytes of a text, the lengths of the tokens that may end it, the longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.tokens:
            lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {end: sorted(n, reverse=True) for end, n in lengths.items() if len(end) == 3}

        #: For every token the pieces at its right and at its left edge while it is built, each with the rank of the merge that takes it up.
        self.rank: dict[tuple[int, int], int] = {}
        self.right = {i: [(i, NEVER)] for i in self.tokens.values()}
        self.left = dict(self.right)
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = map(as_bytes, merge if isinstance(merge, list) else merge.split(" "))
            joined, a, b = self.tokens[a + b], self.tokens[a], self.tokens[b]
            self.rank[a, b] = rank
            self.right[joined] = [*self.right[b][:-1], (b, rank), (joined, NEVER)]
            self.left[joined] = [*self.left[a][:-1], (a, rank), (joined, NEVER)]

        self.pairs: dict[int, bool] = {}
        self.words = self.special()
        self.unlike = self.characters_read_otherwise() if unlike is None else unlike
        self.unlike_set = frozenset(self.unlike)
        self.maybe_unlike = re.compile(f"[{min(self.unlike, default=chr(sys.maxunicode))}-{chr(sys.maxunicode)}]")

    def characters_read_otherwise(self) -> str:
        """Letters and numbers newer than the Unicode version of the tokenizer, which takes them for signs."""
        everything = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
        unlike = []
        for kind, neighbour in ((r"\p{L}", "a"), (r"\p{N}", "1")):
            found = regex.findall(kind, everything)
            pieces = self.library.pre_tokenizer.pre_tokenize_str("\n".join(neighbour + c for c in found))
            joined = {begin // 3 for _, (begin, end) in pieces if end - begin == 2}
            unlike += [c for i, c in enumerate(found) if i not in joined]
        return "".join(unlike)

    def forget(self) -> None:
        """Free what was remembered of texts."""
        self.words = self.special()
        self.pairs.clear()

    def special(self) -> dict[str, bytes]:
        """The added tokens, which are words by themselves wherever they stand."""
        return {name: self.packed[i] for name, i in self.added.items()}

    def cut_words(self, text: str) -> list[str]:
        if self.cut and self.cut.search(text):
            return [w for part in self.cut.split(text) if part for w in ([part] if part in self.added else self.cut_words(part))]
        if not text.isascii() and self.maybe_unlike.search(text) and not self.unlike_set.isdisjoint(text):
            return [text[begin:end] for _, (begin, end) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def side_by_side(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` are the encoding of their joined bytes."""
        lefts, rights = iter(self.right[a]), iter(self.left[b])
        (x, x_until), (y, y_until) = next(lefts), next(rights)
        while True:
            rank = self.rank.get((x, y), NEVER)
            # Of equal merges the leftmost comes first.
            if rank < x_until and rank <= y_until and rank != NEVER:
                return False
            if x_until == y_until == NEVER:
                return True
            if x_until <= y_until:
                x, x_until = next(lefts)
            else:
                y, y_until = next(rights)

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """The packed ids of each word, by one walk through the tree of all."""
        root = Node()
        for word in words:
            root.insert(word.encode(), word)
        found = {}
        tokens, lengths, pairs, packed, text_of = self.tokens, self.lengths, self.pairs, self.packed, self.text
        #: The last token of the encoding of each beginning of the current branch.
        last, stack = [-1], [(root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            # What is left of the branch before this one goes; the shared beginning stays.
            del last[len(before) + 1 :]
            for end in range(len(before) + 1, len(text) + 1):
                for n in lengths.get(text[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                    token = tokens.get(text[end - n : end]) if n <= end else None
                    if token is None:
                        continue
                    if n == end:
                        break
                    pair = last[end - n] << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.side_by_side(last[end - n], token)
                    if fits:
                        break
                last.append(token)
            if node.value is not None:
                ids, end = [], len(text)
                while end:
                    ids.append(packed[last[end]])
                    end -= len(text_of[last[end]])
                found[node.value] = b"".join(reversed(ids))
            stack += [(child, text) for child in node.children]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian unsigned 32-bit integers."""
        cut = [self.cut_words(t) for t in texts]
        ids = [list(map(self.words.get, words)) for words in cut]
        new = {w for words, known in zip(cut, ids, strict=True) if None in known for w, i in zip(words, known, strict=True) if i is None}
        found = self.encode_words(new)
        packed = [b"".join([found[w] if i is None else i for w, i in zip(words, known, strict=True)] if None in known else known) for words, known in zip(cut, ids, strict=True)]
        if len(self.pairs) > PAIRS_KEPT:
            self.pairs.clear()
        if len(self.words) > WORDS_KEPT:
            self.words = self.special()
        self.words |= {w: i for w, i in found.items() if len(w) <= SHORT}
        return packed


def decoded(ids: np.ndarray, text: dict[int, bytes]) -> str:
    """The text of token ids, given that of each token."""
    return b"".join(map(text.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def loaded(source: str, unlike: str | None = None) -> BytePairs:
    """The tokenizer, kept for the next task of this process."""
    return BytePairs(source, unlike)


def tokenizer_source(path: str | None = None) -> str:
    """The tokenizer's file on the driver; by default ``byte_bpe_50k.json`` in the folder of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def id_column(spark: SparkSession, source: str, text: Column | str) -> Column:
    """The token ids of a text column, packed as little-endian unsigned 32-bit integers; none for missing or empty texts."""
    shared = spark.sparkContext.broadcast((source, loaded(source).unlike))

    @F.arrow_udf(T.BinaryType())
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = loaded(*shared.value)
        for batch in batches:
            out, waiting, size = [], [], 0
            for text in batch:
                waiting.append(text.as_py() or "")
                size += len(waiting[-1])
                if size >= TOGETHER:
                    out += tokenizer.encode(waiting)
                    waiting, size = [], 0
            yield pa.array(out + tokenizer.encode(waiting), pa.binary())
        # The process stays, maybe for other work.
        tokenizer.forget()
        pa.default_memory_pool().release_unused()

    return encoded(text)


def text_column(spark: SparkSession, source: str, ids: Column | str) -> Column:
    """The text that packed token ids stand for.  Bytes that are no UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(loaded(source).text)

    @F.arrow_udf(T.StringType())
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([decoded(np.frombuffer(ids.as_py() or b"", "<u4"), shared.value) for ids in batch], pa.string())
        pa.default_memory_pool().release_unused()

    return texts(ids)


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of the text decoded from them."""
    source = tokenizer_source()
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    tokens = docs.select("doc_id", id_column(spark, source, "text").alias("ids"))
    return tokens.select(
        "doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(text_column(spark, source, "ids"), 256).alias("decoded_sha256"),
    )
