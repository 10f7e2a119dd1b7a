"""Byte-pair ids against the tokenizers library.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

pytest.importorskip("roastmart.llm.byte_pairs", reason="the corpus operators are not installed")

from tokenizers import Tokenizer

from roastmart.llm.byte_pairs import BytePairs, decoded, id_column, text_column, tokenizer_source


@pytest.fixture(scope="module")
def source() -> str:
    return tokenizer_source()


def odd_texts() -> list[str]:
    rng = random.Random(1)
    letters = [chr(c) for c in rng.choices([*range(0xD800), *range(0xE000, 0x32000)], k=3000)]
    letters += list("aaabcdeeeiounstr   \n\t''-=") * 120
    texts = ["".join(rng.choices(letters, k=rng.randrange(50))) for _ in range(3000)]
    texts += ["".join(rng.choices("ab", k=40)) for _ in range(500)]
    return texts + ["a" * 70_000, "日本語の文章" * 3000, " " * 300 + "x", "-" * 200, "a <|endoftext|> b<|endoftext|><|endoftext|>", ""]


def test_ids_equal_the_library(source):
    ours, library = BytePairs(source), Tokenizer.from_str(source)
    texts = odd_texts()
    for text, packed in zip(texts, ours.encode(texts), strict=True):
        ids = np.frombuffer(packed, "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert decoded(ids, ours.text) == text
    broken = np.random.default_rng(2).integers(0, 50_257, (300, 8))
    assert [decoded(ids, ours.text) for ids in broken] == [library.decode(ids.tolist(), skip_special_tokens=False) for ids in broken]


def test_columns(spark, source):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (1, "Hello there", "z"), (1, "Hello there", "z")], "doc_id long, text string, ids string")
    tokens = docs.select("*", id_column(spark, source, "text").alias("packed"))
    found = tokens.select("text", "packed", text_column(spark, source, "packed").alias("back")).collect()
    expected = np.array(Tokenizer.from_str(source).encode("Hello there").ids, "<u4").tobytes()
    assert [(r.text, bytes(r.packed), r.back) for r in found] == [(None, b"", ""), ("", b"", ""), *[("Hello there", expected, "Hello there")] * 2]
    assert docs.limit(0).select(id_column(spark, source, "text")).collect() == []
