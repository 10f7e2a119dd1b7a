"""Collocations against counts in plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

pytest.importorskip("roastmart.llm.phrases", reason="the corpus operators are not installed")

from roastmart.llm.phrases import Shard, best_collocations, phrases, slices

SCHEMA = "lang string, text string, phrase string"


def counted(rows: list[tuple[str | None, str | None]], longest: int) -> dict[str, Counter]:
    found: dict[str, Counter] = defaultdict(Counter)
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, longest + 1):
                found[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return found


def expected(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
    out = []
    for lang, f in counted(rows, 3).items():
        ranked = []
        for phrase, a in f.items():
            words = phrase.split(" ")
            longer = max((b for p, b in f.items() if p.count(" ") == 2 and (p.startswith(phrase + " ") or p.endswith(" " + phrase))), default=0)
            if len(words) == 1 or a < 10 or (longer >= 10 and 100 * longer >= 50 * a):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), l, r))
        n = sum(c for p, c in f.items() if " " not in p)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked), 1)]
    return sorted(out)


def made_texts(n: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(4)
    words = ["Ä", "New", "york", "a", "b", "c", "coffee", " x", "É."]
    texts = [rng.choice(["  ", " ", "\t"]).join(rng.choices(words, k=30)) + rng.choice(["!", "", "\r\n"]) for _ in range(n)]
    return [(rng.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("und", ""), ("fr", "...")]


def test_collocations_equal_plain_counts(spark):
    rows = made_texts(150)
    found = best_collocations(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert best_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_shards_count_phrases_across_slices_once(longest):
    text = " ".join(random.Random(9).choices(["one", "two", "Three", "four,"], k=2000))
    shard = Shard()
    parts = list(slices(text.encode(), longest - 1, 50))
    assert len(parts) > 100 and b"".join(p for p, _ in parts) == text.encode()
    for part in parts:
        shard.add("en", *part)
    names = {i: w.decode() for w, i in shard.numbers["en"].items() if i}
    found = Counter()
    for words, counts in phrases(np.concatenate(shard.text), np.concatenate(shard.own), longest):
        found.update({" ".join(map(names.get, row)): n for row, n in zip(words.tolist(), counts.tolist(), strict=True)})
    assert found == counted([("en", text)], longest)["en"]
