"""Secret scans: candidate strings judged by a random forest.

Patterns alone report every long identifier, checksum and card number.  Here patterns only
find candidates.  A random forest, trained from labelled findings, tells secrets from false
positives by the candidate's length, its character transitions, how much of it dictionary
words cover, whether it is part of a path, and the words beside it.
"""

from __future__ import annotations

import math
import random
import re
import string
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastmart.sources.feeds import read_table

CONTEXT = 48
#: Runs of token characters.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}={0,2}|[A-Za-z0-9+/_-]{14,15}={1,2}(?![A-Za-z0-9]))")
#: A secret's name up to the value assigned to it, and the quotation mark that opens the value.
NAMED = re.compile(
    r"""(?i:passw|pwd|passphrase|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth(?!or(?!i[sz]))|credential)[\w-]{0,40}"""
    r"""\\?["'`\])]{0,3}\s?:?[:=]>?\s?(?:(?:[Bb]asic|[Bb]earer|[Tt]oken)\s)?(?:\\?(")|(['`]))?"""
)
#: Where a value ends, by its opening mark; without one, at a space or the next parameter of an address.
ENDS = {'"': re.compile(r'["\n\\]'), "'": re.compile(r"['\n]"), "`": re.compile(r"[`\n]"), "": re.compile(r"""[\s"'`<>\\]|&\w+=""")}
#: Candidates that share an end, as in ``auth: token=...``, are read one by one up to this number, and more of them in one pass.
NESTED = 4
#: The password in an address such as ``scheme://user:password@host``.
IN_ADDRESS = re.compile(r"://[^\s/:@\"'<>]*:([^\s/\"'<>]+)@")
#: What an armoured block holds; one that is cut off ends with its last line of key characters.
BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]|-(?!----))+(?=-----END)|(?:(?:\s|\\[rn])*[A-Za-z0-9+/=]{16,})+)")
SECRET_NAMES = re.compile(r"(?i)token|secret|passw|passphrase|pwd|api[ _-]?key|access[ _-]?key|private|credential|auth(?!or(?!i[sz]))|bearer|\bkeys?\b|://[^\s/:@]*:$")
PUBLIC_NAMES = re.compile(r"(?i)sha-?\d*|md5|hash|checksum|digest|commit|revision|uuid|guid|etag|version|\bid\b|phone|card|order|example|sample|integrity")
ASSIGNED = re.compile(r"[:=]>?\s*\\?[\"'`]?$")
#: What keys of well-known services begin with.
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "AIza", "npm_", "hf_")
#: Letter pairs that make up most of written words, and few of random letters.
PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be "
    "ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts "
    "mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do".split()
)
#: Words that identifiers, file names and placeholders are made of.
DICTIONARY = re.compile(
    r"(?i)access|account|address|admin|android|apache|article|assets|backup|build|cache|change|client|cloud|code|commit|config|content|"
    r"count|create|data|default|demo|docs|download|dummy|error|event|example|false|file|filter|first|group|handler|header|html|image|index|"
    r"insert|internal|item|java|json|label|last|letter|library|list|local|login|mail|main|manager|master|message|model|module|month|name|"
    r"node|number|object|order|output|package|page|param|path|photo|placeholder|product|profile|project|public|python|query|random|"
    r"release|report|request|result|sample|script|search|select|server|service|session|setting|source|spark|start|static|status|string|"
    r"style|summary|system|table|target|temp|test|text|title|total|true|type|update|upload|user|utils|value|version|video|view|week|window|"
    r"write|xxxx|year|your"
)


def assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value assigned to a secret's name.

    The end is looked up once for all values before it, so that the time stays in
    proportion to the text.
    """
    until = dict.fromkeys(ENDS, -1)
    sharing: dict[int, list[int]] = {}
    for m in NAMED.finditer(text):
        start, mark = m.end(), m[1] or m[2] or ""
        if until[mark] < start:
            stop = ENDS[mark].search(text, start)
            until[mark] = stop.start() if stop else len(text)
        end = until[mark]
        if mark in ("'", "`") and text[end : end + 1] != mark:
            continue
        sharing.setdefault(end if mark else ~end, []).append(start)
    for end, starts in sharing.items():
        if end < 0:
            end = ~end
            while end > starts[0] and text[end - 1] in ".,;)]}&":
                end -= 1
        yield from ((start, end) for start in starts if end - start >= 4)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order; of those that start together, the longest first.

    A candidate may hold others, which count if it is no secret itself.
    """
    found = {m.span() for m in RUN.finditer(text)}
    found |= set(assigned_values(text))
    if "://" in text:
        found |= {m.span(1) for m in IN_ADDRESS.finditer(text)}
    if "-----BEGIN " in text:
        found |= {m.span(1) for m in BLOCK.finditer(text)}
    return sorted(found, key=lambda f: (f[0], -f[1]))


def place_features(before: str, after: str) -> tuple[int, float, float, float]:
    """What the text around a candidate tells: signs of a path, and names of secrets, of public values and of any value."""
    line = before.rpartition("\n")[2]
    path = line[-1:].count("/") + after[:1].count("/") + bool(re.match(r"\.[a-z]{2,4}\b", after))
    return path, float(bool(SECRET_NAMES.search(line))), float(bool(PUBLIC_NAMES.search(line))), float(bool(ASSIGNED.search(line)))


def candidate_features(before: str, candidate: str, after: str) -> list[float]:
    """What the forest looks at, for a candidate and the text around it."""
    kinds = ["d" if c in string.digits else "u" if c in string.ascii_uppercase else "l" if c in string.ascii_lowercase else "o" for c in candidate]
    n, counts = len(candidate), Counter(candidate)
    lower, (path, *names) = candidate.lower(), place_features(before, after)
    return [
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        kinds.count("d") / n, kinds.count("u") / n, kinds.count("o") / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(map(len, DICTIONARY.findall(candidate))) / n,
        float(bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", candidate))),
        float(candidate.count("/") + path), *names,
        float(candidate.count("-")),
        sum(a + b in PAIRS for a, b in zip(lower, lower[1:], strict=False)) / n, float(candidate.count(" ")), float(len(set(kinds))),
        float(candidate.startswith(KEY_STARTS)),
    ]


def nested_features(text: str, starts: list[int], end: int) -> Iterator[tuple[int, list[float]]]:
    """Each of ``starts`` with the ``candidate_features`` from there to ``end``, the last first.

    What the candidates share is read once, so that the time stays in proportion to the text.
    """
    first, after = min(starts), text[end : end + CONTEXT]
    counts, kinds = Counter(), dict.fromkeys("dulo", 0)
    # Characters from a place to the end that dictionary words cover.
    covered = array("q", bytes(8 * (end - first + 1)))
    changes = pairs = 0
    repeats, next_kind, next_letter = 0.0, "", ""
    at = end
    for start in sorted(starts, reverse=True):
        while at > start:
            at -= 1
            c = text[at]
            kind = "d" if c in string.digits else "u" if c in string.ascii_uppercase else "l" if c in string.ascii_lowercase else "o"
            changes += bool(next_kind) and kind != next_kind
            lower = c.lower()
            pairs += lower[-1] + next_letter in PAIRS
            next_kind, next_letter = kind, lower[0]
            kinds[kind] += 1
            k = counts[c] = counts[c] + 1
            repeats += k * math.log2(k) - (k - 1) * math.log2(max(k - 1, 1))
            word = DICTIONARY.match(text, at, end)
            covered[at - first] = word.end() - at + covered[word.end() - first] if word else covered[at + 1 - first]
        n = end - start
        path, *names = place_features(text[max(0, start - CONTEXT) : start], after)
        one_case = not any(c not in "0123456789abcdef" for c in counts) or not any(c not in "0123456789ABCDEF" for c in counts)
        yield start, [
            float(n), changes / n, kinds["d"] / n, kinds["u"] / n, kinds["o"] / n, math.log2(n) - repeats / n, covered[start - first] / n, float(one_case),
            float(counts["/"] + path), *names, float(counts["-"]), pairs / n, float(counts[" "]), float(sum(map(bool, kinds.values()))),
            float(text.startswith(KEY_STARTS, start, end)),
        ]


#: Words outside the dictionary, as texts have them.
PLAIN = (
    "nobody yesterday international responsibility Verantwortung Geschwindigkeit developpement necesario keeping about hidden required optional "
    "forgotten kitchen morning understanding characterisation straightforward weather between quality coffee Gesellschaft communication "
    "environment government themselves neighbourhood breakfast economic restaurant successful independent everything never simple patience "
    "bonjour toujours siempre trabajo natural transformation recommendations none null undefined changeme prompt getpass environ"
).split()


def example_findings(n: int = 8000, seed: int = 0) -> list[tuple[str, str, str, bool]]:
    """Labelled findings made by rule: ``before``, ``candidate``, ``after`` and whether it is a secret.

    All of them are invented.  Secrets are random strings in the usual alphabets and short
    passwords beside names that call them so, keys of well-known services anywhere, passwords
    in addresses and private key blocks.
    False positives are checksums, identifiers, card and phone numbers, paths, words,
    placeholders and public blocks, some of them beside the same names.
    """
    r = random.Random(seed)

    def chars(alphabet: str, k: int) -> str:
        return "".join(r.choices(alphabet, k=k))

    letters, hexes = string.ascii_letters, "0123456789abcdef"
    base64 = letters + string.digits + "+/"
    words = [w for w in DICTIONARY.pattern[4:].split("|") if w != "xxxx"]
    names = ["token", "secret", "api_key", "API_KEY", "apikey", "access_key", "password", "auth_token", "client_secret", "private_key", "TOKEN", "pwd", "passwd", "Password"]
    public = ["sha256", "md5", "commit", "checksum", "revision", "id", "uuid", "etag", "order", "card", "phone", "digest", "hash"]
    marks = [' = "', '="', ": ", ' = "', "=", ': "', "': '", '": "']

    def password() -> str:
        word = r.choice([r.choice(words + PLAIN), chars(string.ascii_lowercase, r.randint(3, 8))])
        word = r.choice([word, word.capitalize(), word.replace("o", "0").replace("e", "3").replace("a", "4")])
        mixed = word[:10] + chars("!@#$%&*?_-.", r.randint(0, 2)) + chars(string.digits, r.randint(1, 4)) + chars("!@#$%&*?", r.randint(0, 1))
        return r.choice([mixed, mixed, chars(letters + string.digits, r.randint(7, 15)) + chars(string.digits, 1), chars(letters + string.digits + "!@#$%&*?_-.", r.randint(8, 16))])

    def block() -> str:
        body = chars(base64, r.randint(100, 1700))
        gap = r.choice(["\n", "\n", "\\n"])
        return gap + gap.join(body[i : i + 64] for i in range(0, len(body), 64)) + "==" + gap

    def plain() -> str:
        many = r.choices(words + PLAIN, k=r.randint(1, 4))
        return r.choice([r.choice("_-/ ").join(many), "".join(map(str.capitalize, many)), many[0], many[0]])

    out = []
    for _ in range(n):
        filler = " ".join(r.choice([chars(string.ascii_lowercase, r.randint(2, 9)), r.choice(PLAIN)]) for _ in range(r.randint(0, 4))) + " "
        mark = r.choice(marks)
        after = ('"' if mark[-1] == '"' else "") + r.choice(["", " ", "\n", " and", "!! THE"])
        named, address = filler + r.choice(names) + mark, filler + r.choice(["postgres", "https", "ftp", "redis", "amqp"]) + "://" + r.choice(["", "admin", "user", chars(string.ascii_lowercase, 5)]) + ":"
        if r.random() < 0.5:
            kind = r.random()
            if kind < 0.15:
                key = r.choice(KEY_STARTS) + chars(letters + string.digits, r.randint(16, 40))
                out.append((filler + r.choice(["", "", "(", '"', "use "]), key, after, True))
            elif kind < 0.25:
                said = r.choice(["My key is ", "the key is ", "key: ", "the secret is ", "token is ", "password is ", "private key "])
                out.append((filler + said, chars(letters + string.digits, r.randint(24, 64)), after, True))
            elif kind < 0.55:
                value = r.choice([chars(hexes, r.choice([32, 40, 64])), chars(hexes, 40).upper(), chars(base64, r.choice([24, 32, 40, 44])),
                                  r.choice(["AKIA", "ghp_", "sk-", "xoxb-"]) + chars(letters + string.digits, r.randint(16, 40)),
                                  chars(string.ascii_uppercase + string.digits, 20), chars(letters, r.randint(14, 40)), chars(string.ascii_lowercase, r.randint(16, 32))])
                out.append((named, value, after, True))
            elif kind < 0.75:
                out.append((named, password(), after, True))
            elif kind < 0.9:
                out.append((address, r.choice([password(), chars(letters + string.digits, r.randint(10, 32))]), "@" + r.choice(words), True))
            else:
                out.append((f"-----BEGIN {r.choice(['', 'RSA ', 'EC ', 'OPENSSH ', 'ENCRYPTED '])}PRIVATE KEY-----", block(), "-----END ", True))
            continue
        word = r.choice("_-/").join(r.choices(words, k=r.randint(2, 4))) + str(r.randint(0, 9999))
        holder = r.choice(["${%s}", "<%s>", "{{%s}}", "$%s", "%s()", "os.environ[%s]", "your_%s", "self.%s"]) % r.choice(names)
        value, before = r.choice([
            (chars(hexes, r.choice([32, 40, 64])), filler + r.choice(public) + mark), (chars(string.digits, 16), filler), (chars(string.digits, 16), filler + r.choice(public) + mark),
            (str(uuid.UUID(int=r.getrandbits(128))), filler + r.choice(["", r.choice(public) + mark])), (word.ljust(16, "0"), filler + r.choice(["", "/", named[len(filler):]])),
            (chars(string.ascii_lowercase, r.randint(14, 22)) + chars(string.digits, 2), filler), (chars("xX0*.", 1) * r.randint(4, 32), r.choice([named, address])),
            (chars(hexes, 40), filler + "/" + r.choice(words) + "/"), (plain(), named), (plain(), named), (plain() + plain(), filler), (holder, r.choice([named, address])),
            ("_".join(r.choices(names + words, k=3)) + "=", filler), (block(), f"-----BEGIN {r.choice(['CERTIFICATE', 'PUBLIC KEY', 'RSA PUBLIC KEY'])}-----"), (chars(base64, 64), ""),
        ])
        out.append((before[-CONTEXT:], value, after, False))
    return out


class Forest:
    """Random forest of axis-parallel trees on bootstrap samples; leaves hold the share of secrets."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 10, seed: int = 0) -> None:
        self.rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(trees):
            rows = self.rng.integers(0, len(y), len(y))
            self.trees.append(self._grow(x[rows], y[rows], depth))

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int):
        if depth == 0 or len(y) < 4 or y.min() == y.max():
            return float(y.mean())
        best = (np.inf, 0, 0.0)
        for k in self.rng.choice(x.shape[1], math.ceil(math.sqrt(x.shape[1])), replace=False):
            order = np.argsort(x[:, k], kind="stable")
            v, left = x[order, k], np.cumsum(y[order])[:-1]
            n = np.arange(1, len(y))
            right, m = y.sum() - left, len(y) - n
            impurity = np.where(v[1:] > v[:-1], left * (n - left) / n + right * (m - right) / m, np.inf)
            i = int(impurity.argmin())
            best = min(best, (float(impurity[i]), int(k), float((v[i] + v[i + 1]) / 2)))
        if best[0] == np.inf:
            return float(y.mean())
        low = x[:, best[1]] <= best[2]
        return best[1], best[2], self._grow(x[low], y[low], depth - 1), self._grow(x[~low], y[~low], depth - 1)

    def probability(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def trained_forest(findings: list[tuple[str, str, str, bool]] | DataFrame | None = None, most: int = 20000) -> Forest:
    """A forest for labelled findings: rows of ``before``, ``candidate``, ``after``, ``secret``.

    At most ``most`` rows of a table are used, those first by hash.  Without findings, the
    examples of ``example_findings`` serve.
    """
    if isinstance(findings, DataFrame):
        columns = ["before", "candidate", "after", "secret"]
        rows = findings.select(*columns).dropna().orderBy(F.xxhash64(*columns)).limit(most).collect()
    else:
        rows = findings or example_findings()
    return Forest(np.array([candidate_features(*r[:3]) for r in rows]), np.array([float(r[3]) for r in rows]))


def find_secrets(text: str, forest: Forest, least: float = 0.5) -> Iterator[tuple[int, int, float]]:
    """Start, end and probability of every secret in a text; what a secret holds is not looked at again."""
    found = candidates(text)
    sharing: dict[int, list[int]] = {}
    for a, b in found:
        sharing.setdefault(b, []).append(a)
    nested = {b: {a: forest.probability(f) for a, f in nested_features(text, starts, b)} for b, starts in sharing.items() if len(starts) > NESTED}
    end = 0
    for a, b in found:
        if a < end:
            continue
        p = nested[b][a] if b in nested else forest.probability(candidate_features(text[max(0, a - CONTEXT) : a], text[a:b], text[b : b + CONTEXT]))
        if p >= least:
            yield a, b, p
            end = b


SECRETS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType()), T.StructField("probability", T.DoubleType())]))


def secrets_column(spark: SparkSession, forest: Forest, least: float = 0.5):
    """A function from a text column to its secrets: ``start`` in code points from 0, ``length``, ``probability``.

    Whole texts are scanned; missing and empty texts have no secrets.
    """
    shared = spark.sparkContext.broadcast(forest)

    def scan(text: str | None) -> list[dict[str, float]]:
        return [{"start": a, "length": b - a, "probability": p} for a, b, p in find_secrets(text or "", shared.value, least)]

    @F.pandas_udf(SECRETS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([scan(t) for t in texts], dtype=object)

    return of


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each secret replaced by ``mark``; texts without secrets stay as they are."""
    state = "struct<at:int,parts:array<string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")).cast(state)

    def step(acc: Column, s: Column) -> Column:
        kept = F.substr(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct((s["start"] + s["length"]).alias("at"), F.concat(acc["parts"], F.array(kept, F.lit(mark))).alias("parts")).cast(state)

    joined = F.aggregate(secrets, start, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substr(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, joined).otherwise(text)


def without_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` redacted.

    ``n_chars``, if there, follows a changed text.  Texts without secrets stay as they are.
    """
    of = secrets_column(docs.sparkSession, trained_forest())
    marked = docs.withColumn("__secrets", of("text"))
    if "n_chars" in docs.columns:
        length = F.length(redacted(F.col("text"), F.col("__secrets"))).cast(docs.schema["n_chars"].dataType)
        marked = marked.withColumn("n_chars", F.when(F.size("__secrets") > 0, length).otherwise(F.col("n_chars")))
    return marked.withColumn("text", redacted(F.col("text"), F.col("__secrets"))).drop("__secrets")


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with the number and the places of its secrets."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secrets_column(spark, trained_forest())("text").alias("secrets"))
    return found.withColumn("n_secrets", F.size("secrets"))
