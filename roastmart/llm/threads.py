"""The tree of all conversations: which beginnings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  A turn has an id of fixed width, a digest
of its role and text, so a conversation is a string of bytes.  The distinct strings are
dealt in order over many parts, and each part grows an adaptive radix tree of its own.  Its
paths are compressed, and bytes at which no turn ends make no node.

Parts follow each other in order, so only nodes on the first and the last path of a part
can go on in its neighbours.  Each part knows how many turns its ends share with them, and
counts a node as new only if the part before does not have it.  All figures of a node are
then sums over parts, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastmart.llm.radix import Node, shared_length
from roastmart.llm.store import stored

#: Bytes of a turn's id.
WIDTH = 16
#: Turns in one tree, and conversation ids in one row while they are put in order.
TURNS, IDS = 250_000, 256
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE = (
    "part int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_id(role: Column, text: Column) -> Column:
    """The id of a turn as hex digits.  The length of the role keeps it apart from the text."""
    return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, the ``id`` and ``chars`` of each turn in order.

    Turns are ordered by ``turn``, a missing number first, and those of one number by id.
    Missing roles and texts are empty.  Rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    each = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id(role, text).alias("id"), F.length(text).alias("chars")).alias("t"))
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars")))
    return each.groupBy("conv_id").agg(ordered.alias("turns"))


def joined_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path from rows in order of path and block of ids: counts added up, ids digested in order."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    out = []
    for path, blocks in groupby(rows, key=itemgetter(0)):
        digest, n, least, chars = hashlib.sha256(), 0, None, None
        for _, _, lengths, count, first, ids in blocks:
            digest.update(b"," * (n > 0) + ids.encode())
            least = first if least is None else min(least, first)
            n, chars = n + count, lengths
        out.append((part, path, chars, n, least, digest.hexdigest()))
        if len(out) == 1000:
            yield pd.DataFrame(out, columns=["part", "path", "chars", "n", "conv_id", "ends"])
            out = []
    yield pd.DataFrame(out, columns=["part", "path", "chars", "n", "conv_id", "ends"])


def open_keys(path: bytes, other: bytes | None) -> list[bytes]:
    """Digests of the beginnings of ``path``, from the empty one, that a neighbouring part's nearest path shares."""
    if other is None:
        return []
    digest = hashlib.blake2b(digest_size=WIDTH)
    keys = [digest.digest()]
    for at in range(0, shared_length(path, other) // WIDTH * WIDTH, WIDTH):
        digest.update(path[at : at + WIDTH])
        keys.append(digest.copy().digest())
    return keys


class Branch:
    """What the traversal knows of a tree node: its parent's place, where its label ends, and sums of all below."""

    __slots__ = ("node", "parent", "begin", "end", "first", "last", "row", "n", "conv_id", "tops", "leaves", "saved", "turns")

    def __init__(self, node: Node, parent: int, begin: int, first: bool, last: bool) -> None:
        self.node, self.parent, self.begin, self.end = node, parent, begin, begin + len(node.label)
        #: Whether the node lies on the first and on the last path of the tree.
        self.first, self.last = first, last
        self.row, self.n, self.conv_id, self.tops, self.leaves, self.saved = node.value, 0, None, 0, 0, 0
        self.turns: list[tuple] = []


def tree_nodes(part: int, paths: list[tuple[bytes, list[int], int, int, str]], before: bytes | None, after: bytes | None) -> list[tuple]:
    """The nodes of one part's tree as rows of ``NODE``.

    ``paths`` has path, lengths of turns, conversations, least of them and digest of their ids,
    in order.  ``before`` and ``after`` are the nearest paths of the parts around it.
    """
    root = Node()
    for i, (path, *_) in enumerate(paths):
        root.insert(path, i)
    head, tail = open_keys(paths[0][0], before), open_keys(paths[-1][0], after)

    # Parents come before their children.
    order, stack = [], [Branch(root, -1, 0, True, True)]
    while stack:
        b = stack.pop()
        children, last = list(b.node.children), len(b.node.children) - 1
        for i, child in enumerate(children):
            stack.append(Branch(child, len(order), b.end, b.first and i == 0 and b.node.value is None, b.last and i == last))
        order.append(b)

    for b in reversed(order):
        ends = b.node.value is not None
        if ends:
            _, _, n, conv_id, _ = paths[b.node.value]
            b.n, b.conv_id = b.n + n, conv_id if b.conv_id is None else min(b.conv_id, conv_id)
        lengths = paths[b.row][1]
        shallowest = b.begin // WIDTH + 1 if b.parent >= 0 else 0
        for depth in range(b.end // WIDTH, shallowest - 1, -1):
            deepest = depth == b.end // WIDTH and b.end % WIDTH == 0
            if deepest and ends and not b.node.children and not (b.last and depth < len(tail)):
                b.leaves = 1
            new = not (b.first and depth < len(head))
            b.saved += (b.n - new) * int(lengths[depth - 1]) if depth else 0
            b.turns.append((depth, b.tops, b.leaves, b.saved, paths[b.node.value][4] if deepest and ends else None))
            b.tops = int(new)
        if b.parent >= 0:
            up = order[b.parent]
            up.row, up.n, up.conv_id = b.row if up.row is None else up.row, up.n + b.n, b.conv_id if up.conv_id is None else min(up.conv_id, b.conv_id)
            up.tops, up.leaves, up.saved = up.tops + b.tops, up.leaves + b.leaves, up.saved + b.saved

    out = []
    #: For each branch, the key (if open) and the least conversation of its deepest turn.
    above: list[tuple[bytes | None, int | None]] = []
    for b in order:
        key, conv_id = above[b.parent] if b.parent >= 0 else (None, None)
        for depth, children, leaves, saved, ends in reversed(b.turns):
            own = head[depth] if b.first and depth < len(head) else tail[depth] if b.last and depth < len(tail) else None
            out.append((part, own, key, b.conv_id, depth, conv_id, b.n, children, leaves, saved, ends))
            key, conv_id = own, b.conv_id
        above.append((key, conv_id))
    return out


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree of ``conversations``: ``conv_id`` and ``turns`` as ``turn_paths`` gives them.

    A node is a distinct sequence of ``depth`` first turns, its members the conversations that
    begin with it; the root, of depth 0, has all, also those without turns.  Returns
    ``conv_id`` (the least member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (over its subtree, the characters of each node's last turn for every
    member but one) and ``ends_sha256`` (a digest of the ids of those members that end here, in
    order, joined by commas).  Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    path = F.unhex(F.array_join(F.col("turns.id"), "")).alias("path")
    paths = conversations.where("conv_id is not null").select("conv_id", path, F.col("turns.chars").alias("chars"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = paths.groupBy("path", F.floor(F.col("conv_id") / IDS).alias("block")).agg(
        F.first("chars").alias("chars"), F.count(F.lit(1)).alias("count"), F.min("conv_id").alias("first"), ids.alias("ids")
    )
    blocks = stored(blocks, "thread-paths")
    turns = blocks.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // TURNS))
    ranges = blocks.repartitionByRange(parts, "path").sortWithinPartitions("path", "block")
    distinct = stored(ranges.mapInPandas(joined_blocks, "part int, path binary, chars array<int>, n long, conv_id long, ends string"), "thread-parts")

    # One row per part.
    row = Window.orderBy("part")
    sides = distinct.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    sides = sides.select("part", F.lag("high").over(row).alias("before"), F.lead("low").over(row).alias("after"))

    def grow(rows: pd.DataFrame, side: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("path")
        paths = list(rows[["path", "chars", "n", "conv_id", "ends"]].itertuples(index=False, name=None))
        before, after = side["before"].iloc[0], side["after"].iloc[0]
        found = tree_nodes(int(rows["part"].iloc[0]), paths, before if isinstance(before, bytes) else None, after if isinstance(after, bytes) else None)
        out = pd.DataFrame(found, columns=[c.split()[0] for c in NODE.split(", ")], dtype=object)
        return out

    nodes = stored(distinct.groupBy("part").cogroup(sides.groupBy("part")).applyInPandas(grow, NODE), "thread-nodes")
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.collect_set("part").alias("parts"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"),
    )
    shared = stored(shared, "thread-nodes")
    # A part looks up only what its own ends share, so a parent of very many nodes is no hot key.
    known = shared.select(F.explode("parts").alias("part"), F.col("node").alias("parent"), F.col("conv_id").alias("least"))
    below = nodes.where("node is null and parent is not null").join(known, ["part", "parent"]).withColumn("parent_conv_id", F.col("least"))
    upper = shared.join(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")]
    return nodes.where("node is null and parent is null").select(*columns).unionByName(below.select(*columns)).unionByName(upper.select(*columns))
