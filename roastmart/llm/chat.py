"""Chat formatting: conversations cut into windows of a token budget, with loss masks.

A long conversation does not fit a training window.  Prefix sums of the turns' tokens
cut it between turns: a window takes the turns that start within the same stretch of
the sum.  Every window repeats the conversation's system turn and a limited history of
earlier turns, so that its first new turn has context.  Only the assistant turns that
are new in a window count for the loss; repeated ones are masked, so each answer is
learned once.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Where a text holds a
control string itself, a backslash is put behind the string's first character, and one
more where backslashes are there already.  ``unescaped`` takes exactly that one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string: this template's and those of other common templates.
CONTROL_TAILS = r"(?=\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
TURN_OVERHEAD = 4


def escaped(text: Column) -> Column:
    """``text`` without control strings; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL_TAILS, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAILS, "$1$2")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), escaped(role), F.lit(SEP), escaped(text), F.lit(END))


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text at up to four letters each, other characters alone, plus the turn's own marks."""
    pieces = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\p{L}{1,4}|[^\p{L}\s]"))
    return (pieces + TURN_OVERHEAD).cast("long")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: str | None = None) -> DataFrame:
    """Format conversations into training windows.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may name a column that
    holds each turn's ``tokens``.  Turns are ordered by ``turn``, a missing number last,
    equal numbers by role and text; repeated rows are turns of their own.  Missing roles
    and texts are empty.  Rows without a ``conv_id`` form one conversation.

    Returns one row per window: ``conv_id``, ``window`` (from 1), ``formatted``,
    ``repeated`` (turns at its start that earlier windows hold already), ``tokens`` and
    ``loss_spans``, the code points of ``formatted`` that count for the loss (``start``
    from 0, ``length``).  A window stays within ``budget`` tokens unless one turn, or the
    system turn, is longer than the room for new turns.  No turn is cut or dropped.
    """
    count = F.col(tokens).cast("long") if tokens else estimated_tokens(F.col("text"))
    conv = Window.partitionBy("conv_id")
    order = conv.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.first(F.when((F.col("n") == 1) & F.col("is_system"), F.struct("role", "text", "t"))).over(so_far)
    numbered = (
        turns.select("conv_id", "turn", "role", "text", count.alias("t"), F.coalesce(F.col("role") == "system", F.lit(False)).alias("is_system"))
        .withColumn("n", F.row_number().over(order))
        .withColumn("system", system)
        .withColumn("own", F.when((F.col("n") == 1) & F.col("is_system"), F.lit(0)).otherwise(F.greatest("t", F.lit(1))))
    )
    # Half the room, since a stretch may end with a turn that starts just before its edge.
    half = F.greatest((F.lit(budget - history) - F.coalesce("system.t", F.lit(0))) / 2, F.lit(budget / 8))
    placed = (
        numbered.withColumn("at", F.sum("own").over(so_far) - F.col("own"))
        .withColumn("large", (F.col("own") > half).cast("int"))
        .withColumn("stretch", F.struct(F.sum("large").over(so_far).alias("a"), "large", F.floor(F.col("at") / half).alias("b")))
        .withColumn("opens", F.coalesce(F.lag("stretch").over(order) != F.col("stretch"), F.lit(True)))
        .withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far))
        .withColumn("later", F.collect_list(F.when(F.col("opens"), F.col("window"))).over(conv.orderBy("at").rangeBetween(1, history)))
    )
    held = F.when(F.col("own") == 0, F.array("window")).otherwise(
        F.concat(F.array("window"), F.filter("later", lambda w: w > F.col("window")))
    )
    spread = placed.withColumn("into", F.explode(held)).select(
        "conv_id", F.col("into").alias("window"), "system", "t",
        F.struct("n", (F.col("into") != F.col("window")).alias("again"), (F.col("role") == "assistant").alias("target"),
                 F.length(F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEP))).alias("head"),
                 rendered(F.col("role"), F.col("text")).alias("s")).alias("item"),
    )
    grouped = spread.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("item")).alias("items"), F.first("system").alias("system"), F.sum("t").alias("tokens")
    )
    with_system = (F.col("window") > 1) & F.col("system").isNotNull()
    lead = F.when(with_system, rendered(F.col("system.role"), F.col("system.text"))).otherwise(F.lit(""))
    return grouped.withColumn("lead", lead).select(
        "conv_id", "window",
        F.concat("lead", F.array_join(F.transform("items", lambda i: i["s"]), "")).alias("formatted"),
        (F.size(F.filter("items", lambda i: i["again"])) + with_system.cast("int")).alias("repeated"),
        (F.col("tokens") + F.when(with_system, F.col("system.t")).otherwise(F.lit(0))).alias("tokens"),
        _loss_spans(F.col("items"), F.length("lead")).alias("loss_spans"),
    )


def _loss_spans(items: Column, lead: Column) -> Column:
    """Spans of the new assistant texts, from the running length of the rendered turns."""
    spans = "array<struct<start:int,length:int>>"
    state = f"struct<at:int,spans:{spans}>"

    def step(acc: Column, i: Column) -> Column:
        text = F.struct((acc["at"] + i["head"]).alias("start"), (F.length(i["s"]) - i["head"] - len(END)).alias("length"))
        own = F.when(i["target"] & ~i["again"], F.array(text)).otherwise(F.array()).cast(spans)
        return F.struct((acc["at"] + F.length(i["s"])).alias("at"), F.concat(acc["spans"], own).alias("spans")).cast(state)

    start = F.struct(lead.alias("at"), F.array().cast(spans).alias("spans")).cast(state)
    return F.aggregate(items, start, step, lambda acc: acc["spans"])


def turns_read(formatted: Column) -> Column:
    """The turns in a formatted window as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"\Q" + END + r"\E", -1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substr(p, F.lit(len(START) + 1)), SEP, 1)).alias("role"),
            unescaped(F.substring_index(p, SEP, -1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, one span right after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")
