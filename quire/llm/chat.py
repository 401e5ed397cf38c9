"""Conversations as training text: marked turns, windows and loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer this template or other common ones, after their first character.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>"


def escape(text: Column) -> Column:
    """``text`` with a backslash put into each control string, so that it is none.

    Further backslashes at that place are kept, so :func:`unescape` restores any text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def _tokens(text: Column) -> Column:
    """Words and signs of ``text``, a stand-in for any tokenizer's count."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN), escape(turn["role"]), F.lit(BODY), escape(turn["text"]), F.lit(END))


def training_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conversations(conv_id, turn, role, text)`` as windows of whole turns.

    Prefix sums of the turns' token counts divide a conversation wherever they
    pass another half of ``budget``, so a window exceeds ``budget`` only if one
    turn takes over half of it.  Windows after the first start with the system
    turn (the first turn, if that is its role) and with the last turns of the
    window before that fit both ``history`` and what the budget leaves.

    Returns per window ``conv_id``, ``window`` (its place among them),
    ``formatted``, ``repeated`` (the number of turns that earlier windows had
    already) and ``loss``: the ``(start, length)`` in characters of assistant
    texts, without those of repeated turns.

    Null roles and texts count as empty.  Turns are ordered by ``turn``, then
    role and text; repeated rows are turns of their own, and rows with a null
    ``conv_id`` form one conversation.  Other columns are ignored."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("tokens", _tokens(F.col("text")) + 4)
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    placed = rows.withColumns({"before": before, "number": F.row_number().over(ordered)}).withColumn(
        "span", F.floor(F.col("before") / (budget // 2))
    )
    turn = F.struct("number", "role", "text", "tokens")
    spans = placed.groupBy("conv_id", "span").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("size"))
    along = Window.partitionBy("conv_id").orderBy("span")
    first = F.first("turns").over(along)[0]
    joined = spans.withColumns({"window": F.row_number().over(along) - 1, "previous": F.lag("turns").over(along), "opening": first})

    empty = F.slice("turns", 1, 0)
    system = F.when((F.col("window") > 0) & (F.col("opening.role") == "system"), F.array("opening")).otherwise(empty)
    room = F.least(F.lit(history), F.lit(budget) - F.col("size") - F.when(F.size("system") > 0, F.col("opening.tokens")).otherwise(0))
    taken = F.aggregate(
        F.reverse(F.coalesce("previous", empty)),
        F.struct(F.lit(0).cast("long").alias("turns"), F.lit(0).cast("long").alias("tokens")),
        lambda sum_, t: F.struct(
            F.when((sum_["tokens"] + t["tokens"] <= F.col("room")) & (t["number"] > F.size("system")), sum_["turns"] + 1).otherwise(sum_["turns"]).alias("turns"),
            # a turn that doesn't fit ends the history: nothing fits after it
            F.when(sum_["tokens"] + t["tokens"] <= F.col("room"), sum_["tokens"] + t["tokens"]).otherwise(F.lit(2**40)).alias("tokens"),
        ),
    )["turns"]
    held = F.coalesce("previous", empty)
    recent = F.slice(held, (F.size(held) - F.col("taken") + 1).cast("int"), F.col("taken").cast("int"))
    windows = (
        joined.withColumn("system", system)
        .withColumn("room", room)
        .withColumn("taken", taken)
        .withColumn("context", F.concat("system", recent))
        .withColumn("repeated", F.size("context"))
        .withColumn("shown", F.concat("context", "turns"))
        .withColumn("pieces", F.transform("shown", _rendered))
    )
    ends = F.aggregate(
        "pieces", F.array(F.lit(0)), lambda sums, piece: F.concat(sums, F.array(F.element_at(sums, -1) + F.length(piece)))
    )
    targets = F.filter(
        F.transform(
            "shown",
            lambda t, k: F.struct(
                (F.element_at("ends", k + 2) - F.length(escape(t["text"])) - len(END)).alias("start"),
                F.length(escape(t["text"])).alias("length"),
                ((t["role"] == "assistant") & (k >= F.col("repeated"))).alias("target"),
            ),
        ),
        lambda x: x["target"],
    )
    return windows.withColumn("ends", ends).select(
        "conv_id",
        "window",
        F.array_join("pieces", "").alias("formatted"),
        "repeated",
        F.transform(targets, lambda x: F.struct(x["start"], x["length"])).alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What :func:`training_windows` wrote, recovered from its text and masks.

    Per conversation: ``n_turns``, the SHA-256 of all turns (role, line feed,
    text, line feed), length and SHA-256 of the texts under the loss masks, and
    the length of the formatted text."""
    parts = F.split("formatted", r"<\|turn\|>", -1)
    turns = F.slice(parts, F.col("repeated") + 2, F.size(parts))
    source = F.transform(
        turns,
        lambda part: F.concat(
            unescape(F.substring_index(part, BODY, 1)), F.lit("\n"), unescape(F.substring_index(F.substring_index(part, BODY, -1), END, 1)), F.lit("\n")
        ),
    )
    targets = F.transform("loss", lambda x: unescape(F.substring("formatted", x["start"] + 1, x["length"])))
    texts = windows.select(
        "conv_id", "window", F.size(turns).alias("turns"), F.array_join(source, "").alias("source"), F.array_join(targets, "").alias("target"), F.length("formatted").alias("chars")
    )
    whole = texts.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.array_sort(F.collect_list(F.struct("window", "source", "target"))).alias("all"), F.sum("chars").alias("formatted_chars")
    )
    target = F.array_join("all.target", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("all.source", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(target).cast("long").alias("loss_chars"),
        F.sha2(target.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
