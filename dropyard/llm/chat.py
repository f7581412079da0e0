"""Chat transcripts as training examples, one for every reply of the assistant.

An example holds the conversation up to and including one reply, and only that
reply is to be learned. The template marks each turn with control strings; where
a role or text contains one, or another common one, a backslash after its first
character keeps it apart, and reading back takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings, without their first character: those above, <s>, </s>, [INST] and [/INST].
TAILS = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings. One that is escaped already gets another backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAILS, "$1$2$3")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row for every assistant turn: the text so far, and where its reply lies.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn`` (null first), ties by role and text; repeated
    rows are turns each. A null role or text counts as empty. Rows without ``conv_id``
    form one conversation. Turns after the last reply, if any, come in an example of
    their own with nothing to learn, so no turn is lost.

    Returns ``conv_id``, ``example`` (number of turns in it), ``text``, ``loss_start`` and
    ``loss_length`` (code points; null if there is nothing to learn). The output grows
    with the square of a conversation's turns, as every example repeats its context.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), escape(text).alias("text")).select(
        "conv_id",
        F.struct(
            "turn",
            F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP), "text", F.lit(END)).alias("piece"),
            F.when(F.col("role") == "assistant", F.length("text")).alias("reply"),
        ).alias("t"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["reply"].isNotNull() | (i == F.size("turns")))
    examples = whole.select("conv_id", "turns", F.explode(ends).alias("example")).select(
        "conv_id",
        "example",
        F.array_join(F.slice(F.col("turns.piece"), F.lit(1), F.col("example")), "").alias("text"),
        F.get("turns", F.col("example") - 1)["reply"].cast("long").alias("loss_length"),
    )
    return examples.select(
        "conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length"
    )


def read_turns(text: Column) -> Column:
    """The roles and texts of an example, as an array of structs."""
    pieces = F.split(text, r"<\|im_end\|>")
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), SEP, 1)).alias("role"),
            unescape(F.substring_index(p, SEP, -1)).alias("text"),
        ),
    )


def digest_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: all turns, and all that is to be learned."""
    reply = unescape(F.expr("substring(text, int(loss_start) + 1, int(loss_length))"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("loss_length").isNotNull(), F.struct("example", reply.alias("r")))))["r"], "").alias("learned"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).withColumn("turns", read_turns(F.col("longest")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
