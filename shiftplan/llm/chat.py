"""Chat conversations rebuilt from their event logs and rendered as training text.

A log holds what happened in a conversation, in the order of ``seq``: messages, streamed deltas, edits and
regenerations. Logs are partitioned by conversation and sorted by sequence, and each message is
folded into the text it ended with. Messages are then rendered one after another::

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings inside roles and texts, of this template and of other common ones, get a
backslash after their first character, so no text can open or close a turn. Reading back removes it.
The loss mask has the places of the assistant's texts in the rendered text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ASSISTANT = "assistant"
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST] and [/INST].
CONTROL_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """A text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages that remain: ``conv_id, turn, copy, role, text``.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``:

    * ``message`` opens the message of a turn. A second one in the same turn is a further message.
    * ``delta`` appends its text to the message.
    * ``edit`` replaces the text so far.
    * ``regenerate`` clears the text for new deltas, and drops later turns that were there already.

    Null texts and roles are empty. Events with the same ``seq`` are taken in the order of kind, role and
    text, opening ones first. Other kinds are ignored. Deltas and edits before any message make one,
    whose role is the last one given.
    """
    of_turn = Window.partitionBy("conv_id", "turn").orderBy("seq", F.col("kind") != "message", "kind", "role", "text")
    log = (events.select("conv_id", "seq", "turn", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
           .filter(F.col("kind").isin("message", "delta", "edit", "regenerate")).repartition("conv_id")
           .withColumn("place", F.row_number().over(of_turn))
           .withColumn("copy", F.greatest(F.lit(1), F.count_if(F.col("kind") == "message").over(of_turn.rowsBetween(Window.unboundedPreceding, 0)))))
    parts = F.array_sort(F.collect_list(F.struct("place", F.when(F.col("kind") != "regenerate", F.col("text")).otherwise("").alias("text"))))
    folded = log.groupBy("conv_id", "turn", "copy").agg(
        parts.alias("parts"), F.max(F.when(F.col("kind") != "delta", F.col("place"))).alias("reset"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("place"))).alias("role"),
        F.min("seq").alias("opened"), F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"))
    last = F.filter("parts", lambda p: p["place"] >= F.coalesce("reset", F.lit(0)))
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (folded.withColumn("cut", F.max("regenerated").over(earlier_turns))
            .filter(F.col("cut").isNull() | (F.col("opened") > F.col("cut")))
            .select("conv_id", "turn", "copy", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text")))


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id``, the rendered text in ``formatted``, and its ``loss_mask``.

    The mask lists the code points from ``start`` up to ``end`` of each assistant text, in order. One row per
    conversation that has a message left; an empty log gives no rows. A null ``conv_id`` is a conversation too.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    turns = final_messages(events).select("conv_id", "turn", "copy", (F.col("role") == ASSISTANT).alias("learned"),
                                          head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(END)
    so_far = Window.partitionBy("conv_id").orderBy("turn", "copy").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("end", F.sum(size).over(so_far) - len(END))
    span = F.when(F.col("learned"), F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    rows = F.array_sort(F.collect_list(F.struct("turn", "copy", F.concat("head", "body", F.lit(END)).alias("rendered"), span.alias("span"))))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join(F.transform("rows", lambda r: r["rendered"]), "").alias("formatted"),
        F.filter(F.transform("rows", lambda r: r["span"]), lambda s: s.isNotNull()).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a rendered conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substr(F.substring_index(p, SEPARATOR, 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substring_index(p, SEPARATOR, -1)).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss_mask, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"),
                                                              (s["end"] - s["start"]).cast("int"))))


def message_events(conversations: DataFrame) -> DataFrame:
    """The event log of finished conversations: one message for each row, in the order of ``turn``."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"), "role",
                                "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back, with digests of what was read.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``, the number of turns,
    the digest of all roles and texts (each followed by a line feed), length and digest of the text under the
    loss mask, and the length of the rendered text.
    """
    formatted = format_conversations(message_events(conversations))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(read_learned(F.col("formatted"), F.col("loss_mask")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
