"""Formatting of conversations for training, with typed content parts and a loss mask.

A turn is written as `<|im_start|>role`, a line break, its content and `<|im_end|>`.  Content
comes in parts: text is escaped, and each image, audio clip or document becomes a placeholder;
its reference and the tokens that will take its place are recorded in order.

Escaping puts a backslash behind every backslash and behind the first character of every
control string in a text, so no text can open or close a turn, and `unescape` gives it back.  A
role stands on one line: a line break in it is written as `BREAK`, which escaping never yields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

START, END = "<|im_start|>", "<|im_end|>\n"
#: First characters of control strings, those of other common templates included.
CONTROL = r"\\|<(?=\||/?s>)|\[(?=/?INST\])"
BREAK = "<\\n"
PART = "struct<type:string, text:string, ref:string, tokens:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def text_part(text: Column) -> Column:
    """A message that is one text, as content parts."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens")))


def _shown(part: Column) -> Column:
    kind = F.lower(part["type"])
    return (F.when(kind.isin("image", "audio", "document"), F.concat(F.lit("<|"), kind, F.lit("|>")))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `n_turns`, `formatted`, `loss` and `attachments`.

    `messages` has `conv_id`, `turn`, `role` and `parts` (array of `PART`).  `loss` lists start
    (from 0) and length of the assistant's texts in `formatted`; `attachments` lists type,
    reference, expanded token count and turn of each placeholder, in order.  Rows are ordered by
    turn, then role and content; repeated rows are turns of their own.  Null parts, texts and
    roles count as empty, a part of unknown type as its text, and a null `conv_id` as one
    conversation."""
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"), F.array_join(F.transform(parts, _shown), "").alias("content"),
        F.transform(F.filter(parts, lambda p: F.lower(p["type"]).isin("image", "audio", "document")),
                    lambda p: F.struct(F.lower(p["type"]).alias("type"), p["ref"].alias("ref"),
                                       F.coalesce(p["tokens"], F.lit(1)).alias("tokens"), F.col("turn"))).alias("attached"))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = (turns.withColumn("head", head)
              .withColumn("piece", F.concat("head", "content", F.lit(END)))
              .withColumn("n", F.row_number().over(order))
              .withColumn("start", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
                          - F.length("content") - len(END)))
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(
        F.struct("n", "piece", "start", F.length("content").alias("length"),
                 (F.col("role") == "assistant").alias("learn"), "attached"))).alias("t"))
    return whole.select(
        "conv_id", "n_turns", F.array_join("t.piece", "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["learn"]),
                    lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length"))).alias("loss"),
        F.flatten("t.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: x != "")
    return F.transform(pieces, lambda x: F.struct(
        unescape(F.replace(F.substring_index(F.substr(x, F.lit(len(START) + 1)), "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(x, F.locate("\n", x) + 1)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def chat_digest(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the output."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (chats.select("conv_id", "formatted", turns.alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
