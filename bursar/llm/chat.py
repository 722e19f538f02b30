"""Chat formatting with typed content parts.

A message is a list of parts: text, or an image, a recording or a document by
reference. Parts are flattened in order: text is kept, everything else becomes
a placeholder, its reference and the number of tokens it will take going to
the conversation's list of attachments. Turns are marked off, and control
strings inside texts are escaped so that they can be told apart and restored.
What assistants say is marked as the text to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
# Tokens for one unit of a part: an image tile, a second of sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
PART = "struct<type:string,text:string,ref:string,units:int>"
_CONTROL = f"/?turn|{'|'.join(UNIT_TOKENS)}"


def escape(text: Column) -> Column:
    r"""Put a backslash into every control string, as in ``<\turn>``; one that has backslashes there gets one more."""
    return F.regexp_replace(text, rf"<(\\*)({_CONTROL})", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*)({_CONTROL})", "<$1$2")


def text_part(text: Column) -> Column:
    """A message's parts when it is one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.alias("ref"), none.alias("units")).cast(PART))


def _role_line(role: Column) -> Column:
    return escape(F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, parts).

    Returns ``conv_id``, ``formatted``, ``turns`` (where each turn starts, and
    where the text to learn from starts and ends in it, null for others than
    assistants; code points from 0, ends exclusive) and ``attachments`` in the
    order of their placeholders (type, ref, tokens).

    Turns are ordered by number, those without one last, then by role and
    parts; repeated rows are repeated turns. A null role or text is empty, a
    part of an unknown type is taken as text. Other columns are ignored.
    """
    kept = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    is_text = lambda part: ~F.coalesce(part["type"].isin(*UNIT_TOKENS), F.lit(False))
    flat = F.transform(kept, lambda part: F.when(is_text(part), escape(F.coalesce(part["text"], F.lit(""))))
                       .otherwise(F.concat(F.lit("<"), part["type"], F.lit(">"))))
    rates = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    attached = F.transform(F.filter(kept, lambda part: ~is_text(part)), lambda part: F.struct(
        part["type"].alias("type"), part["ref"].alias("ref"),
        (rates[part["type"]] * F.coalesce(part["units"], F.lit(1))).alias("tokens")))
    pieces = messages.select("conv_id", "turn", "role", "parts", _role_line(F.col("role")).alias("line"),
                             F.array_join(flat, "").alias("body"), attached.alias("attached"))
    pieces = pieces.withColumn("piece", F.concat(F.lit(OPEN), "line", F.lit("\n"), "body", F.lit(CLOSE)))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "parts")
    start = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    body_at = F.col("start") + len(OPEN) + F.length("line") + 1
    learn = F.col("role") == "assistant"
    turn = F.struct("start", F.when(learn, body_at).alias("learn_from"),
                    F.when(learn, body_at + F.length("body")).alias("learn_to"))
    joined = (pieces.withColumn("start", start).groupBy("conv_id")
              .agg(F.array_sort(F.collect_list(F.struct("start", "piece", turn.alias("turn"), "attached"))).alias("all")))
    return joined.select("conv_id", F.array_join("all.piece", "").alias("formatted"), F.col("all.turn").alias("turns"),
                         F.flatten("all.attached").alias("attachments"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``messages`` (role, text) in order, and ``learned``, the texts to learn from.

    Placeholders stay as they are. Needs the columns that ``format_chats``
    returns; others are kept.
    """
    pieces = F.split("formatted", F.lit(CLOSE), -1)
    turns = F.arrays_zip(F.slice(pieces, 1, F.size("turns")).alias("piece"), F.col("turns").alias("at"))

    def read(x: Column) -> Column:
        line = F.substring_index(x["piece"], "\n", 1)
        text = F.substring(x["piece"], F.length(line) + 2, F.length(x["piece"]))
        learned = F.substring(x["piece"], (x["at"]["learn_from"] - x["at"]["start"] + 1).cast("int"),
                              (x["at"]["learn_to"] - x["at"]["learn_from"]).cast("int"))
        return F.struct(_role(F.substring(line, F.lit(len(OPEN) + 1), F.length(line))).alias("role"),
                        unescape(text).alias("text"), unescape(learned).alias("learned"))

    back = chats.withColumn("__read", F.transform(turns, read))
    return (back.withColumn("messages", F.transform("__read", lambda x: F.struct(x["role"], x["text"])))
            .withColumn("learned", F.array_compact("__read.learned")).drop("__read"))
