"""Conversations as one training text each, with a grammar that reads the turns back.

A turn is ``### role: text</turn>``. The parser cuts a text at the two control strings and takes
every second part as a turn. Each turn is first written as it is and parsed; where that does not
give the turn back, its text is written with the control strings escaped, its role closed by a
mark that tells the parser so, and parsed again. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "### ", "</turn>"
_ESCAPED = "\\e"  # closes the role of a turn whose text is escaped
# Backslashes go first, so none but the escapes below is followed by another letter than b.
_TEXT = (("\\", "\\b"), (BEGIN, "\\h"), (END, "\\t"))
_ROLE = (*_TEXT, (":", "\\c"))


def _replace(value: Column, pairs, back: bool = False) -> Column:
    for plain, escaped in reversed(pairs) if back else pairs:
        old, new = (escaped, plain) if back else (plain, escaped)
        value = F.replace(value, F.lit(old), F.lit(new))
    return value


def write_turn(role: Column, text: Column, escape: bool) -> Column:
    """One turn in the grammar; its text escaped or as it is."""
    role = _replace(role, _ROLE)
    if escape:
        return F.concat(F.lit(BEGIN), role, F.lit(_ESCAPED + ": "), _replace(text, _TEXT), F.lit(END))
    return F.concat(F.lit(BEGIN), role, F.lit(": "), text, F.lit(END))


def read_turns(formatted: Column) -> Column:
    """Turns (role, text, written) of a formatted conversation, in order."""
    parts = F.filter(F.split(formatted, f"{BEGIN}|{END}"), lambda _, i: i % 2 == 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ":", 1)
        body = F.substr(part, F.length(head) + F.lit(3))
        escaped = F.endswith(head, F.lit(_ESCAPED))
        role = F.when(escaped, F.substring(head, F.lit(1), F.length(head) - F.lit(len(_ESCAPED)))).otherwise(head)
        return F.struct(
            _replace(role, _ROLE, back=True).alias("role"),
            F.when(escaped, _replace(body, _TEXT, back=True)).otherwise(body).alias("text"),
            body.alias("written"),
        )

    return F.transform(parts, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns`` read back, ``loss_spans``.

    ``turns`` (conv_id, turn, role, text) are ordered by turn, then role and text; null roles and
    texts are empty, repeated rows are turns of their own, other columns are ignored.
    ``loss_spans`` are the places (code points, end exclusive) of the assistant texts as
    written; ``round_trip`` tells that what was read back equals the source.
    """
    source = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    plain = write_turn(F.col("role"), F.col("text"), escape=False)
    written = source.withColumn("plain", plain).withColumn("back", read_turns(F.col("plain")))
    same = (F.size("back") == 1) & (F.col("back")[0]["role"] == F.col("role")) & (F.col("back")[0]["text"] == F.col("text"))
    written = written.withColumn(
        "written", F.when(same, F.col("plain")).otherwise(write_turn(F.col("role"), F.col("text"), escape=True))
    )
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    written = written.withColumn("end", F.sum(F.length("written")).over(before))
    whole = (
        written.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "end", "written"))).alias("source"))
        .withColumn("formatted", F.array_join("source.written", ""))
        .withColumn("turns", read_turns(F.col("formatted")))
    )

    def span(turn: Column) -> Column:
        # a text ends right before the mark that closes its turn
        end = turn["s"]["end"] - F.lit(len(END))
        return F.struct((end - F.length(turn["t"]["written"])).alias("start"), end.alias("end"))

    pairs = F.arrays_zip(F.col("source").alias("s"), F.col("turns").alias("t"))
    return whole.select(
        "conv_id", "formatted", "turns",
        F.transform(F.filter(pairs, lambda x: x["t"]["role"] == "assistant"), span).alias("loss_spans"),
        (
            (F.col("turns.role") == F.col("source.role")) & (F.col("turns.text") == F.col("source.text"))
        ).alias("round_trip"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and hashes of every conversation, all taken from the text that was read back.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256`` and
    ``loss_chars`` the assistant texts, unescaped, one after the other.
    """
    done = format_conversations(turns)
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.filter("turns", lambda t: t["role"] == "assistant")["text"], "")
    return done.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
