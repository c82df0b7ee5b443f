r"""Training texts from chat turns, made and read back by Spark expressions only.

A conversation is one text. Neighbouring turns of one role share a block, their
texts parted by ``<turn/>``; a block ends with ``</turn>`` and a line break::

    ### user: first text<turn/>second text</turn>
    ### assistant: answer</turn>

These marks can't come from a text. Where one contains ``### ``, ``</turn>`` or
``<turn/>``, also with backslashes in the place shown, it gets one more backslash:
``###\ ``, ``<\/turn>``, ``<\turn/>``. Removing one restores the text exactly. Roles
are URL-encoded, which leaves plain names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_START, _BETWEEN, _END = "### ", "<turn/>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)(/turn|turn/)>", r"<\\$1$2>"), r"###(\\*) ", r"###\\$1 ")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<\\(\\*)(/turn|turn/)>", r"<$1$2>"), r"###\\(\\*) ", r"###$1 ")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row ``conversation, segments, formatted`` per conversation.

    ``segments`` cuts ``formatted`` into structs ``text, trained``: only the texts of
    ``trained_role`` count towards the loss, never a mark. Turns are sorted by ``order``,
    null first; ties and repeated rows all stay, sorted by role, then text. Null roles and
    texts count as empty; turns with a null conversation form one of their own. Other
    columns are left out.
    """
    turn = F.struct(F.col(order).alias("place"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")
    first = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    blocks = F.transform("first", lambda start, k: F.slice(
        "turns", start + 1, F.coalesce(F.get("first", k + 1), n) - start))
    merged = F.transform("blocks", lambda block: F.struct(
        F.get(block, F.lit(0))["role"].alias("role"), F.transform(block, lambda t: escaped(t["text"])).alias("texts")))
    cut = sorted_turns.withColumn("first", first).withColumn("blocks", blocks).withColumn("blocks", merged).withColumn(
        "segments", F.flatten(F.transform("blocks", lambda block: _segments(block, trained_role))))
    return cut.select(conversation, "segments", F.array_join("segments.text", "").alias("formatted"))


def _segments(block: Column, trained_role: str) -> Column:
    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    head = F.concat(F.lit(_START), F.url_encode(block["role"]), F.lit(": "))
    texts = F.transform(block["texts"], lambda text, i: F.array(
        segment(F.when(i == 0, head).otherwise(F.lit(_BETWEEN)), F.lit(False)),
        segment(text, block["role"] == trained_role)))
    return F.concat(F.flatten(texts), F.array(segment(F.lit(_END), F.lit(False))))


def read_turns(formatted: Column) -> Column:
    """The turns ``role, text`` that a formatted conversation was made of, in order."""
    blocks = F.slice(F.split(formatted, _END), 1, F.size(F.split(formatted, _END)) - 1)
    return F.flatten(F.transform(blocks, lambda block: _turns(block)))


def _turns(block: Column) -> Column:
    role = F.url_decode(F.regexp_extract(block, r"^### ([^:]*): ", 1))
    texts = F.split(F.regexp_replace(block, r"^### [^:]*: ", ""), _BETWEEN)
    return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text that counts towards the loss, as it was in the turns."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescaped(s["text"])), "")


def summarised(conversations: DataFrame) -> DataFrame:
    """Per formatted conversation the number of turns and characters, and digests of what reads back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = conversations.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", trained_text(F.col("segments")))
    return read.select(
        *[c for c in conversations.columns if c not in ("segments", "formatted")],
        F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
