"""Rebuilding conversations from messages that quote each other.

Lines that begin with ``>`` are quotes, one level for each mark.  A reply may quote all of
a message or a part of it, and may answer between the parts.  Each level is therefore cut into
passages: its whole text, its paragraphs and its lines.  Normalised and hashed, a passage finds the
message that first said it; a message replies to the nearest quoted message that
exists, and there the longest passage decides.  Following replies to their beginning gives each
message its conversation and its turn there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firnline.llm.tables import stored

MARKS = r"^(?:[ \t]*>)*"


def quote_levels(text: Column) -> Column:
    """The lines of a text in order: level (number of marks) and line (without them)."""
    def parsed(line: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[ \t]", ""))
        return F.struct(level.alias("level"), F.regexp_replace(line, MARKS + " ?", "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parsed)


def passages(text: Column) -> Column:
    """Hash and number of characters of the normalised whole text, its paragraphs and its lines.

    The whole text comes first, and passages without a word are left out.
    """
    pieces = F.concat(F.array(text), F.split(text, r"\n[ \t]*\n"), F.split(text, "\n"))
    words = F.transform(pieces, lambda p: F.trim(F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.array_distinct(F.filter(words, lambda w: w != "")),
                       lambda w: F.struct(F.sha2(w, 256).alias("said"), F.length(w).alias("size")))


def _passages_by_level(messages: DataFrame) -> DataFrame:
    """message_id, its own text, and level, said, size and above for each passage of every level.

    ``above`` is the whole text of the next level: what the quoted message quoted itself.
    """
    lines = messages.select("message_id", quote_levels(F.col("text")).alias("lines"))
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"])
    levels = F.transform(F.array_distinct(F.transform("lines", lambda x: x["level"])), lambda level: F.struct(
        level.alias("level"),
        # Lines of other levels part the passages of this one.
        passages(F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["line"]).otherwise("")),
                              "\n")).alias("passages")))
    return lines.select("message_id", F.array_join(own, "\n").alias("text"), levels.alias("levels"))


def _replies(messages: DataFrame) -> DataFrame:
    """message_id and the earlier message that it answers."""
    whole = F.map_from_entries(F.transform("levels", lambda x: F.struct(
        x["level"], F.coalesce(F.get(x["passages"], F.lit(0))["said"], F.lit("")))))
    said = messages.select("message_id", whole.alias("whole"), F.inline("levels")).select(
        "message_id", "level", F.coalesce(F.try_element_at("whole", F.col("level") + 1), F.lit("")).alias("context"),
        F.inline("passages"))
    # With what stands above it, a quote tells apart messages that say the same.
    said = said.select("message_id", "level", "said", "size", F.explode(F.array("context", F.lit("any"))).alias("above"))
    originals = said.filter("level = 0").groupBy("said", "above").agg(F.min("message_id").alias("original_id"))
    found = said.filter("level > 0").join(originals, ["said", "above"]).filter("original_id < message_id")
    nearest = F.min(F.struct("level", -F.col("size"), (F.col("above") == "any").alias("loose"), "original_id"))
    return found.groupBy("message_id").agg(nearest.alias("best")).select(
        "message_id", F.col("best.original_id").alias("reply_to"))


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Link ``messages`` (message_id, text) by their quotes and put them in reply order.

    Ids rise with time.  Returns one row per message: conversation_id (the id of its
    first message), turn (replies before it), message_id, reply_to and its text
    without quotes.  A message answers one that said, before it, a passage of its nearest known
    quote level: the longest such passage counts.  Where several messages said it, one with the same
    quote below it is preferred, then the earliest.  Null text is empty, rows with
    a null id are left out, and of rows that repeat an id one is kept.
    """
    parts = stored(_passages_by_level(messages.dropna(subset=["message_id"]).dropDuplicates(["message_id"])),
                   "message_parts")
    links = stored(parts.select("message_id").join(_replies(parts), "message_id", "left"), "replies")
    # Each step doubles the distance to the ancestor that a message knows.
    places = links.select("message_id", F.coalesce("reply_to", "message_id").alias("ancestor"),
                          F.col("reply_to").isNotNull().cast("long").alias("turn"),
                          F.col("reply_to").isNull().alias("arrived"))
    while True:
        places = stored(places, "message_places")
        climbing = places.filter("not arrived")
        if climbing.isEmpty():
            break
        above = places.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"),
                              F.col("turn").alias("more"), F.col("arrived").alias("above_arrived"))
        places = places.filter("arrived").unionByName(climbing.join(above, "ancestor").select(
            "message_id", F.col("next").alias("ancestor"), (F.col("turn") + F.col("more")).alias("turn"),
            F.col("above_arrived").alias("arrived")))
    return (places.join(links, "message_id").join(parts.select("message_id", "text"), "message_id")
            .select(F.col("ancestor").alias("conversation_id"), "turn", "message_id", "reply_to", "text")
            .orderBy("conversation_id", "turn", "message_id"))
