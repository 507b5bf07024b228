"""Link replies to the messages they quote, and put conversations in reply order.

Mail and forum replies repeat what they answer behind ``>`` marks, one for each
level. Quoted passages are recognised by the hashes of their normalised text, as a
whole, by paragraph and by line, among the messages of the same conversation. This
tells who answers whom; these quotes are then no longer needed. What no message of the
conversation said stays in the text, since it may be no quote at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsroll.llm.saved import saved

_MARKS = r"^((?:[ \t]*>)+)"
# The line above a quote that only says whose it is.
_ATTRIBUTION = r"(?i)^(on|am|le|el)\b.*\b(wrote|schrieb|écrit|escribió)\b.*:\s*$"
# A quoted passage comes from a message that has at least this share of it; a shared greeting is not enough.
MIN_COVERED = 0.5


def _normal(text: Column) -> Column:
    """The hash of a passage without regard to case and spacing; null if it is blank."""
    bare = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(bare != "", F.xxhash64(bare))


def with_passages(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the array ``__passages`` of ``(level, text, lines)``: neighbouring lines of one quote level.

    ``lines`` still has the quote marks. A line that only says whose the quote below
    it is has level -1.
    """
    lines = F.transform(
        F.split(text, "\n"),
        lambda x: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), "[^>]", "")).alias("level"),
            F.regexp_replace(x, _MARKS + "[ \t]?", "").alias("text"),
            x.alias("line"),
        ),
    )
    below = lambda i: F.coalesce(F.get("__lines", i + 1)["level"], F.lit(0))
    blank = lambda i: F.trim(F.get("__lines", i + 1)["text"]) == ""
    credits = lambda x, i: x["text"].rlike(_ATTRIBUTION) & ((below(i) > x["level"]) | (blank(i) & (below(i + 1) > x["level"])))
    levels = F.transform("__lines", lambda x, i: F.when(credits(x, i), -1).otherwise(x["level"]))
    starts = "filter(sequence(0, size(__levels) - 1), i -> i = 0 OR __levels[i - 1] <> __levels[i])"
    part = "slice(__lines, at + 1, coalesce(get(__starts, i + 1), size(__lines)) - at)"
    joined = f"""transform(__starts, (at, i) -> struct(__levels[at] AS level,
        array_join(transform({part}, x -> x.text), '\n') AS text, array_join(transform({part}, x -> x.line), '\n') AS lines))"""
    split = df.withColumn("__lines", lines).withColumn("__levels", levels).withColumn("__starts", F.expr(starts))
    return split.withColumn("__passages", F.expr(joined)).drop("__lines", "__levels", "__starts")


def _without_found(passages: str, found: str) -> Column:
    """The text of ``passages`` without those whose numbers are in ``found``, and without the lines that announce them."""
    next_found = f"(array_contains({found}, i + 1) OR (trim({passages}[i + 1].text) = '' AND array_contains({found}, i + 2)))"
    kept = f"filter({passages}, (x, i) -> NOT (array_contains({found}, i) OR (x.level < 0 AND {next_found})))"
    return F.regexp_replace(F.expr(f"array_join(transform({kept}, x -> x.lines), '\n')"), r"^\s+|\s+$", "")


def _length(text: Column) -> Column:
    """Characters without white space, so that the parts of a passage add up to it."""
    return F.length(F.regexp_replace(text, r"\s+", ""))


def _pieces(text: Column) -> Column:
    """The passage itself (``paragraph`` -1), its paragraphs and their lines, each with hash and length."""
    piece = lambda part, i, line: F.struct(
        i.cast("int").alias("paragraph"), F.lit(line).alias("line"), _normal(part).alias("hash"), _length(part).alias("length")
    )
    paragraphs = F.split(text, r"\n\s*\n")
    lines = F.flatten(F.transform(paragraphs, lambda part, i: F.transform(F.split(part, "\n"), lambda x: piece(x, i, True))))
    found = F.concat(F.array(piece(text, F.lit(-1), False)), F.transform(paragraphs, lambda part, i: piece(part, i, False)), lines)
    return F.filter(found, lambda x: x["hash"].isNotNull())


def _covered(quoted: DataFrame, said: DataFrame) -> DataFrame:
    """How much of each quoted passage each earlier message has: as a whole, or by its paragraphs or their lines."""
    passage = ["message_id", "run", "level", "whole", "said_at", "said_by"]
    found = quoted.join(said, ["conv", "hash"]).where("said_at < at")
    most = lambda one, parts: F.greatest(F.max(F.when(one, F.col("length"))), F.sum(F.when(parts, F.col("length"))))
    by_paragraph = found.groupBy(*passage, "paragraph").agg(most(~F.col("line"), F.col("line")).alias("length"))
    by_passage = by_paragraph.groupBy(*passage).agg(most(F.col("paragraph") < 0, F.col("paragraph") >= 0).alias("length"))
    return by_passage.where(F.col("length") >= MIN_COVERED * F.col("whole"))


def link_replies(
    messages: DataFrame, conversation: str = "conv_id", order: str = "turn", text: str = "text"
) -> DataFrame:
    """Every distinct message with the message it answers, in reply order.

    Columns: those of ``messages``, with the quotes whose source was found, and
    their attribution lines, removed from ``text``; then ``message_id``, ``reply_to`` (the ``message_id``
    that its outermost known quotes come from, whole or in part; the message
    that has most of them, then the latest wins), ``thread`` (the ``message_id`` at the start) and
    ``depth`` (replies from there). Sorted by conversation, ``thread``, ``depth``
    and ``order``, replies follow what they answer.

    A message can only answer an earlier one of its conversation. Without a
    known quote, or with a null conversation or ``order``, it starts a thread of
    its own. Null texts stay null. Repeated rows count once.
    """
    names = [c for c in messages.columns if c not in ("message_id", "reply_to", "thread", "depth")]
    rows = messages.select(*names).distinct().withColumn("message_id", F.xxhash64(*names))
    split = with_passages(rows.select("message_id", F.col(conversation).alias("conv"), F.col(order).alias("at"), F.col(text).alias("text")), "text")
    runs = split.select("message_id", "conv", "at", F.posexplode("__passages").alias("run", "passage"))
    pieces = saved(
        runs.where("conv IS NOT NULL AND at IS NOT NULL")
        .select(
            "message_id", "conv", "at", "run", "passage.level", _length(F.col("passage.text")).alias("whole"),
            F.explode(_pieces(F.col("passage.text"))).alias("piece"),
        )
        .select("message_id", "conv", "at", "run", "level", "whole", "piece.*"),
        "passages",
    )
    said = pieces.where("level = 0").select("conv", "hash", F.col("at").alias("said_at"), F.col("message_id").alias("said_by")).distinct()
    sources = saved(_covered(pieces.where("level > 0"), said), "sources")
    covered = sources.groupBy("message_id", "level", "said_at", "said_by").agg(F.sum("length").alias("length"))
    best = F.max_by("said_by", F.struct(-F.col("level"), "length", "said_at", "said_by"))
    parents = covered.groupBy("message_id").agg(best.alias("reply_to"))
    place = _depths(rows.select("message_id").join(saved(parents, "replies"), "message_id", "left"))
    found = sources.groupBy("message_id").agg(F.collect_set("run").alias("__found"))
    linked = rows.join(place, "message_id").join(found, "message_id", "left").withColumn("__found", F.coalesce("__found", F.array().cast("array<int>")))
    clean = with_passages(linked, text).withColumn(text, _without_found("__passages", "__found"))
    return clean.select(*names, "message_id", "reply_to", "thread", "depth")


def _depths(replies: DataFrame) -> DataFrame:
    """``thread`` and ``depth`` of each message, by jumping over twice as many replies each round."""
    now = saved(
        replies.select(
            "message_id", "reply_to", F.coalesce("reply_to", "message_id").alias("thread"), F.when(F.col("reply_to").isNull(), 0).otherwise(1).alias("depth")
        ),
        "threads",
    )
    while True:
        above = now.where("depth > 0").select(F.col("message_id").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        if now.join(above, "thread", "left_semi").isEmpty():
            return now
        now = saved(
            now.join(above, "thread", "left").select(
                "message_id", "reply_to", F.coalesce("higher", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "threads",
        )
