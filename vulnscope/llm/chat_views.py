"""Conversations rendered once from the view of each participant.

For every participant the dialogue is written with that speaker as the
assistant and everybody else as a named user, and the spans that the speaker
said are marked for the training loss.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers whose messages are rendered together, before the parts are joined.
TURNS_PER_PART = 64
CONTEXT_ROLES = ("system",)
END = "<|end|>\n"


def _pieces(messages: Column, speaker: Column) -> Column:
    """Each message as its header, its body and whether ``speaker`` said it."""

    def piece(m: Column) -> Column:
        own = F.coalesce(m["role"] == speaker, F.lit(False))
        context = F.coalesce(m["role"].isin(*CONTEXT_ROLES), F.lit(True))
        other = F.concat(F.lit("<|user:"), m["role"], F.lit("|>\n"))
        # Markers inside a message stay readable but are no longer markers.
        body = F.replace(F.coalesce(m["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
        return F.struct(
            F.when(context, "<|system|>\n").when(own, "<|assistant|>\n").otherwise(other).alias("head"),
            F.concat(body, F.lit(END)).alias("body"),
            own.alias("own"),
        )

    return F.transform(messages, piece)


def _own_spans(pieces: Column) -> Column:
    """Start and end, in characters of the rendered text, of the speaker's bodies."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        spans = F.when(p["own"], F.concat(acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct(end.alias("at"), spans.otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step)["spans"]


def _joined(parts: Column) -> Column:
    """The dialogue of all parts in order; their spans move by what stands before."""
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(acc: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct((s["start"] + acc["at"]).alias("start"), (s["end"] + acc["at"]).alias("end")))
        return F.struct((acc["at"] + F.length(part["text"])).alias("at"), F.concat(acc["spans"], moved).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), step)["spans"]
    return F.struct(F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"), spans.alias("loss_spans"))


def speaker_views(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation and participant, with the whole dialogue.

    Columns: ``conv_id``, ``speaker``, ``n_messages``, ``n_own``, ``text`` and
    ``loss_spans``.  Messages are rendered in parts of ``turns_per_part``
    consecutive turn numbers, so that one task never sorts and renders all
    messages of a very long conversation; then the texts of the parts are joined.

    Roles in ``CONTEXT_ROLES`` and null roles are context, never a speaker; a
    conversation of context alone has no row.  Messages with a null ``conv_id``
    are one conversation.  Repeated messages stay.  Messages with the same turn are
    ordered by role and text, those without a turn come first, a null text is an
    empty message, and further columns are ignored.
    """
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    )
    part = F.floor(F.col("turn") / turns_per_part).cast("bigint").alias("part")
    parts = rows.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    speakers = rows.where(~F.col("role").isin(*CONTEXT_ROLES)).select(F.col("conv_id").alias("spoken_in"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("spoken_in"))).withColumn("pieces", _pieces(F.col("messages"), F.col("speaker")))
    rendered = F.struct(
        "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        _own_spans(F.col("pieces")).alias("spans"),
    )
    own = F.size(F.filter("pieces", lambda p: p["own"]))
    return (
        views.select("conv_id", "speaker", rendered.alias("rendered"), F.size("pieces").alias("n"), own.alias("n_own"))
        .groupBy("conv_id", "speaker")
        .agg(F.sum("n").alias("n_messages"), F.sum("n_own").alias("n_own"), F.sort_array(F.collect_list("rendered")).alias("parts"))
        .select("conv_id", "speaker", "n_messages", "n_own", _joined(F.col("parts")).alias("dialogue"))
        .select("conv_id", "speaker", "n_messages", "n_own", "dialogue.text", "dialogue.loss_spans")
    )
