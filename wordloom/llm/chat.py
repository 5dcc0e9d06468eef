"""Rendering conversations as training text that parses back exactly.

The grammar of the rendered text:

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Roles are URL-encoded, which leaves names such as ``user`` as they are. A text
is written as it is whenever the parser then recovers it; a text that holds
control strings, or looks escaped, is escaped: every ``<``, any number of
backslashes, ``|`` gets one more backslash, which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segments(role: Column, text: Column) -> Column:
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    return F.array(segment(header, F.lit(False)), segment(text, role == LOSS_ROLE), segment(F.lit(TURN_END), F.lit(False)))


def render(turns: Column) -> Column:
    """Segments of the rendered text, each with whether it counts for the
    loss, from an array of turns (``role``, and ``text`` as to be written)."""
    return F.flatten(F.transform(turns, lambda turn: _segments(turn["role"], turn["text"])))


def joined(segments: Column) -> Column:
    """The rendered text as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(rendered: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered text, read by the grammar
    from left to right; null in place of a turn that doesn't follow it."""
    pieces = F.split(rendered, r"<\|im_start\|>")
    rest = F.filter(pieces, lambda piece, i: (i > 0) | (piece != ""))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2)
        text = F.substr(body, F.lit(1), F.length(body) - len(TURN_END))
        follows = body.endswith(TURN_END) & ~F.contains(text, F.lit(TURN_END[:-1]))
        return F.when(follows, F.struct(F.try_url_decode(role).alias("role"), unescape(text).alias("text")))

    return F.transform(rest, turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render the turns in ``rows`` (``conv_id``, ``turn``, ``role``,
    ``text``; other columns are ignored), one row per conversation.

    ``segments`` is the rendered text in pieces with their loss mask: the
    texts of assistant turns count for the loss, markers and other roles
    don't. ``exact`` says that parsing the result gives the source turns.

    Each turn is first rendered as it is and parsed again; where that
    doesn't recover it, its text is escaped. The whole conversation is then
    parsed and compared, and rendered with every text escaped if it still
    differs.

    Null roles and texts count as empty. Turns with the same number follow
    each other by role and text, repeated rows are repeated turns, and rows
    without a conversation id form one conversation. An empty table gives an
    empty result.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    pair = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    source = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    source = source.select("conv_id", F.transform("rows", lambda t: pair(t["role"], t["text"])).alias("turns"))

    def conflict_free(t: Column) -> Column:
        recovered = parse(joined(_segments(t["role"], t["text"])))
        return pair(t["role"], F.when(recovered == F.array(t), t["text"]).otherwise(escape(t["text"])))

    first = source.select("conv_id", "turns", render(F.transform("turns", conflict_free)).alias("segments"))
    compared = first.select("*", (parse(joined(F.col("segments"))) == F.col("turns")).alias("same"))
    escaped = render(F.transform("turns", lambda t: pair(t["role"], escape(t["text"]))))
    final = compared.select(
        "conv_id", "turns", F.when(F.col("same"), F.col("segments")).otherwise(escaped).alias("segments")
    )
    return final.select(
        "conv_id",
        "segments",
        F.coalesce(parse(joined(F.col("segments"))) == F.col("turns"), F.lit(False)).alias("exact"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: the number of turns, digests of the
    parsed turns and of the text under the loss mask, and lengths."""
    read = formatted.select(
        "conv_id", joined(F.col("segments")).alias("rendered"), loss_text(F.col("segments")).alias("learned"), "exact"
    )
    parsed = read.select("*", parse(F.col("rendered")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("rendered").cast("long").alias("formatted_chars"),
        "exact",
    )
