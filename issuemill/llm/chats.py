"""Deduplicate chat logs and render them as training text.

Services often log the full history with every reply, so one dialogue appears as many conversations
that are prefixes of each other. A rolling hash after each turn detects these prefixes, and only
maximal conversations are output. Deduplication runs on digests, so the text is shuffled only once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuemill.llm.columns import text_or_empty
from issuemill.operators.groups import OrderedGroups
from issuemill.sources.scratch import materialize, materialize_and_measure

# Turns per bucket, used in the join key to avoid skew on very long conversations.
STRETCH = 4096
SPEAKERS = ("system", "user", "assistant")
TURN_ORDER = ("turn", "speaker", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape each marker with a space after its first character to prevent turn injection."""
        escape_patterns = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.opening, self.closing)
        )
        has_marker = text.contains(self.opening) | text.contains(self.closing)
        return F.when(
            has_marker, F.regexp_replace(text, "|".join(escape_patterns), " ")
        ).otherwise(text)


CHAT_ML = ChatTemplate()


def format_chats(turns_df: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer conversation. Exact
    duplicates are collapsed to the smallest id and counted in ``n_copies``.

    The output has one row per turn, so row size does not grow with conversation length. Each row
    has ``conv_id``, ``n_turns``, the turn's zero-based ``position`` and its rendered ``text``.
    Concatenating the texts by position gives the training text. Offsets into it are in code points:
    ``start`` is where the turn begins, and ``trained_start`` to ``trained_end`` (exclusive) is the
    span included in the loss. The span is null for roles other than the trained role.

    Null text is treated as empty, a null role becomes ``unknown``, and duplicate rows count once.
    Null turn numbers sort first; ties are broken by speaker, then digest. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored.
    """
    turns_df = _render_turns(_normalize_turns(turns_df), template)
    prefixes_df = _rolling_hashes(turns_df)
    last_bucket = F.floor((F.col("n_turns") - 1) / STRETCH)
    buckets_df = _maximal_conversations(prefixes_df).withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), last_bucket))
    )
    turn_key = F.concat_ws(":", "conv_id", "turn", "digest").alias("turn_key")
    deduplicated_df = (
        prefixes_df.withColumn("stretch", F.floor(F.col("position") / STRETCH))
        .join(buckets_df, ["conv_id", "stretch"])
        .select(
            turn_key, "conv_id", "position", "n_turns", "n_copies", "start", "length"
        )
    )
    trained_start = F.col("start") + F.col("trained_from")
    trained_end = F.when(
        trained_start.isNotNull(), F.col("start") + F.col("length") - 1
    )
    texts_df = turns_df.select(turn_key, "text", "trained_from").dropDuplicates(
        ["turn_key"]
    )
    return deduplicated_df.join(texts_df, "turn_key").select(
        *("conv_id", "position", "n_turns", "n_copies", "start", "text"),
        trained_start.alias("trained_start"),
        trained_end.alias("trained_end"),
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    return turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.array_position(F.lit(list(SPEAKERS)), role).alias("speaker"),
        F.md5(F.concat_ws(":", F.length(role), role, text_or_empty())).alias("digest"),
        role.alias("role"),
        text_or_empty().alias("text"),
    )


def _rolling_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position``, ``start`` and ``before``/``after`` prefix hashes.

    A prefix hash is the sum of its turns' position-keyed hashes, in two 64-bit lanes. Because it is
    a sum, it can be computed in blocks, so a conversation does not need to fit in a single task.
    """
    distinct_df, metrics = materialize_and_measure(
        turns_df.select("conv_id", *TURN_ORDER, "length").distinct(), count="count(*)"
    )
    ordered_groups = OrderedGroups.of(
        distinct_df, ["conv_id"], TURN_ORDER, metrics["count"]
    )
    position = F.coalesce("earlier", F.lit(0))
    turn_hashes = {
        lane: F.xxhash64(F.lit(lane), position, "digest").cast("decimal(20,0)")
        for lane in ("high", "low")
    }
    prefix_sums = ordered_groups.before(
        earlier=(F.sum, F.lit(1)), start=(F.sum, "length")
    ).before(**{lane: (F.sum, value) for lane, value in turn_hashes.items()})
    prefix_hashes = {lane: F.coalesce(lane, F.lit(0)) for lane in turn_hashes}
    return materialize(
        prefix_sums.rows().select(
            "conv_id",
            *TURN_ORDER,
            "length",
            position.alias("position"),
            F.coalesce("start", F.lit(0)).alias("start"),
            F.concat_ws(":", *prefix_hashes.values()).alias("before"),
            F.concat_ws(
                ":", *(prefix_hashes[lane] + turn_hashes[lane] for lane in turn_hashes)
            ).alias("after"),
        )
    )


def _maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    conversations_df = prefixes_df.groupBy("conv_id").agg(
        F.max_by("after", "position").alias("hash"), F.count("*").alias("n_turns")
    )
    distinct_df = conversations_df.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("n_turns").alias("n_turns"),
        F.count("*").alias("n_copies"),
    )
    proper_prefixes_df = (
        prefixes_df.where("position > 0")
        .select(F.col("before").alias("hash"))
        .distinct()
    )
    return distinct_df.join(proper_prefixes_df, "hash", "left_anti").drop("hash")


def _render_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    header = F.concat(
        F.lit(template.opening), template.defused(F.col("role")), F.lit("\n")
    )
    text = F.concat(
        header, template.defused(F.col("text")), F.lit(f"{template.closing}\n")
    )
    trained_from = F.when(F.col("role") == template.trained_role, F.length(header))
    return turns_df.withColumns(
        {"text": text, "length": F.length(text), "trained_from": trained_from}
    )
