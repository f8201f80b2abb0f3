"""Chat formatting for conversations with any number of speakers, using only Spark SQL functions.

Each conversation is rendered once per participant, with that participant as the assistant. Its turns are the
training targets, and the other speakers are rendered as named users::

    <|im_start|>user name=ana
    Hello<|im_end|>
    <|im_start|>assistant
    Hi, Ana<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabpulse.operators.joins import as_lookup
from cabpulse.sources.scratch import scratch_table

PART_TURNS = 512
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_MULTI_PART_CONDITION = "slices > 2"
_BROADCAST_BYTES = 32 << 20
# ChatML message delimiters.
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def render_perspectives(
    turns_df: DataFrame, speaker: str = "role", part_turns: int = PART_TURNS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, a ``speaker`` column and ``text`` as ChatML, once per participant.

    Returns ``conv_id``, ``perspective`` (the speaker acting as assistant), ``first_turn``, ``slice``, ``n_turns``,
    ``text``, ``turn_mask`` (true for assistant turns) and ``loss_spans``: the ``start`` (zero-based) and ``end``
    (exclusive) code point offsets of each assistant message, including its closing delimiter.

    To bound row size, a conversation is split into parts every ``part_turns`` turn numbers, and split further where
    duplicate turn numbers would give a part more than twice that many rows. Concatenating a perspective's texts in
    order of ``first_turn`` (nulls last) and ``slice`` reconstructs the full conversation.

    The ``system`` speaker keeps its role and is not a participant, so a system-only conversation produces no rows.
    Null speakers become ``unknown``, null texts become empty, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Rows are deduplicated on all four columns; remaining ties are broken by a hash
    of speaker and text. Long texts are not truncated, and embedded ChatML delimiters are escaped. Other columns are
    ignored, and empty input produces empty output.
    """
    messages_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>"
        ).alias("text"),
    )
    messages_df = messages_df.withColumn("block", F.floor(F.col("turn") / part_turns))
    turn_counts_df = scratch_table(
        messages_df.groupBy("conv_id", "block", "speaker").count()
    )
    blocks_df = turn_counts_df.groupBy("conv_id", "block").agg(
        F.ceil(F.sum("count") / part_turns).alias("slices")
    )
    perspectives_df = _explode_perspectives(
        _parts(messages_df, blocks_df), turn_counts_df, blocks_df
    )
    rendered_df = perspectives_df.withColumn(
        "turns",
        F.transform("turns", lambda turn: _render_turn(turn, F.col("perspective"))),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit("\n"))
    )
    return rendered_df.select(
        "conv_id",
        "perspective",
        "first_turn",
        "slice",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        F.col("turns.own").alias("turn_mask"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _explode_perspectives(
    parts_df: DataFrame, turn_counts_df: DataFrame, blocks_df: DataFrame
) -> DataFrame:
    """Emit each part once per ``perspective``. Only multi-part conversations need a join to find all speakers."""
    conv_sizes_df = blocks_df.groupBy(F.col("conv_id").alias("cut_id")).agg(
        F.count("*").alias("n"), F.max("slices").alias("slices")
    )
    same_conv = F.col("conv_id").eqNullSafe(F.col("cut_id"))
    speakers_df = (
        turn_counts_df.join(
            conv_sizes_df.filter(f"n > 1 or {_MULTI_PART_CONDITION}"), same_conv
        )
        .select("cut_id", "speaker")
        .distinct()
    )
    (max_name_bytes,) = turn_counts_df.agg(
        F.zeroifnull(F.max(F.octet_length("speaker")))
    ).first()
    joined_df = parts_df.join(
        as_lookup(speakers_df, _BROADCAST_BYTES // (32 + max_name_bytes)),
        same_conv,
        "left",
    )
    speakers = F.when(F.isnull("speaker"), F.array_distinct("turns.speaker")).otherwise(
        F.array("speaker")
    )
    return joined_df.withColumn(
        "perspective", F.explode(F.array_remove(speakers, SYSTEM))
    )


def _parts(messages_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Split each conversation into parts of bounded size and collect each part's ``turns`` in order."""
    hashed_df = messages_df.withColumn("draw", F.xxhash64("speaker", "text"))
    oversized_df = as_lookup(
        blocks_df.filter(_MULTI_PART_CONDITION).toDF(
            "crowded_id", "crowded_block", "slices"
        )
    )
    same_block = F.col("conv_id").eqNullSafe(F.col("crowded_id")) & F.col(
        "block"
    ).eqNullSafe(F.col("crowded_block"))
    # Slices are ranges of the tie-breaking hash, so splitting preserves the sort order.
    slice_index = F.coalesce(
        F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("slices")), F.lit(0)
    )
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", "draw", "speaker", "text"
    )
    return (
        hashed_df.join(oversized_df, same_block, "left")
        .groupBy(
            "conv_id",
            "block",
            F.when(F.col("slices").isNotNull(), F.col("turn")),
            slice_index.alias("slice"),
        )
        .agg(
            F.min("turn").alias("first_turn"),
            F.sort_array(F.collect_set(sortable_turn)).alias("turns"),
        )
        .select("conv_id", "first_turn", "slice", "turns")
    )


def _render_turn(turn: Column, perspective: Column) -> Column:
    is_assistant = turn.speaker == perspective
    named_user = F.concat(F.lit("user name="), F.url_encode(turn.speaker))
    role = (
        F.when(is_assistant, "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(named_user)
    )
    header = F.concat(F.lit(_OPEN), role, F.lit("\n"))
    body = F.concat(turn.text, F.lit(_CLOSE))
    return F.struct(
        is_assistant.alias("own"), header.alias("header"), body.alias("body")
    )


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.header)
        end = start + F.length(turn.body)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + 1).alias("position"),
            F.when(turn.own, with_span).otherwise(acc.spans).alias("spans"),
        )

    acc_schema = (
        "struct<position bigint, spans array<struct<start bigint, end bigint>>>"
    )
    return F.aggregate(
        turns, F.struct(F.lit(0), F.array()).cast(acc_schema), accumulate_spans
    ).spans
