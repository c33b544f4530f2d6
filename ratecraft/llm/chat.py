"""Build training examples by rendering group chats from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ratecraft.llm.columns import let, with_fields
from ratecraft.llm.joins import join_lookup
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.ordering import SortOrder, with_exclusive_prefix_sum
from ratecraft.runtime import materialize

SYSTEM = "system"
UNKNOWN_NAME = "unknown"
TURNS_PER_PART = 1024
BYTES_PER_PART = 1 << 20
TURN_ORDER = ["unnumbered", "turn", "speaker", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to format a message. Defaults to ChatML."""

    start: str = "<|im_start|>"
    name: str = " name="
    end: str = "<|im_end|>"


def rotate_perspectives(
    df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
    with_context: bool = False,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `df` must contain `conv_id`, an integer `turn`, `text` and the column named by `speaker_col`;
    other columns are ignored. Other participants are rendered as named users, and the speaker
    "system" keeps the system role. The output has `conv_id`, `part`, `speaker`, `n_turns` and:

    - `text`: the rendered conversation, or one part of it;
    - `offset`: the start of the part's non-context turns in the full rendering, in code points;
    - `mask`: the loss mask, as zero-based, end-exclusive `(start, end)` spans in code points.
      Each span covers a message from the participant and its end marker;
    - `n_trained_chars`: the total length of those spans;
    - `n_context_chars`: the length of the prefix of `text` that repeats turns from earlier parts;
    - `quotes_markers`: whether the input contains a literal template marker, which a tokenizer
      should not treat as a special token.

    Rows are deduplicated, and ties on `turn` are broken by speaker and text. Long conversations
    are split into parts to bound per-task memory. Each turn uses a fraction of a part's capacity:
    its byte length over `bytes_per_part`, but at least `1 / turns_per_part`. A part ends with the
    turn that fills it, so a turn is never split. Every participant gets every part, with an empty
    mask if they have no turns in it, and their parts together cover the full conversation.

    `with_context` prefixes each part after the first with context that is excluded from the mask:
    the conversation's earliest system turns, up to one part's capacity, and the previous part.

    Null text is treated as empty, and null turns sort last. A null speaker is rendered as the user
    "unknown" and gets no example. Rows with a null `conv_id` form one conversation. Conversations
    with no participants produce no rows.
    """
    if min(turns_per_part, bytes_per_part) < 1:
        raise ValueError("A part must have room for at least one turn and one byte.")
    capacity = turns_per_part * bytes_per_part
    byte_weight = octet_length("text").cast("bigint") * turns_per_part
    # Wrap the join key in a struct so that null conversation IDs also match.
    turns_df = df.select(
        struct("conv_id").alias("chat"),
        isnull("turn").alias("unnumbered"),
        col("turn").cast("bigint"),
        col(speaker_col).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    ).withColumn(
        "weight", least(greatest(byte_weight, lit(bytes_per_part)), lit(capacity))
    )

    weights_df = turns_df.groupBy("chat").agg(F.sum("weight").alias("weight"))
    long_chats_df = materialize(
        weights_df.filter(col("weight") > capacity).select("chat")
    )
    if long_chats_df.isEmpty():
        examples_df = _group_single_part_conversations(turns_df)
    else:
        assigned_df = _assign_parts(
            join_lookup(turns_df, long_chats_df, "chat", "left_semi"), capacity
        )
        parts_df = _group_turns_by_part(assigned_df, capacity, with_context)
        examples_df = _group_single_part_conversations(
            join_lookup(turns_df, long_chats_df, "chat", "left_anti")
        ).unionByName(
            lookup_join(_seats(assigned_df, template), parts_df, ["chat", "part"])
        )
    messages = transform(
        "turns", lambda turn: _format_message(turn, col("speaker"), template)
    )
    examples_df = examples_df.select(
        "chat.conv_id", "part", "speaker", "offset", "turns"
    )
    return with_fields(examples_df, let(messages, _render_messages)).drop("turns")


def _group_single_part_conversations(turns_df: DataFrame) -> DataFrame:
    """Collect each single-part conversation into one row per `speaker`, shuffling text once."""
    speakers = F.filter(array_distinct("turns.speaker"), lambda name: name != SYSTEM)
    conversations_df = turns_df.groupBy("chat").agg(_collect_sorted_turns(lit(False)))
    zero_cols = dict.fromkeys(["part", "offset"], lit(0).cast("bigint"))
    return conversations_df.withColumn("speaker", explode(speakers)).withColumns(
        zero_cols
    )


def _collect_sorted_turns(is_context: Column) -> Column:
    turn = struct(*TURN_ORDER, is_context.alias("is_context"))
    return sort_array(collect_set(turn)).alias("turns")


def _assign_parts(turns_df: DataFrame, capacity: int) -> DataFrame:
    """Deduplicate turns and add each turn's `own_part` and its conversation's `last_part`."""
    cumulative_df = _with_preceding_weight(turns_df.distinct(), ["chat"], TURN_ORDER)
    part_exprs = (
        f"before DIV {capacity} AS own_part",
        f"before_last DIV {capacity} AS last_part",
    )
    return cumulative_df.selectExpr(*turns_df.columns, *part_exprs)


def _group_turns_by_part(
    assigned_df: DataFrame, capacity: int, with_context: bool
) -> DataFrame:
    """Collect the sorted `turns` of each `part`, optionally including context turns."""
    turns_df = assigned_df.withColumn("part", col("own_part"))
    if with_context:
        system_df = _with_preceding_weight(
            assigned_df.filter(col("speaker") == SYSTEM), ["chat"], TURN_ORDER
        )
        system_context_df = system_df.filter(
            f"before < {capacity} AND own_part + 1 < last_part"
        )[assigned_df.columns]
        later_parts = explode(sequence(col("own_part") + 2, "last_part"))
        previous_df = assigned_df.filter("own_part < last_part").withColumn(
            "part", col("own_part") + 1
        )
        turns_df = turns_df.union(previous_df).union(
            system_context_df.withColumn("part", later_parts)
        )
    return turns_df.groupBy("chat", "part").agg(
        _collect_sorted_turns(col("part") > col("own_part"))
    )


def _seats(assigned_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return one row per `chat`, `speaker` and `part`, with its `offset` in the rendered text."""

    def sum_lengths(assistant: Column) -> Column:
        turn = struct("speaker", "text", lit(False).alias("is_context"))
        return F.sum(_message_length(_format_message(turn, assistant, template)))

    lengths_df = materialize(
        assigned_df.groupBy(
            "chat", col("own_part").alias("part"), "speaker", "last_part"
        ).agg(
            sum_lengths(lit(None)).alias("to_others"),
            sum_lengths(col("speaker")).alias("to_self"),
        )
    )
    speakers_df = lengths_df.filter(col("speaker") != SYSTEM).select(
        "chat", "speaker", "last_part"
    )
    speaker_parts_df = speakers_df.distinct().withColumn(
        "part", explode(sequence(lit(0), "last_part"))
    )
    totals_df = lengths_df.groupBy("chat", "part").agg(
        F.sum("to_others").alias("to_silent")
    )
    join_keys = ["chat", "speaker", "part"]
    part_lengths_df = (
        lookup_join(speaker_parts_df, totals_df, ["chat", "part"])
        .join(lengths_df.drop("last_part"), join_keys, "left")
        .selectExpr(*join_keys, "to_silent + zeroifnull(to_self - to_others) AS weight")
    )
    return _with_preceding_weight(part_lengths_df, join_keys[:2], ["part"]).selectExpr(
        *join_keys, "before AS offset"
    )


def _with_preceding_weight(
    df: DataFrame, group_keys: list[str], order: SortOrder
) -> DataFrame:
    """Add the per-group exclusive prefix sum of `weight` (`before`) and its max (`before_last`)."""
    keyed_df = df.withColumn("group", struct(*group_keys))
    cumulative_df, _ = with_exclusive_prefix_sum(
        keyed_df, "weight", ["group", *order], "total"
    )
    bounds_df = cumulative_df.groupBy("group").agg(
        F.min("total").alias("low"), F.max("total").alias("high")
    )
    return lookup_join(cumulative_df, materialize(bounds_df), "group").selectExpr(
        *df.columns, "total - low AS before", "high - low AS before_last"
    )


def _format_message(turn: Column, assistant: Column, template: ChatTemplate) -> Column:
    is_assistant = coalesce(turn["speaker"] == assistant, lit(False))
    name = coalesce(regexp_replace(turn["speaker"], r"\s+", "_"), lit(UNKNOWN_NAME))
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit(f"user{template.name}"), name))
    )
    user_input = concat(name, lit("\n"), turn["text"])
    return struct(
        (is_assistant & ~turn["is_context"]).alias("trained"),
        turn["is_context"].alias("is_context"),
        concat(lit(template.start), role, lit("\n")).alias("head"),
        concat(turn["text"], lit(template.end)).alias("body"),
        (user_input.contains(template.start) | user_input.contains(template.end)).alias(
            "quotes_markers"
        ),
    )


def _message_length(message: Column) -> Column:
    return length(message["head"]) + length(message["body"]) + 1


def _render_messages(messages: Column) -> Column:
    def accumulate_spans(state: Column, message: Column) -> Column:
        start = state["position"] + length(message["head"])
        end = start + length(message["body"])
        appended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], appended).otherwise(state["spans"])
        return struct((end + 1).alias("position"), spans.alias("spans"))

    def add_trained_chars(total: Column, message: Column) -> Column:
        return total + when(message["trained"], length(message["body"])).otherwise(0)

    def add_context_chars(total: Column, message: Column) -> Column:
        return total + when(message["is_context"], _message_length(message)).otherwise(
            0
        )

    zero = lit(0).cast("bigint")
    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_state = struct(zero.alias("position"), empty_spans.alias("spans"))
    lines = transform(messages, lambda msg: concat(msg["head"], msg["body"], lit("\n")))
    return struct(
        size(messages).alias("n_turns"),
        array_join(lines, "").alias("text"),
        aggregate(messages, initial_state, accumulate_spans)["spans"].alias("mask"),
        aggregate(messages, zero, add_trained_chars).alias("n_trained_chars"),
        aggregate(messages, zero, add_context_chars).alias("n_context_chars"),
        exists(messages, lambda msg: msg["quotes_markers"]).alias("quotes_markers"),
    )
