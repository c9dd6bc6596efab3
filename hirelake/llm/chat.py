"""Chat formatting by perspective rotation: one training sample per conversation participant.

In each sample, that participant is the assistant and everyone else is a named user. The loss mask covers the
assistant's text and end-of-turn markers, so each participant turn contributes to the loss exactly once.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    first,
    flatten,
    floor,
    isnull,
    last,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)
from tokenizers import Tokenizer

from hirelake.llm.corpus import total_span_length, read_corpus
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import with_row_number
from hirelake.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Number of trailing turns of each part that are repeated as context at the start of the next.
CONTEXT_TURNS = 8


def rotate_perspectives(
    turns: DataFrame, speaker: str = "role", max_turns: int = 1024
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to ``conv_id, part, perspective, n_turns, text, loss_spans`` samples.

    The ``speaker`` column identifies participants; turns with the ``system`` role keep that role and have no speaker.
    ``loss_spans`` are zero-based code point ranges. Conversations longer than ``max_turns`` are split into parts of
    that size, numbered from 0, with one sample per speaker in each part. Turns and text are never truncated.

    Each part after the first is prefixed with context, which is excluded from the loss and from ``n_turns``: the
    leading system turns of the first part, the latest consecutive run of system turns in an earlier part, and the last
    ``CONTEXT_TURNS`` turns of the previous part.

    Null text is treated as empty, a null or blank speaker as ``unknown``, and null ids as one conversation. Null turn
    numbers sort last, and ties are broken by speaker and text, with system turns first. Rows are deduplicated. ``<|``
    in a name or text is escaped as ``< |`` to prevent turn marker injection. Empty input and conversations with only
    system turns produce no samples. Other columns are ignored.
    """
    name = regexp_replace(
        trim(_escape_special_tokens(col(speaker).cast("string"))), r"\s+", "_"
    )
    name = when(
        ~col("role").eqNullSafe(SYSTEM),
        when(name != "", name).otherwise(UNKNOWN_SPEAKER),
    )
    text = _escape_special_tokens(coalesce("text", lit("")))
    message = struct(
        isnull("turn").alias("is_unnumbered"),
        "turn",
        name.alias("speaker"),
        text.alias("text"),
    )
    parts = _assign_parts(turns.select("conv_id", message.alias("message")), max_turns)
    conversations = parts.groupBy("conv_id", "part").agg(
        sort_array(collect_set("message")).alias("messages"),
        sort_array(collect_set("context")).alias("context"),
    )
    samples = conversations.withColumn(
        "perspective", explode(array_distinct(array_compact("messages.speaker")))
    )
    context = transform(
        "context", lambda turn: _render_turn(turn).withField("learned", lit(0))
    )
    samples = samples.withColumn(
        "rendered", concat(context, transform("messages", _render_turn))
    )
    return samples.select(
        "conv_id",
        "part",
        "perspective",
        size("messages").alias("n_turns"),
        concat_ws("", "rendered.text").alias("text"),
        _compute_loss_spans(col("rendered")).alias("loss_spans"),
    )


def with_token_masks(samples: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` by the tokenizer in a ``tokenizer.json``, and a ``loss_mask`` with a flag for each token.

    A token is learned if its last character lies in a loss span. The turn markers become tokens of their own.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @pandas_udf("token_ids array<int>, loss_mask array<boolean>")
    def tokenize(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([TURN_START, TURN_END])
        tokenizer.no_truncation()

        def encode_sample(
            text: str, span_bounds: np.ndarray
        ) -> tuple[list[int], np.ndarray]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            return (
                tokens.ids,
                np.searchsorted(span_bounds, [end for _, end in tokens.offsets]) % 2
                == 1,
            )

        for texts, span_bounds in batches:
            yield pd.DataFrame(
                map(encode_sample, texts, span_bounds),
                columns=["token_ids", "loss_mask"],
            )

    tokens = tokenize(
        "text",
        flatten(
            transform("loss_spans", lambda span: array(span["start"], span["end"]))
        ),
    )
    return samples.withColumns(
        {"token_ids": tokens["token_ids"], "loss_mask": tokens["loss_mask"]}
    )


def _assign_parts(messages: DataFrame, max_turns: int) -> DataFrame:
    """Assign messages to parts. Only long conversations get row numbers, using range partitioning to avoid skew."""
    long_convs = materialize(
        messages.groupBy("conv_id").count().where(col("count") > max_turns),
        "long-dialogues",
    )
    long_conv_messages = lookup_join(
        messages, long_convs, ["conv_id"], "left_semi"
    ).distinct()
    numbered = with_row_number(long_conv_messages, ["conv_id"], [col("message")], "at")
    numbered = materialize(
        numbered.withColumn("part", floor((col("at") - 1) / max_turns)), "parts"
    )
    unsplit = lookup_join(messages, long_convs, ["conv_id"], "left_anti").withColumn(
        "part", lit(0)
    )
    return unsplit.unionByName(numbered.drop("at")).unionByName(
        _build_part_contexts(numbered, max_turns), allowMissingColumns=True
    )


def _build_part_contexts(numbered: DataFrame, max_turns: int) -> DataFrame:
    """Return carried-over turns as ``conv_id, part, context`` rows. The window processes only one row per part."""
    turn = struct("at", "message")
    system_turns = col("system")
    is_trailing = col("at") > (col("part") + 1) * max_turns - CONTEXT_TURNS
    parts = numbered.groupBy("conv_id", "part").agg(
        sort_array(collect_list(when(isnull("message.speaker"), turn))).alias("system")
    )
    last_position = try_element_at(system_turns, lit(-1))["at"]
    leading_run = F.filter(system_turns, lambda x, index: x["at"] == index + 1)
    latest_run = F.filter(
        system_turns,
        lambda x, index: last_position - x["at"] == size(system_turns) - 1 - index,
    )
    parts = parts.select(
        "conv_id",
        "part",
        leading_run.alias("opening"),
        when(last_position > 0, latest_run).alias("latest"),
    )
    window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    active_prompts = concat(
        first("opening").over(window), last("latest", ignorenulls=True).over(window)
    )
    prompts = parts.withColumn("prompts", active_prompts)
    contexts = prompts.select(
        "conv_id", "part", explode("prompts.message").alias("context")
    )
    contexts = contexts.union(
        numbered.where(is_trailing).select("conv_id", "part", "message")
    )
    return contexts.withColumn("part", col("part") + 1)


def _render_turn(message: Column) -> Column:
    """Render a turn as ``text`` and ``learned``, the length of the loss span ending before the trailing newline."""
    speaker = message["speaker"]
    body = concat(message["text"], lit(TURN_END))
    is_assistant = speaker.eqNullSafe(col("perspective"))
    role = when(is_assistant, "assistant").otherwise(
        coalesce(concat(lit("user name="), speaker), lit(SYSTEM))
    )
    text = concat(lit(TURN_START), role, lit("\n"), body, lit("\n"))
    return struct(
        text.alias("text"),
        when(is_assistant, F.length(body)).otherwise(0).alias("learned"),
    )


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(turn["text"])
        span = struct(
            (length - 1 - turn["learned"]).alias("start"), (length - 1).alias("end")
        )
        spans = when(turn["learned"] > 0, concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(length.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(rendered_turns, initial, add_turn)["spans"]


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("< |"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-participant training samples for every conversation, with total and loss span character counts."""
    samples = rotate_perspectives(read_corpus(spark, data_dir, "conversations"))
    return samples.withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            "n_learned": total_span_length(col("loss_spans")),
        }
    )
