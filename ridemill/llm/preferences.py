"""Format preference pairs: the common prefix of two conversations is the prompt, and the rest are the completions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.llm import ragged
from ridemill.llm.batches import Columns, map_text_batches
from ridemill.llm.byte_bpe import encoder_per_worker
from ridemill.llm.frames import column, text_or_empty

_SIDES = ("chosen", "rejected")
_TEXTS = ("prompt", *_SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, role, `after_role`, text, `closing`, `after_turn`. Defaults to ChatML.

    `reserved` is replaced with `escaped` in roles and texts to prevent special token injection.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: str = "<|"
    escaped: str = "< |"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
    id_col: str = "conv_id",
) -> DataFrame:
    """Build preference pairs by matching two tables of turns (id, zero-based `turn`, `role`, `text`) on id.

    The longest common prefix of turns, compared by role and text, is rendered once as `prompt`; the
    remaining turns become `chosen` and `rejected`. Each is encoded to token ids (`prompt_ids` etc.) using
    the `tokenizer` definition. The loss masks `chosen_mask` and `rejected_mask` are true for the text and
    closing marker of the trained role's turns. `fork_turn` is the first turn that differs, and
    `usable` is true if both completions contain tokens to train on.

    Each pair is one row, unless it exceeds `turns_per_part` turns and is split into rows numbered by `part`.
    Concatenate their columns in that order to restore it. No task holds more than a part, and nothing is truncated.

    Identical conversations are all prompt, with a null `fork_turn`. An unmatched conversation is all
    completion. Neither is usable. Null texts default to empty, null roles to `unknown` and null turns to -1,
    and all null ids form one pair. Duplicate rows are dropped; distinct rows with the same turn number are
    ordered by role and text.
    """
    messages = _select_messages(chosen, "chosen", id_col).union(
        _select_messages(rejected, "rejected", id_col)
    )
    messages = messages.withColumn(
        "key", F.expr(f"struct(id, greatest(turn, 0) DIV {turns_per_part:d} AS part)")
    )
    parts = messages.groupBy("key").agg(
        *(
            _collect_side_values(side, F.struct("turn", "role", "text"))
            for side in _SIDES
        )
    )

    def is_prompt_turn(message: Column) -> Column:
        return F.isnull("fork_turn") | (message.turn < F.col("fork_turn"))

    def render_segments(side: str, in_prompt: bool) -> Column:
        selected_messages = F.filter(
            side, lambda message: is_prompt_turn(message) == in_prompt
        )
        return F.flatten(
            F.transform(selected_messages, lambda message: _segments(message, template))
        )

    # The join key matches the grouping key of `parts`, so the texts are shuffled only once.
    rendered = parts.join(_find_divergence_turns(messages, template), "key").select(
        "key.*",
        "fork_turn",
        "usable",
        render_segments("chosen", in_prompt=True).alias("prompt_segments"),
        *(
            render_segments(side, in_prompt=False).alias(f"{side}_segments")
            for side in _SIDES
        ),
    )
    rendered = rendered.withColumns(
        {name: F.array_join(f"{name}_segments.text", "") for name in _TEXTS}
    )
    return _tokenize_pairs(rendered, tokenizer).withColumnRenamed("id", id_col)


def _select_messages(turns: DataFrame, side: str, id_col: str) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    turn = F.expr("ifnull(bigint(turn), -1)")
    columns = {
        "id": column(id_col),
        "side": F.lit(side),
        "turn": turn,
        "role": role,
        "text": text_or_empty("text"),
    }
    return turns.select(*(value.alias(name) for name, value in columns.items()))


def _collect_side_values(side: str, value: Column) -> Column:
    return F.sort_array(F.collect_set(F.when(F.col("side") == side, value))).alias(side)


def _find_divergence_turns(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the pair-level `fork_turn` and `usable` flag for each part. Turns are compared by hash."""
    fingerprint = F.struct(
        F.xxhash64("role", "text"),
        (F.col("role") == template.trained_role).alias("trained"),
    )
    turn = F.col("turn")
    pair_window = Window.partitionBy("key.id")
    part_stats = (
        messages.groupBy("key", "turn")
        .agg(*(_collect_side_values(side, fingerprint) for side in _SIDES))
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("chosen") != F.col("rejected"), turn)).alias(
                "fork_turn"
            ),
            *(
                F.max(F.when(F.array_max(f"{side}.trained"), turn)).alias(
                    f"last_{side}"
                )
                for side in _SIDES
            ),
        )
    )
    pair_aggs = {
        "fork_turn": F.min("fork_turn"),
        **{f"last_{side}": F.max(f"last_{side}") for side in _SIDES},
    }
    return part_stats.withColumns(
        {name: agg.over(pair_window) for name, agg in pair_aggs.items()}
    ).selectExpr(
        "key",
        "fork_turn",
        "(last_chosen >= fork_turn AND last_rejected >= fork_turn) <=> true AS usable",
    )


def _segments(message: Column, template: ChatTemplate) -> Column:
    """Render a turn as segments with loss mask flags. They are tokenized separately, so no token is partly masked."""

    def escape_field(field: str) -> Column:
        return F.replace(
            message[field], F.lit(template.reserved), F.lit(template.escaped)
        )

    is_trained = message.role == template.trained_role
    never_trained = F.lit(False)
    segments = (
        (
            F.concat(
                F.lit(template.opening),
                escape_field("role"),
                F.lit(template.after_role),
            ),
            never_trained,
        ),
        (escape_field("text"), is_trained),
        (F.lit(template.closing), is_trained),
        (F.lit(template.after_turn), never_trained),
    )
    return F.array(
        *(
            F.struct(text.alias("text"), in_loss.alias("learned"))
            for text, in_loss in segments
        )
    )


def _tokenize_pairs(rendered: DataFrame, tokenizer: str) -> DataFrame:
    passthrough_cols = ("id", "part", "fork_turn", "usable", *_TEXTS)
    get_encoder = encoder_per_worker(rendered.sparkSession, tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns = {name: batch[name] for name in passthrough_cols}
            for name in _TEXTS:
                segments = batch[f"{name}_segments"]
                texts, in_loss = segments.flatten().flatten()
                ids, segment_offsets = get_encoder().encode(texts)
                mask = np.repeat(
                    in_loss.to_numpy(zero_copy_only=False), np.diff(segment_offsets)
                )
                row_offsets = segment_offsets[
                    ragged.lengths_to_offsets(segments.value_lengths().to_numpy())
                ]
                columns[f"{name}_ids"] = ragged.to_arrow(ids, row_offsets)
                columns[f"{name}_mask"] = ragged.to_arrow(mask, row_offsets)
            yield columns

    schema = (
        f"{rendered.select(*passthrough_cols).schema.toDDL()}, prompt_ids array<int>, "
        "chosen_ids array<int>, chosen_mask array<boolean>, rejected_ids array<int>, rejected_mask array<boolean>"
    )
    return map_text_batches(rendered, tokenize, schema, _TEXTS)
