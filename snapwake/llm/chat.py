"""Chat formatting for training: turn order validation, role delimiters and loss masks.

A conversation is never collected into a single value. Turns are rendered row by row, and the state
machine reads only their roles, in chunks that are processed in parallel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    map_from_arrays,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapwake.llm.chat_templates import INSTRUCTION_TEMPLATE, ChatTemplate, RoleFormat
from snapwake.llm.frames import join_lookup, make_unique_column_name, text_or_empty

# Conversation validation errors. All but the last are absorbing states of the state machine.
OUT_OF_ORDER = "out_of_order"
UNKNOWN_ROLE = "unknown_role"
AMBIGUOUS_TURN = "ambiguous_turn"
UNFINISHED = "unfinished"

TURNS_PER_STRETCH = 4096
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class FormattedChats:
    """Rendered `turns` (one row per turn) and validation `verdicts` (one row per conversation)."""

    turns: DataFrame
    verdicts: DataFrame
    template: ChatTemplate

    def valid_turns(self) -> DataFrame:
        """Return the turns of conversations that passed validation."""
        fault_col = make_unique_column_name(self.turns, "_fault")
        faults_df = self.verdicts.where(~col("valid")).select("conv_id", "fault")
        joined_df = join_lookup(
            self.turns, col("conv_id"), faults_df.toDF("key", "value"), fault_col
        )
        return joined_df.where(col(fault_col).isNull()).drop(fault_col)

    def audit(self) -> DataFrame:
        """Join each conversation's `compute_round_trip_digests` row to its validation result."""
        digests_df = compute_round_trip_digests(self.turns, self.template)
        validation_df = self.verdicts.withColumnRenamed("conv_id", "judged")
        return digests_df.join(
            validation_df, col("conv_id").eqNullSafe(col("judged"))
        ).drop("judged")


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> FormattedChats:
    """Render and validate turns with the columns `conv_id`, `turn`, `role` and `text`.

    Adds `segments`, an array of (`text`, `loss`) structs. A conversation's training text is its
    segments ordered by `turn`. No rows are dropped, so invalid conversations are also rendered.
    Null text and roles are treated as empty, and rows with a null `conv_id` form one conversation.
    """
    rendered_df = turns_df.withColumn("segments", _build_segments(template))
    return FormattedChats(
        rendered_df, validate_turn_order(turns_df, template), template
    )


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, and insert one after the first character of each control string."""
    patterns = (
        f"\\Q{control[0]}\\E(?=\\Q{control[1:]}\\E)"
        for control in template.control_strings
    )
    return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: str) -> str:
    """Reverse `escape` to recover the original text."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _build_segments(template: ChatTemplate) -> Column:
    def render_turn(fmt: RoleFormat, opening: Column) -> Column:
        parts = [
            (opening, False),
            (escape(text_or_empty("text"), template), fmt.learn_text),
            (lit(fmt.closing), fmt.learn_closing),
        ]
        return array(
            *(struct(t.alias("text"), lit(loss).alias("loss")) for t, loss in parts)
        )

    role = text_or_empty("role")
    known_role_cases = [
        when(role == name, render_turn(fmt, lit(fmt.opening)))
        for name, fmt in template.roles.items()
    ]
    fallback_opening = [
        lit(template.other.opening),
        escape(role, template),
        lit(template.name_end),
    ]
    return coalesce(
        *known_role_cases, render_turn(template.other, concat(*fallback_opening))
    )


def validate_turn_order(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate each conversation against the template's state machine.

    Returns `conv_id`, `valid` and the first `fault`. Null or duplicate turn numbers are ambiguous;
    gaps are allowed. Each chunk of turns is reduced to a mapping from start state to end state,
    and the mappings are then composed, so even a very long conversation is validated in parallel.
    """
    role, turn = F.min("role"), col("turn")
    symbol = (
        when((count("*") > 1) | turn.isNull(), AMBIGUOUS_TURN)
        .when(role.isin(*template.roles), role)
        .otherwise(UNKNOWN_ROLE)
    )
    symbols_df = turns_df.groupBy("conv_id", "turn").agg(symbol.alias("symbol"))
    chunks_df = symbols_df.groupBy(
        "conv_id", floor(turn / TURNS_PER_STRETCH).alias("stretch")
    ).agg(_collect_ordered("turn", "symbol").alias("symbols"))

    def run_state_machine(start: Column) -> Column:
        return aggregate(
            "symbols", start, lambda state, symbol: _next_state(template, state, symbol)
        )

    states = lit(list(template.transitions))
    transitions_df = chunks_df.withColumn("leads", transform(states, run_state_machine))
    final_state = aggregate(
        _collect_ordered("stretch", "leads"),
        lit(template.start),
        lambda state, end_states: coalesce(
            map_from_arrays(states, end_states)[state], state
        ),
    )
    state = col("state")
    is_valid = state.isin(*template.accepting)
    fault = when(~state.isin(*template.transitions), state).when(~is_valid, UNFINISHED)
    final_states_df = transitions_df.groupBy("conv_id").agg(final_state.alias("state"))
    return final_states_df.select(
        "conv_id", is_valid.alias("valid"), fault.alias("fault")
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _next_state(template: ChatTemplate, state: Column, symbol: Column) -> Column:
    next_state = when(~state.isin(*template.transitions), state)
    for source, transitions in template.transitions.items():
        for role, target in transitions.items():
            next_state = next_state.when((state == source) & (symbol == role), target)
    return next_state.when(symbol.isin(*template.roles), OUT_OF_ORDER).otherwise(symbol)


def compute_round_trip_digests(
    rendered_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Parse rendered turns and hash each conversation to verify that rendering is lossless.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's role and text, both terminated by
    a newline), `loss_chars` and `loss_sha256` (over the unescaped text included in the loss) and
    `formatted_chars`. Ties on turn number are broken by role and text; null turn numbers sort last.
    Hashing is sequential, so each conversation is streamed through one task in constant memory.
    """
    id_type = rendered_df.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"conv_id {id_type}, n_turns long, turns_sha256 string,"
        " loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        digests = (
            {
                "conv_id": conv_id,
                **_digest_conversation(map(itemgetter("segments"), turns), template),
            }
            for conv_id, turns in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sort_keys = [col("turn").asc_nulls_last(), text_or_empty("role"), "segments"]
    partitioned_df = rendered_df.select(
        "conv_id", "turn", "role", "segments"
    ).repartition("conv_id")
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", *sort_keys)
    return sorted_df.select("conv_id", "segments").mapInArrow(digest_partition, schema)


def _digest_conversation(turns: Iterable[list[dict]], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segments in turns:
        formatted = "".join(segment["text"] for segment in segments)
        loss_text = unescape(
            "".join(segment["text"] for segment in segments if segment["loss"])
        )
        role, text = parse_turn(formatted, template)
        turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(loss_text.encode())
        counts["n_turns"] += 1
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def parse_turn(formatted: str, template: ChatTemplate) -> tuple[str, str]:
    """Parse a rendered turn into its role and original text."""
    for role, fmt in (*template.roles.items(), (None, template.other)):
        if formatted.startswith(fmt.opening) and formatted.endswith(fmt.closing):
            text = formatted[len(fmt.opening) : -len(fmt.closing)]
            if role is None:
                name, _, text = text.partition(template.name_end)
                role = unescape(name)
            return role, unescape(text)
    raise ValueError(f"not a turn of this template: {formatted[:60]!r}")
