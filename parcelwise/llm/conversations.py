"""Repair conversation structure with minimum-cost edits, and audit the repairs.

Spark sorts the turns and detects defects. The turns then stream through a Viterbi decoder, which buffers only those
that are still undecided. Very long conversations are split into segments: the transition costs between all pairs of
states are computed per segment, those costs determine the boundary states, and the segments are decoded in parallel.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    floor,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    rtrim,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    upper,
    when,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from parcelwise.llm.survivors import Transition, SurvivorPaths
from parcelwise.llm.tasks import make_arrow_udf, limit_arrow_batch_size, encode_utf8
from parcelwise.llm.turn_grammar import (
    CLOSING_MOVES,
    EDIT_COSTS,
    MARGIN,
    MOVES,
    ROLES,
    START,
    STATES,
    TRUNCATION_COST,
)
from parcelwise.operators.joins import broadcast_if_small, with_group_totals
from parcelwise.operators.ranking import number_rows
from parcelwise.workspace import materialise

SEGMENT_TURNS = 10_000
DEFECT_TYPES = ("blank", "duplicate", "truncated")
AUDIT_COUNTS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
AUDITS_PER_BATCH = 4_096

_SORT_COLUMNS = ("turn", "role", "text")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")


def repair_conversations(
    turns: DataFrame, together: bool = False, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the minimum-cost edits that make each `conv_id`'s role initials match `(s?(ua)+)?`, one row per edit.

    Rows are ordered by `turn`, nulls first, then by `role` and `text`. A row's `fault` is the first that applies of
    `blank`, `duplicate` (same role and text as an earlier row) and `truncated` (does not end in `.`, `!` or `?`). Its
    `edit` is K (keep), R (reassign role), D (delete, required for blank and duplicate rows) or I (insert a turn with
    empty text). `role` and `text` hold the repaired values and `original_role` the input role. `position` and `step`
    order the edits, and `cost` is the cost of each. Ties go to the lexicographically smallest edit sequence.

    Null text counts as blank, a null role is invalid, and null ids form one conversation. Other columns are ignored,
    text length is unlimited, and empty input gives empty output. With `together`, each conversation's edits are sorted
    within one partition; only then does a single task stream more than `segment_turns` turns of a conversation.
    """
    limit_arrow_batch_size(turns.sparkSession)
    string_cols = (col(name).cast("string") for name in ("role", "text"))
    df = turns.select(
        struct("conv_id").alias("conversation"), col("turn").cast("long"), *string_cols
    )
    turn_counts = df.groupBy("conversation").count()
    long_conversations = broadcast_if_small(
        turn_counts.where(col("count") > segment_turns).select("conversation")
    )
    if long_conversations.isEmpty():
        return _compute_edits(_whole(df))
    edits = _compute_edits(
        _split_into_segments(
            df.join(long_conversations, "conversation", "left_semi"), segment_turns
        )
    )
    if together:
        edits = edits.repartition("conv_id").sortWithinPartitions(
            "conv_id", "position", "step"
        )
    return _compute_edits(
        _whole(df.join(long_conversations, "conversation", "left_anti"))
    ).unionByName(edits)


def get_repaired_turns(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `role` and `text` after `repair_conversations`, with `position` and `step` as sort keys."""
    return (
        repair_conversations(turns)
        .where(col("edit") != "D")
        .select("conv_id", "position", "step", "role", "text")
    )


def audit_repairs(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Summarise defects and edits in one row per `conv_id`. See `repair_conversations` for edge-case handling.

    `gaps` counts the turn numbers missing between the minimum and maximum, each column in `DEFECT_TYPES` counts the
    rows with that defect, and `illegal` counts adjacent pairs whose role initials are not su, ua or au. `audit` is the
    sequence of edit codes and `cost` their total. `repaired_sha256` is the digest of the repaired `role:text` lines.
    """
    edits = repair_conversations(turns, together=True, segment_turns=segment_turns)
    initial = make_valid_utf8(coalesce(substring("original_role", 1, 1), lit("")))
    line = when(col("edit") != "D", encode_utf8(concat_ws(":", "role", "text")))
    count_fields = (StructField(name, LongType()) for name in AUDIT_COUNTS)
    string_fields = (
        StructField(name, StringType()) for name in ("audit", "repaired_sha256")
    )
    schema = StructType(
        [
            StructField("conv_id", edits.schema["conv_id"].dataType),
            *count_fields,
            *string_fields,
        ]
    )
    audit_input = edits.select(
        "conv_id",
        "turn",
        initial.alias("initial"),
        "fault",
        "edit",
        "cost",
        line.alias("line"),
    )
    return audit_input.mapInArrow(
        partial(_audit_batches, to_arrow_schema(schema)), schema
    )


def _whole(df: DataFrame) -> DataFrame:
    """Prepare each short conversation as a single segment, using one shuffle."""
    occurrence = row_number().over(
        Window.partitionBy("conversation", "role", "text").orderBy("turn")
    )
    position = row_number().over(
        Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS, "repeated")
    )
    numbered = (
        df.repartition("conversation")
        .withColumn("repeated", occurrence > 1)
        .withColumn("position", position)
    )
    boundary_cols = {
        "entry": when(col("position") == 1, START),
        "exit": lit(None).cast("int"),
    }
    return _classify_turns(numbered).withColumns(boundary_cols)


def _split_into_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into sorted segments. The first row of each has its `entry` and `exit` states."""
    numbered = number_rows(df, ["conversation"], _SORT_COLUMNS, "position")
    keyed = numbered.withColumn(
        "saying", struct("role", sha2("text", 256).alias("digest"))
    )
    with_first_position = with_group_totals(
        keyed, ["conversation", "saying"], "position", F.min("position").alias("first")
    )
    segment = floor((col("position") - 1) / segment_turns)
    classified = _classify_turns(
        with_first_position.withColumn("repeated", col("position") > col("first"))
    )
    classified = materialise(classified.withColumn("segment", segment))
    key = ["conversation", "segment"]

    kinds = classified.groupBy(*key).agg(
        array_join(_collect_ordered("kind", "position"), "").alias("kinds")
    )
    transitions = kinds.withColumn(
        "ways",
        make_arrow_udf(_compute_segment_transitions, "array<array<long>>")("kinds"),
    )
    chains = transitions.groupBy("conversation").agg(
        _collect_ordered("ways", "segment").alias("chain")
    )
    boundaries = chains.withColumn(
        "ends",
        make_arrow_udf(
            _resolve_segment_boundaries, "array<struct<entry: int, exit: int>>"
        )("chain"),
    )
    boundaries = boundaries.select(
        "conversation", posexplode("ends").alias("segment", "end")
    ).select(*key, "end.*")
    entry_state = when((col("position") - 1) % segment_turns == 0, col("entry"))
    return (
        classified.join(boundaries, key)
        .withColumn("entry", entry_state)
        .repartition(*key)
        .sortWithinPartitions(*key, "position")
    )


def _collect_ordered(value_col: str, order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _classify_turns(df: DataFrame) -> DataFrame:
    trimmed = rtrim(coalesce("text", lit("")), lit(_WHITE_SPACE))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    defect = (
        when(trimmed == "", "blank")
        .when(col("repeated"), "duplicate")
        .when(~is_complete, "truncated")
    )
    initial = substring("role", 1, 1)
    role_code = when(initial.isin(*"sua"), initial).otherwise("x")
    kind = (
        when(col("fault").isNull(), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise("-")
    )
    with_defects = df.select(
        "conversation",
        col("position").cast("long"),
        *_SORT_COLUMNS,
        defect.alias("fault"),
    )
    return with_defects.withColumn("kind", kind)


def _compute_edits(segments: DataFrame) -> DataFrame:
    """Decode sorted segments and explode the result into one row per edit."""
    schema = StructType(
        [
            *segments.schema,
            *(StructField(name, StringType()) for name in ("edits", "initials")),
        ]
    )
    steps = explode(sequence(lit(1), length("edits")))
    decoded = segments.mapInArrow(_decode, schema).withColumn("step", steps)
    edit, initial = (substring(name, col("step"), 1) for name in ("edits", "initials"))
    is_original = edit != "I"
    penalty = when(
        edit.isin("K", "R") & (col("fault") == "truncated"), TRUNCATION_COST
    ).otherwise(0)
    costs, roles = (
        create_map(*map(lit, chain(*mapping.items())))
        for mapping in (EDIT_COSTS, ROLES)
    )
    return decoded.select(
        "conversation.conv_id",
        "position",
        "step",
        when(is_original, col("turn")).alias("turn"),
        when(is_original, col("role")).alias("original_role"),
        when(edit.isin("I", "R"), roles[initial]).otherwise(col("role")).alias("role"),
        when(is_original, col("text")).otherwise("").alias("text"),
        when(is_original, col("fault")).alias("fault"),
        edit.alias("edit"),
        (costs[edit] + penalty).cast("long").alias("cost"),
    )


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each row's `edits` (inserts first) and their role `initials`. Trailing inserts go on the last row."""
    pending, decoded, survivors, final_transitions = deque(), [], None, CLOSING_MOVES

    def finish_segment() -> None:
        decoded.extend(survivors.advance(final_transitions))
        end, last = decoded.pop(), decoded.pop()
        decoded.append(
            Transition(
                last.label + end.label,
                last.cost + end.cost,
                end.state,
                last.output + end.output,
            )
        )

    def flush_batches(reserved_rows: int) -> Iterator[pa.RecordBatch]:
        while pending and len(decoded) >= len(pending[0]) + reserved_rows:
            batch = pending.popleft()
            edits, _, _, initials = zip(*decoded[: len(batch)])
            del decoded[: len(batch)]
            yield batch.append_column("edits", pa.array(edits)).append_column(
                "initials", pa.array(initials)
            )

    for batch in filter(len, batches):
        pending.append(batch)
        for kind, entry_state, exit_state in zip(
            *(batch[name].to_pylist() for name in ("kind", "entry", "exit"))
        ):
            if entry_state is not None:
                if survivors:
                    finish_segment()
                survivors = SurvivorPaths(entry_state, MARGIN)
                final_transitions = (
                    CLOSING_MOVES
                    if exit_state is None
                    else {exit_state: [Transition("", 0, exit_state)]}
                )
            decoded += survivors.advance(MOVES[kind])
        yield from flush_batches(reserved_rows=1)
    if survivors:
        finish_segment()
    yield from flush_batches(reserved_rows=0)


def _compute_segment_transitions(segments: pa.Array) -> Iterator[pa.Array]:
    """Compute each segment's (entry, exit, cost) transitions, ordered by edit sequence within each entry state."""

    def compute_transitions(kinds: str, entry_state: int) -> list[tuple[int, int, int]]:
        survivors = SurvivorPaths(entry_state, MARGIN)
        for kind in kinds:
            survivors.advance(MOVES[kind])
        return [(entry_state, *path) for path in survivors.ranked()]

    transitions = [
        [path for state in STATES for path in compute_transitions(kinds, state)]
        for kinds in segments.to_pylist()
    ]
    yield pa.array(transitions, pa.list_(pa.list_(pa.int64())))


def _resolve_segment_boundaries(chains: pa.Array) -> Iterator[pa.Array]:
    """Find each segment's entry and exit states by decoding the conversation with one step per segment.

    The last segment has a null exit state and ends with `CLOSING_MOVES` instead.
    """

    def resolve_boundaries(segments: pa.ListScalar) -> list[tuple[int, int | None]]:
        survivors, path = SurvivorPaths(START, MARGIN), []
        for segment in segments:
            transitions = {state: [] for state in STATES}
            for entry_state, state, cost in segment.as_py():
                transitions[entry_state].append(
                    Transition(str(len(transitions[entry_state])), cost, state)
                )
            path += survivors.advance(transitions)
        states = [
            transition.state for transition in path + survivors.advance(CLOSING_MOVES)
        ][:-2]
        return list(zip([START, *states], [*states, None]))

    yield pa.array(
        list(map(resolve_boundaries, chains)),
        pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()})),
    )


def _audit_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edits = (edit for batch in batches for edit in zip(*batch.to_pydict().values()))
    audits = []
    for conv_id, conv_edits in groupby(edits, key=lambda edit: edit[0]):
        audits.append({"conv_id": conv_id, **_audit_conversation(conv_edits)})
        if len(audits) == AUDITS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(audits, schema)
            audits = []
    yield pa.RecordBatch.from_pylist(audits, schema)


def _audit_conversation(edits: Iterator[tuple]) -> dict:
    """Compute all of a conversation's audit metrics in the single ordered pass that the digest requires."""
    counts = dict.fromkeys(AUDIT_COUNTS, 0)
    edit_codes = bytearray()
    digest = sha256()
    last_turn = None
    last_initial = None
    separator = b""
    for _, turn, initial, defect, edit, cost, line in edits:
        counts["cost"] += cost
        edit_codes.append(ord(edit))
        if defect:
            counts[defect] += 1
        if edit != "I":
            counts["gaps"] += 0 if last_turn is None else max(turn - last_turn - 1, 0)
            counts["illegal"] += (
                last_initial is not None
                and last_initial + initial not in _VALID_ROLE_TRANSITIONS
            )
            last_turn, last_initial = turn, initial
        if edit != "D":
            digest.update(separator + line)
            separator = b"\n"
    return {
        **counts,
        "audit": edit_codes.decode(),
        "repaired_sha256": digest.hexdigest(),
    }
