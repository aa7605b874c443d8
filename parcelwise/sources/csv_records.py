"""Parse multiline CSV files into records in parallel, with one task per file split.

Whether a line starts a record depends on all preceding quotes. However, a single line can only preserve, toggle or
reset the quote state, and the same holds for a whole split. Each split is therefore parsed speculatively for both
entry states: outside quotes and inside quotes. A running parity over the split summaries then resolves the actual
entry states, which determine the record numbers.

The two parses usually converge at a split's first quoted field, so each task concatenates the lines that belong to
the same record in both parses. Only the fragments of the few records it cannot complete are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    last,
    left,
    length,
    lit,
    ltrim,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from parcelwise.functions.csv_text import ends_inside_quotes
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.operators.partitioning import group_batches_by_key
from parcelwise.operators.ranking import running_totals
from parcelwise.sources.errors import InputError
from parcelwise.workspace import materialise

OUTSIDE, INSIDE = STATES = (0, 1)
_SPLIT_KEY = ["file", "split"]
_ENTRY_STATES = ("if_outside", "if_inside")
_PARSE_STATE_FIELDS = {
    "before": "int",
    "after": "int",
    "ends": "boolean",
    "earlier": "long",
}


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read each `line` with its `file`, the byte offset of its `split`, and a `place` that orders it in the split."""
    return spark.read.text(path, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )


class CsvRecords:
    """Record reader for a CSV file or directory. Raises `InputError` if a file has an unclosed quote."""

    def __init__(self, spark: SparkSession, path: str):
        self._line_end = _line_end(spark, path)
        self._pieces = _parse_speculatively(
            read_lines(spark, path, self._line_end), self._line_end
        )
        self._splits = broadcast_if_small(_resolve_split_states(self._pieces))
        if (
            malformed_file := self._splits.filter("unclosed")
            .agg(F.min("file"))
            .first()[0]
        ):
            raise InputError(f"{malformed_file} has a quote that is never closed")

    def read(self) -> DataFrame:
        """Return the `file`, per-file record `number` and `text` of each record, excluding headers."""
        complete_records, partial_records = self._whole_and_cut()
        sorted_lines = sort_array(collect_list(struct("split", "place", "line")))[
            "line"
        ]
        records = complete_records.union(
            partial_records.groupBy("file", "number").agg(
                array_join(sorted_lines, self._line_end)
            )
        )
        text = left("line", length("line") - col("line").endswith("\r").cast("int"))
        return records.filter("number > 0").select("file", "number", text.alias("text"))

    def read_numbered(self) -> DataFrame:
        """Like `read`, but number the records consecutively across files, ordered by path."""
        record_counts = self._splits.groupBy("file").agg(
            greatest(F.sum("records") - 1, lit(0)).alias("own")
        )
        totals = running_totals(record_counts, [], ["file"], total=col("own"))
        offsets = broadcast_if_small(totals.selectExpr("file", "total - own AS offset"))
        return (
            self.read()
            .join(offsets, "file")
            .selectExpr("file", "number + offset AS number", "text")
        )

    def _whole_and_cut(self) -> tuple[DataFrame, DataFrame]:
        """Separate the fragments into complete and partial records, each with its record `number`."""
        parse_state = col("ways")[col("entry")]
        fragments = self._pieces.join(self._splits, _SPLIT_KEY).withColumn(
            "number", col("earlier") + parse_state["earlier"]
        )
        complete_records = fragments.filter(
            (parse_state["before"] == OUTSIDE) & parse_state["ends"]
        ).select("file", "number", "line")
        return complete_records, fragments.filter(
            (parse_state["before"] == INSIDE) | (parse_state["after"] == INSIDE)
        )


def _line_end(spark: SparkSession, path: str) -> str:
    """Detect the line separator: CR if the header ends in a bare CR, otherwise LF (CRLF lines keep their CR)."""
    first_row = (
        read_lines(spark, path, "\n")
        .filter(~_is_blank())
        .select(col("line").rlike(r"\r[^\r]"))
        .first()
    )
    return "\r" if first_row and first_row[0] else "\n"


def _parse_speculatively(lines: DataFrame, line_end: str) -> DataFrame:
    """Materialise fragments of one or more lines, with a `ways` array holding one parse state per split entry state.

    A parse state has the quote state `before` and `after` the fragment, whether the fragment `ends` a record, and
    the number of records that end `earlier` in the split.
    """
    exit_states = {
        name: ends_inside_quotes(col("line"), state == INSIDE)
        for name, state in zip(_ENTRY_STATES, STATES)
    }
    annotated_lines = lines.withColumns(
        {"key": xxhash64(*_SPLIT_KEY), "blank": _is_blank(), **exit_states}
    )
    state_ddl = ", ".join(map(" ".join, _PARSE_STATE_FIELDS.items()))
    schema = ", ".join(
        [
            lines.schema.toDDL(),
            *(f"{name} struct<{state_ddl}>" for name in _ENTRY_STATES),
        ]
    )
    fragments = materialise(
        annotated_lines.mapInArrow(partial(_trace_splits, line_end), schema)
    )
    return fragments.select(*lines.columns, array(*_ENTRY_STATES).alias("ways"))


def _trace_splits(
    line_end: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each split's lines into fragments, tracking the parse state for both entry states.

    Relies on lines arriving in file order, which a window function could not use without a shuffle. The state arrays
    have one row per entry state.
    """
    for _, split_batches in group_batches_by_key(batches, "key"):
        states = np.array(STATES, np.int32)[:, None]
        record_counts = 0
        for batch in split_batches:
            is_blank, *exit_states = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("blank", *_ENTRY_STATES)
            )
            after = _compute_quote_states(states, *exit_states)
            before = np.hstack([states, after[:, :-1]])
            ends_record = (after == OUTSIDE) & ~is_blank
            record_offsets = record_counts + ends_record.cumsum(axis=1) - ends_record
            states = after[:, -1:]
            record_counts = (record_offsets + ends_record)[:, -1:]

            bounds = np.flatnonzero(
                np.r_[True, (before[:, 1:] == OUTSIDE).any(axis=0), True]
            )
            first_idx, last_idx, lines = bounds[:-1], bounds[1:] - 1, batch["line"]
            text = pc.binary_join(
                pa.ListArray.from_arrays(bounds, lines), pa.scalar(line_end, lines.type)
            )
            state_arrays = zip(
                before[:, first_idx],
                after[:, last_idx],
                ends_record[:, last_idx],
                record_offsets[:, last_idx],
            )
            parse_states = {
                name: pa.StructArray.from_arrays(arrays, list(_PARSE_STATE_FIELDS))
                for name, arrays in zip(_ENTRY_STATES, state_arrays)
            }
            source_columns = {
                name: batch[name].take(first_idx) for name in (*_SPLIT_KEY, "place")
            }
            yield pa.record_batch({**source_columns, "line": text, **parse_states})


def _compute_quote_states(
    entry_states: np.ndarray, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Compute the quote state after each line by applying subsequent toggles to the last reset or the entry state."""
    toggle_counts = np.cumsum(from_outside > from_inside)
    last_reset_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggle_counts)), -1)
    )
    return (
        (
            np.where(
                last_reset_idx < 0,
                entry_states,
                (from_outside - toggle_counts)[last_reset_idx],
            )
            + toggle_counts
        )
        % 2
    ).astype(np.int32)


def _resolve_split_states(fragments: DataFrame) -> DataFrame:
    """Resolve the `entry` state of each split.

    Also returns the number of `records` that end in the split, the number that end in `earlier` splits of the file,
    and whether the split ends its file with an `unclosed` quote.
    """
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside, from_inside = (col("ways.after")[state] for state in STATES)
    last_reset = last(
        when(from_outside == from_inside, from_outside - col("flips")), ignorenulls=True
    ).over(preceding_splits)
    summary = col("ways")[col("entry")]
    is_last_split = col("split") == F.max("split").over(Window.partitionBy("file"))
    return (
        fragments.groupBy(*_SPLIT_KEY)
        .agg(array(*map(_summarise_split, STATES)).alias("ways"))
        .withColumn(
            "flips", count_if(from_outside > from_inside).over(preceding_splits)
        )
        .withColumn(
            "entry",
            ((coalesce(last_reset, lit(OUTSIDE)) + col("flips")) % 2).cast("int"),
        )
        .select(
            *_SPLIT_KEY,
            "entry",
            summary["records"].alias("records"),
            zeroifnull(F.sum(summary["records"]).over(preceding_splits)).alias(
                "earlier"
            ),
            (is_last_split & (summary["after"] == INSIDE)).alias("unclosed"),
        )
    )


def _summarise_split(entry: int) -> Column:
    """Aggregate a split's exit state and record count for one entry state. Numeric aggregates avoid a sort."""
    parse_state = col("ways")[entry]
    return struct(
        max_by(parse_state["after"], "place").alias("after"),
        count_if(parse_state["ends"]).alias("records"),
    )


def _is_blank() -> Column:
    return ltrim("line", lit(" \t\r")) == ""
