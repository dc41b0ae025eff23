"""Executor-side parsing of CSV blocks: decode lines, assemble records and split them into cells.

The only parser state a block needs from the preceding text is whether it ends inside a quoted
value. Operations are vectorized over Arrow arrays.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmark.functions.csv_text import BYTE_ORDER_MARK

BLOCK_SUMMARY_SCHEMA = """file string, block long, n_lines long, is_decodable boolean,
    ends_inside array<boolean>, n_records array<long>"""
RECORDS_SCHEMA = """file string, block long, number long, is_header boolean, piece string,
    cells array<string>"""

_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*'
_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*|)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*\z"
# (open, close) patterns: a line that starts outside quotes and ends inside them, and vice versa.
_LINE_QUOTE_PATTERNS = (
    rf'\A(?:{_CELL_PATTERN},)*"{_QUOTED_CONTENT_PATTERN}\z',
    rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_CELL_PATTERN})*\r?\z',
)
# The equivalent patterns for a comma-delimited token.
_CELL_QUOTE_PATTERNS = (
    rf'\A"{_QUOTED_CONTENT_PATTERN}\z',
    rf'\A{_QUOTED_CONTENT_PATTERN}"\z',
)


class Dialect(NamedTuple):
    """The CSV format of the files under one path. `codec` is the Python name of their encoding."""

    codec: str
    line_end: str
    multi_line: bool

    @property
    def switches(self) -> tuple[str, ...]:
        """Patterns for lines that open and close a quoted value; empty unless `multi_line`."""
        return _LINE_QUOTE_PATTERNS if self.multi_line else ()


class Start(NamedTuple):
    """Parser state at the start of a block: quote state, header number and latest record number.

    A header shares the number of the last record before its file.
    """

    is_inside: bool
    header: int
    latest: int


class UndecodableLineError(Exception):
    """The line at `index` in a batch cannot be decoded with the given encoding."""

    def __init__(self, index: int):
        super().__init__(index)
        self.index = index


def summarize_blocks(
    dialect: Dialect, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a `BLOCK_SUMMARY_SCHEMA` row per block with its final quote state and record count.

    Both are computed for each possible initial state: outside quotes, then inside. Only records
    that begin in the block are counted, and counting stops before the first undecodable line.
    """
    for file, block, chunks in _iter_blocks(dialect, batches):
        n_lines = 0
        is_decodable = True
        ends_inside = [False, True]
        n_records = [0, 0]
        try:
            for lines in chunks:
                n_lines += len(lines)
                transitions, is_non_empty = _find_quote_transitions(
                    lines, dialect.switches
                ), _is_non_empty(lines)
                for initial_state, was_inside in enumerate(ends_inside):
                    states = _compute_quote_states(was_inside, *transitions)
                    n_records[initial_state] += int((is_non_empty & ~states[:-1]).sum())
                    ends_inside[initial_state] = bool(states[-1])
        except UndecodableLineError as error:
            n_lines, is_decodable = n_lines + error.index, False
        yield _build_record_batch(
            BLOCK_SUMMARY_SCHEMA,
            [file],
            [block],
            [n_lines],
            [is_decodable],
            [ends_inside],
            [n_records],
        )


def records(
    dialect: Dialect,
    start_states: Mapping[tuple[str, int], Start],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse lines into numbered `RECORDS_SCHEMA` rows.

    A record that spans blocks yields one fragment per block in `piece`, with null `cells`.
    """
    for file, block, chunks in _iter_blocks(dialect, batches):
        start = start_states[file, block]
        next_number = start.latest + (not start.is_inside)
        for raw_records, is_complete in _assemble_records(
            dialect, start.is_inside, chunks
        ):
            numbers = np.arange(
                next_number, next_number := next_number + len(raw_records)
            )
            key_columns = (
                pa.repeat(value, len(raw_records)) for value in (file, block)
            )
            fragments = (
                pa.nulls(len(raw_records), pa.string()) if is_complete else raw_records
            )
            values = (
                cells(raw_records)
                if is_complete
                else pa.nulls(1, pa.list_(pa.string()))
            )
            yield _build_record_batch(
                RECORDS_SCHEMA,
                *key_columns,
                numbers,
                numbers == start.header,
                fragments,
                values,
            )


def with_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the merged fragments in `piece` and append `cells` to give `RECORDS_SCHEMA` rows."""
    return (
        _build_record_batch(RECORDS_SCHEMA, *batch.columns, cells(batch["piece"]))
        for batch in batches
    )


def parse_first_record(dialect: Dialect, lines: list[bytes]) -> list[str] | None:
    """Return the cells of the first record in a file's leading lines, or None if incomplete."""
    chunks = _decode_chunks(
        dialect, 0, (pa.array([line], pa.binary()) for line in lines)
    )
    complete_chunks = (
        chunk
        for chunk, is_complete in _assemble_records(dialect, False, chunks)
        if is_complete
    )
    return next(
        (cells(chunk)[0].as_py() or [] for chunk in complete_chunks if len(chunk)), None
    )


def cells(raw_records: pa.Array) -> pa.ListArray:
    """Split whole records into their values; one with broken quoting gives null."""
    ends_with_cr = pc.ends_with(raw_records, "\r")
    raw_records = pc.if_else(
        ends_with_cr, pc.utf8_slice_codeunits(raw_records, 0, -1), raw_records
    )
    is_valid = pc.match_substring_regex(raw_records, _RECORD_PATTERN)
    token_lists = pc.split_pattern(pc.if_else(is_valid, raw_records, ""), ",")
    tokens = token_lists.flatten()
    boundaries = np.flatnonzero(
        ~_compute_quote_states(
            False, *_find_quote_transitions(tokens, _CELL_QUOTE_PATTERNS)
        )
    )
    values = _join_parts([tokens], boundaries[1:], ",")
    is_quoted = pc.starts_with(values, '"')
    unquoted = pc.utf8_slice_codeunits(values.filter(is_quoted), 1, -1)
    values = pc.replace_with_mask(
        values, is_quoted, pc.replace_substring(unquoted, '""', '"')
    )
    offsets = boundaries.searchsorted(token_lists.offsets)
    return pa.ListArray.from_arrays(offsets, values, mask=pc.invert(is_valid))


def _build_record_batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), [field.split()[0] for field in schema.split(",")]
    )


def _iter_blocks(
    dialect: Dialect, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, int, Iterator[pa.Array]]]:
    """Group a partition's `file`, `block`, `line` rows by block, and decode the lines."""

    def iter_block_slices() -> Iterator[tuple]:
        for files, blocks, lines in (batch.columns for batch in batches if len(batch)):
            key_changes = (
                pc.not_equal(column[1:], column[:-1]) for column in (files, blocks)
            )
            boundaries = pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(lines)]):
                yield files[start].as_py(), blocks[start].as_py(), lines[start:stop]

    for (file, block), slices in groupby(iter_block_slices(), itemgetter(0, 1)):
        yield file, block, _decode_chunks(dialect, block, map(itemgetter(2), slices))


def _decode_chunks(
    dialect: Dialect, block: int, chunks: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    for index, raw_lines in enumerate(chunks):
        lines = _decode_lines(raw_lines, dialect.codec)
        if block == index == 0 and lines[0].as_py().startswith(BYTE_ORDER_MARK):
            lines = pa.concat_arrays([pc.utf8_slice_codeunits(lines[:1], 1), lines[1:]])
        yield lines


def _decode_lines(raw_lines: pa.Array, codec: str) -> pa.Array:
    if codec == "utf-8":
        try:
            return raw_lines.cast(pa.string())
        except pa.ArrowInvalid:
            pass
    lines = []
    try:
        for line in raw_lines.to_pylist():
            lines.append(line.decode(codec))
    except UnicodeDecodeError:
        raise UndecodableLineError(len(lines)) from None
    return pa.array(lines, pa.string())


def _find_quote_transitions(strings: pa.Array, patterns: Iterable[str]) -> np.ndarray:
    """Return two masks: strings that would leave a quoted value open, and that would close one."""
    transitions = np.zeros((2, len(strings)), bool)
    quoted_indices = pc.indices_nonzero(pc.match_substring(strings, '"'))
    for mask, pattern in zip(transitions, patterns):
        mask[quoted_indices.to_numpy()] = pc.match_substring_regex(
            strings.take(quoted_indices), pattern
        )
    return transitions


def _compute_quote_states(
    is_inside: bool, opens: np.ndarray, closes: np.ndarray
) -> np.ndarray:
    """Return whether the parser is inside quotes before each element and after the last one.

    An element in both `opens` and `closes` toggles the state. An element in only one resets the
    state to inside or outside, respectively.
    """
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & closes))
    is_reset = np.append(True, opens != closes)
    last_reset_index = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return (np.append(is_inside, opens) ^ toggle_parity)[
        last_reset_index
    ] ^ toggle_parity


def _is_non_empty(lines: pa.Array) -> np.ndarray:
    return np.asarray(pc.and_(pc.not_equal(lines, ""), pc.not_equal(lines, "\r")))


def _join_parts(
    parts: list[pa.Array], end_offsets: Iterable[int], separator: str
) -> pa.Array:
    groups = pa.ListArray.from_arrays(
        np.append(0, end_offsets), pa.concat_arrays(parts)
    )
    return pc.binary_join(groups, separator)


def _assemble_records(
    dialect: Dialect, is_inside: bool, chunks: Iterable[pa.Array]
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield a block's records in order as `(records, is_complete)` pairs, skipping empty lines."""
    buffer, is_continuation = [], is_inside
    for lines in chunks:
        states = _compute_quote_states(
            is_inside, *_find_quote_transitions(lines, dialect.switches)
        )
        is_inside = states[-1]
        boundaries = np.flatnonzero(~states[1:]) + 1
        if len(boundaries):
            end_offsets = sum(map(len, buffer)) + boundaries
            raw_records = _join_parts(
                [*buffer, lines[: boundaries[-1]]], end_offsets, dialect.line_end
            )
            if is_continuation:
                yield raw_records[:1], False
                raw_records = raw_records[1:]
                is_continuation = False
            yield raw_records.filter(_is_non_empty(raw_records)), True
            buffer, lines = [], lines[boundaries[-1] :]
        buffer.append(lines)
    if is_inside:
        yield _join_parts(buffer, [sum(map(len, buffer))], dialect.line_end), False
