"""Split CSV files of any size into record-aligned chunks in parallel, even when quoted fields contain newlines.

Spark splits text files at line boundaries, so a task cannot tell whether its first line starts inside quotes. A first
pass computes each split's final quote state for both possible initial states. A prefix scan over those results gives
each split's actual initial state, and a second pass then chunks at record boundaries. Only records that span splits
are shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.operators.lookup import LookupTable
from lintel.support.storage import materialize

CHUNK_BYTES = 1024 * 1024

_QUOTE_STATE_SCHEMA = (
    "path string, split long, ends_inside array<boolean>, header binary"
)
_CHUNK_SCHEMA = "path string, place array<long>, content binary, continues boolean, is_fragment boolean"

_CLOSED_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+'
_CLOSED_LINE = re.compile(rb"%b(?:[,\r]%b)*+" % (_CLOSED_FIELD, _CLOSED_FIELD))
_FIRST_RECORD = re.compile(rb'[\r\n]*+(?:(?:"(?:[^"]++|"")*+"?)?[^,\r\n]*+,?)*+')


def _ends_inside_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    if b'"' not in line:
        return starts_in_quotes
    return not _CLOSED_LINE.fullmatch(b'"' + line if starts_in_quotes else line)


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield (key, lines) for each split. The last column holds the line and the other columns form the key."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    for key, group in groupby(rows, lambda row: row[:-1]):
        yield key, (row[-1] for row in group)


def _scan_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state for both initial states, plus the header for a file's first split."""
    for (path, split), lines in _group_lines_by_split(batches):
        state_if_unquoted = False
        state_if_quoted = True
        header_lines = []
        header_done = split > 0
        for line in lines:
            state_if_unquoted = _ends_inside_quotes(line, state_if_unquoted)
            state_if_quoted = _ends_inside_quotes(line, state_if_quoted)
            if not header_done:
                header_lines.append(line)
                header_done = not state_if_unquoted and bool(line.strip(b"\r"))
        header = _FIRST_RECORD.match(b"\n".join(header_lines))[0]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "path": path,
                    "split": split,
                    "ends_inside": [state_if_unquoted, state_if_quoted],
                    "header": header,
                }
            ]
        )


def chunk_at_record_boundaries(
    lines: Iterable[bytes], in_quotes: bool, chunk_size: int
) -> Iterator[tuple[bytes, bool, bool]]:
    """Yield (chunk, starts_in_quotes, ends_in_quotes) for chunks of about `chunk_size` bytes.

    Only record fragments start or end inside quotes.
    """
    chunk = bytearray()
    partial_record = bytearray()
    starts_in_quotes = in_quotes
    for line in lines:
        partial_record += line + b"\n"
        if not (in_quotes := _ends_inside_quotes(line, in_quotes)):
            chunk += partial_record
            partial_record.clear()
            if starts_in_quotes or len(chunk) >= chunk_size:
                yield bytes(chunk), starts_in_quotes, False
                chunk, starts_in_quotes = bytearray(), False
    if chunk:
        yield bytes(chunk), False, False
    if partial_record:
        yield bytes(partial_record), starts_in_quotes, True


def _chunk_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, split, starts_in_quotes), lines in _group_lines_by_split(batches):
        for chunk_index, (content, is_continuation, ends_in_quotes) in enumerate(
            chunk_at_record_boundaries(lines, starts_in_quotes, CHUNK_BYTES)
        ):
            chunk = {
                "path": path,
                "place": [split, chunk_index],
                "content": content,
                "continues": is_continuation,
            }
            yield pa.RecordBatch.from_pylist(
                [chunk | {"is_fragment": is_continuation or ends_in_quotes}]
            )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits from their fragments."""
    record_id = F.count_if(~F.col("continues")).over(
        Window.partitionBy("path").orderBy("place")
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("place", "content")))
    content = F.aggregate(
        sorted_fragments["content"],
        F.lit(b""),
        lambda acc, fragment: F.concat(acc, fragment),
    )
    grouped = fragments_df.withColumn("record", record_id).groupBy("path", "record")
    return grouped.agg(F.min("place").alias("place"), content.alias("content")).drop(
        "record"
    )


def read_csv_chunks(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the headers (`path`, `header`) and chunks (`path`, `content`) from a text scan of CSV files.

    Each chunk is a standalone CSV that starts with its source file's header.
    """
    lines_df = text_df.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    lines_df = lines_df.toDF("path", "split", "line")
    end_states_df = materialize(
        lines_df.mapInArrow(_scan_quote_states, _QUOTE_STATE_SCHEMA)
    )

    def append_next_state(states, split):
        return F.array_append(
            states, split["ends_inside"][F.element_at(states, -1).cast("int")]
        )

    file_splits_df = end_states_df.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("split", "ends_inside"))).alias("splits")
    )
    states = F.aggregate(
        "splits", F.expr("CAST(array(false) AS array<boolean>)"), append_next_state
    ).alias("starts_inside")
    start_states_df = file_splits_df.select(
        "path", F.inline(F.arrays_zip(F.col("splits.split").alias("split"), states))
    )
    # Broadcast the start states (one small row per split). A shuffle join would not preserve line order.
    lines_with_state_df = lines_df.join(
        F.broadcast(start_states_df), ["path", "split"]
    ).select("path", "split", "starts_inside", "line")
    chunks_df = materialize(
        lines_with_state_df.mapInArrow(_chunk_splits, _CHUNK_SCHEMA)
    )

    headers_df = end_states_df.filter("split = 0").select("path", "header")
    reassembled_df = _merge_fragments(chunks_df.filter("is_fragment"))
    complete_chunks_df = (
        chunks_df.filter("NOT is_fragment")
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )
    content = F.expr(
        "if(place = array(0L, 0L), content, concat(header, X'0A', content)) AS content"
    )
    return headers_df, LookupTable.stored(headers_df, ["path"]).join(
        complete_chunks_df
    ).select("path", content)
