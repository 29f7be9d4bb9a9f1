"""Ingest delivered CSV files and Excel workbooks whose headers differ from file to file.

Spark's CSV reader applies one header to all files and cannot report which file was invalid. Instead, files are loaded
as rows of a distributed DataFrame (`file_id`, `file_name`, `file_bytes`). Tasks only parse each file into string
fields; casting and all downstream steps are Spark expressions. Very large CSV files are first split into chunks at
record boundaries to avoid straggler tasks.
"""

import csv
import io
import re
import sys
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lintel.functions.literals import sql_name
from lintel.sources.schemas import InputSchema, conform_to_schema
from lintel.sources.workbook import CorruptWorkbookError, read_first_sheet
from lintel.support.parallel import repartition_if_small
from lintel.support.storage import materialize, require_path

Fields = list[str | None]
RecordParser = Callable[[bytes], Iterator[Fields]]

# Accepted file names for a delivery's listings, in priority order.
LISTING_SOURCES = ("listings_enriched.xlsx", "listings.csv", "listings.xlsx")

LARGE_FILE_BYTES = 4 * 1024 * 1024
RECORDS_PER_BATCH = 4096

# Match one CSV record and any preceding blank lines, to find the record boundary without parsing its fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?[^,\r\n]*+'
_RECORD_PATTERN = rf"[\r\n]*+(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# A row with a non-null `piece` holds an unparsed chunk of a large file; `record_no` is the chunk's record offset.
_RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "reason": pa.string(),
        "fields": pa.list_(pa.string()),
        "absent": pa.list_(pa.string()),
        "piece": pa.binary(),
    }
)


def _get_scan_paths(scan_df: DataFrame) -> DataFrame:
    """Return the paths in a scan's file index without loading them into Python or embedding them in a query plan."""
    spark = scan_df.sparkSession
    collections = scan_df.sparkSession._jvm.scala.collection
    input_files = collections.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        collections.JavaConverters.seqAsJavaList(input_files)
    ).rdd()
    paths_jdf = spark._jsparkSession.createDataset(
        paths_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(paths_jdf, spark).selectExpr(
        "url_decode(replace(replace(value, ':///', ':/'), '+', '%2B')) AS path"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load the files at a path, one row per file, using a hash of each file's path as its ID."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scan_df = reader.load(require_path(spark, folder, "delivered files")).select(
        "path", "content"
    )
    # The scan skips zero-byte files. Add them back so they are rejected rather than silently ignored.
    empty_files_df = _get_scan_paths(scan_df).join(scan_df, "path", "anti")
    return scan_df.union(empty_files_df.withColumn("content", F.lit(b""))).select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"(.*)/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def _parse_csv_rows(content: bytes) -> Iterator[Fields]:
    csv.field_size_limit(sys.maxsize)
    return filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )


def parse_csv_header(content: bytes) -> Fields:
    """Return the fields of a CSV file's first record."""
    return next(_parse_csv_rows(content), [])


def _parse_sheet_rows(content: bytes) -> Iterator[Fields]:
    header, *data_rows = read_first_sheet(content) or [[]]
    return iter([header, *(cells[: len(header)] for cells in data_rows if any(cells))])


def _parse_file_records(
    content: bytes, parser: RecordParser, schema: InputSchema
) -> Iterator[tuple]:
    """Yield (record_no, reason, fields, absent), starting with record 0 for the file-level status."""
    try:
        rows = parser(content)
    except UnicodeDecodeError:
        yield 0, "not valid UTF-8", None, None
        return
    except CorruptWorkbookError as exc:
        yield 0, f"damaged workbook: {exc}", None, None
        return

    header = [schema.column_for(name or "") for name in next(rows, [])]
    missing_columns = [name for name in schema.types if name not in header]
    if missing_required := [
        name for name in schema.required if name in missing_columns
    ]:
        yield 0, (
            f"missing columns: {', '.join(missing_required)}"
            if header
            else "empty file"
        ), header, missing_columns
        return

    yield 0, None, header, missing_columns
    column_indices = [
        header.index(name) if name in header else len(header) for name in schema.types
    ]
    for record_no, fields in enumerate(rows, start=1):
        if len(fields) > len(header):
            yield record_no, "more fields than the header", fields, missing_columns
        else:
            yield record_no, None, [
                fields[i] or None if i < len(fields) else None for i in column_indices
            ], missing_columns


def split_csv_into_chunks(
    content: bytes, records_per_chunk: int = RECORDS_PER_BATCH
) -> Iterator[tuple[bytes, int]]:
    """Split a CSV file into chunks that each repeat the header, yielding (chunk, record offset)."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = ""
    header = re.match(_RECORD_PATTERN, text)
    chunk_pattern = re.compile(f"(?:{_RECORD_PATTERN}){{1,{records_per_chunk}}}+")
    if header is None or not chunk_pattern.match(text, header.end()):
        yield content, 0
        return
    for chunk_index, chunk in enumerate(chunk_pattern.finditer(text, header.end())):
        yield (header[0] + chunk[0]).encode(
            "utf-8-sig"
        ), chunk_index * records_per_chunk


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        yield from ([value.as_py() for value in row] for row in zip(*batch.columns))


def _to_record_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for record in records:
        buffer.append(record)
        if len(buffer) == RECORDS_PER_BATCH or record[-1] is not None:
            yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)
            buffer = []
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_SCHEMA)


def parse_files(
    files_df: DataFrame, schema: InputSchema, workbooks: bool = True
) -> DataFrame:
    """Parse files into a materialized DataFrame with one row per file (`record_no` 0) and one per record.

    Rejected rows have a `reason`. A valid record's `fields` follow the schema's column order, and `absent` lists the
    columns missing from its file. Files named *.xlsx are read as workbooks unless `workbooks` is False; all others are
    read as CSV. A single scan parses small files and chunks large ones; the chunks are then repartitioned and parsed.
    """

    def parse_partition(
        batches: Iterator[pa.RecordBatch], allow_chunking: bool
    ) -> Iterator[tuple]:
        for file_id, file_name, content, record_offset in _iter_batch_rows(batches):
            is_workbook = workbooks and file_name.endswith(".xlsx")
            if allow_chunking and not is_workbook and len(content) > LARGE_FILE_BYTES:
                yield from (
                    (file_id, file_name, offset, None, None, None, chunk)
                    for chunk, offset in split_csv_into_chunks(content)
                )
                continue
            for record_no, *record in _parse_file_records(
                content, _parse_sheet_rows if is_workbook else _parse_csv_rows, schema
            ):
                if record_no or not record_offset:
                    yield file_id, file_name, record_offset + record_no, *record, None

    def parse_contents(contents_df: DataFrame, allow_chunking: bool) -> DataFrame:
        output_schema = from_arrow_schema(_RECORD_SCHEMA)
        return materialize(
            contents_df.mapInArrow(
                lambda batches: _to_record_batches(
                    parse_partition(batches, allow_chunking)
                ),
                output_schema,
            )
        )

    parsed_df = parse_contents(
        repartition_if_small(
            files_df.select("file_id", "file_name", "file_bytes", F.lit(0)), "file_id"
        ),
        allow_chunking=True,
    )
    chunks_df = parsed_df.where("piece IS NOT NULL").select(
        "file_id", "file_name", "piece", "record_no"
    )
    if not chunks_df.isEmpty():
        parsed_df = parsed_df.where("piece IS NULL").union(
            parse_contents(
                chunks_df.repartition("file_id", "record_no"), allow_chunking=False
            )
        )
    return parsed_df.drop("piece")


def to_typed_records(
    records_df: DataFrame,
    schema: InputSchema,
    origin: Collection[str] = ("file_id", "absent"),
) -> DataFrame:
    """Return the valid records conformed to the schema, preceded by the provenance columns in `origin`."""
    field_exprs = [
        f"fields[{i}] AS {sql_name(name)}" for i, name in enumerate(schema.types)
    ]
    return conform_to_schema(
        records_df.where("record_no > 0 AND reason IS NULL").selectExpr(
            *origin, *field_exprs
        ),
        schema,
    )


def find_columns_missing_from_all_files(
    records_df: DataFrame, columns: Collection[str]
) -> list[str]:
    """Return the names in `columns` that are missing from every valid file."""
    headers_df = records_df.where("record_no = 0 AND reason IS NULL")
    [(presence_flags,)] = headers_df.agg(
        F.array(*(F.bool_or(~F.array_contains("absent", name)) for name in columns))
    ).collect()
    return [name for name, is_present in zip(columns, presence_flags) if not is_present]


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected files and records with their rejection reason and raw fields."""
    return records_df.where("reason IS NOT NULL").drop("absent")


def select_preferred_sources(files_df: DataFrame) -> DataFrame:
    """Return the ID and name of each folder's highest-priority listings file, or nulls. Reads no file contents."""
    priority = F.array_position(
        F.lit(list(reversed(LISTING_SOURCES))), F.col("file_name")
    )
    preferred_source = F.max(
        F.when(priority > 0, F.struct(priority, "file_id", "file_name"))
    )
    return (
        files_df.groupBy("folder")
        .agg(preferred_source.alias("best"))
        .select("folder", "best.file_id", "best.file_name")
    )


def summarize_delivery_outcomes(
    sources_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Return the outcome (loaded, rejected or no_source) and row count per folder from `select_preferred_sources`."""
    file_outcomes_df = records_df.groupBy("file_id").agg(
        F.expr(
            "if(bool_or(record_no = 0 AND reason IS NULL), 'loaded', 'rejected')"
        ).alias("outcome"),
        F.expr("count_if(record_no > 0 AND reason IS NULL)").alias("n_rows"),
    )
    # Folders without a source all have a null join key, so handle them outside the join to avoid partition skew.
    no_source_df = sources_df.where("file_id IS NULL").selectExpr(
        "*", "'no_source' AS outcome", "0L AS n_rows"
    )
    return no_source_df.unionByName(sources_df.join(file_outcomes_df, "file_id"))
