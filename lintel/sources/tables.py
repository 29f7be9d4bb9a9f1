"""Read Parquet, CSV and Excel inputs, and write stage tables."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.errors import MissingColumnError, MissingInputError, UnreadableInputError
from lintel.sources import deliveries
from lintel.sources.large_csv import read_csv_chunks
from lintel.sources.schemas import InputSchema, conform_to_schema
from lintel.support.frames import union_by_name
from lintel.support.parallel import run_concurrently
from lintel.support.storage import checkpoint, exists, materialize, require_path

# RFC 4180 quoting: the double quote is the only escape character, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table. `description` names it in the error raised if it is missing or unreadable."""
    try:
        return spark.read.parquet(require_path(spark, path, description))
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(
            f"{description} at {path} cannot be read as Parquet"
        ) from error


def read_input(spark: SparkSession, path: str, schema: InputSchema) -> DataFrame:
    """Read a file or directory and conform it to `schema`. Formats are inferred from file extensions.

    CSV files and workbooks may be mixed and may have different headers. They are parsed like delivered files, except
    that an unusable file, or a record with more fields than its header, raises `UnreadableInputError` so that no row
    is dropped. They are materialized as Parquet because the jobs scan their inputs several times. Their empty fields
    are read as null.
    """
    require_path(spark, path, schema.name)
    has_csv = _has_files_with_extension(spark, path, ".csv")
    has_workbooks = _has_files_with_extension(spark, path, ".xlsx")
    if not (has_csv or has_workbooks):
        return conform_to_schema(read_parquet(spark, path, schema.name), schema)
    if _has_files_with_extension(spark, path, ".parquet"):
        raise UnreadableInputError(
            f"{schema.name} at {path} mixes Parquet with other formats"
        )
    file_dfs = []
    if has_csv:
        schema, csv_chunks_df = _load_csv_files(spark, path, schema)
        file_dfs.append(csv_chunks_df)
    if has_workbooks:
        files_df = deliveries.list_files(spark, path).withColumn(
            "file_name", F.lower("file_name")
        )
        file_dfs.append(
            files_df.filter(F.col("file_name").endswith(".xlsx")).drop("folder")
        )
    records_df = deliveries.parse_files(union_by_name(file_dfs), schema)
    if rejected := deliveries.get_rejected_records(records_df).first():
        error_class = (
            MissingColumnError
            if rejected.reason.startswith("missing columns")
            else UnreadableInputError
        )
        raise error_class(
            f"{schema.name} in {rejected.file_name} at {path} cannot be read: {rejected.reason}"
        )
    missing_columns = deliveries.find_columns_missing_from_all_files(
        records_df, schema.optional
    )
    return materialize(
        deliveries.to_typed_records(records_df, schema, origin=()).drop(
            *missing_columns
        )
    )


def read_first_existing_input(
    spark: SparkSession, paths: Sequence[str], schema: InputSchema
) -> DataFrame:
    """Read the first existing path in `paths` with `read_input`."""
    for path in paths:
        if exists(spark, path):
            return read_input(spark, path, schema)
    raise MissingInputError(
        f"no source of {schema.name} exists; looked for {', '.join(paths)}"
    )


def _has_files_with_extension(spark: SparkSession, path: str, extension: str) -> bool:
    return path.lower().endswith(extension) or exists(
        spark, f"{path}/*{{{extension},{extension.upper()}}}"
    )


def _load_csv_files(
    spark: SparkSession, path: str, schema: InputSchema
) -> tuple[InputSchema, DataFrame]:
    """Return the schema extended with any extra CSV columns, and a files DataFrame with one row per CSV chunk."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    headers_df, chunks_df = read_csv_chunks(
        lines_df.filter(~F.lower("_metadata.file_name").endswith(".xlsx"))
    )
    seen_names = {name.lower() for name in schema.types} | {""}
    extra_types = {}
    for (header,) in sorted(headers_df.select("header").distinct().collect()):
        for name in map(
            schema.column_for,
            deliveries.parse_csv_header(header.decode(errors="replace").encode()),
        ):
            if name.lower() not in seen_names:
                seen_names.add(name.lower())
                extra_types[name] = "string"
    files_df = chunks_df.selectExpr(
        "xxhash64(path, content) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "content AS file_bytes",
    )
    return (
        replace(
            schema,
            types={**schema.types, **extra_types},
            optional=(*schema.optional, *extra_types),
        ),
        files_df,
    )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at `path` as "parquet" or "csv" (with a header), and return it read back from storage."""
    writer = df.write.mode("overwrite")
    if file_format == "csv":
        writer.csv(path, lineSep="\n", **CSV_DIALECT)
    elif file_format == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown table format {file_format!r}")
    return read_table(df.sparkSession, path, df.schema, file_format)


def save_lookups(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write fitted lookup tables concurrently. Each is checkpointed first, as it may have been loaded from `folder`."""

    def save(name: str) -> None:
        write_table(checkpoint(tables[name]), f"{folder}/{name}")

    run_concurrently(spark, [partial(save, name) for name in tables])


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `write_table` losslessly, keeping empty strings distinct from nulls."""
    reader = spark.read.schema(schema)
    if file_format == "parquet":
        return reader.parquet(path)
    # An unquoted empty field is always read as null. A nullValue that never occurs preserves quoted empty strings.
    return reader.csv(
        path, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex, **CSV_DIALECT
    )
