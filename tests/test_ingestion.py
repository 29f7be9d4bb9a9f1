"""Tests for file ingestion. The files built here are synthetic, and some are deliberately corrupted."""

import csv
import datetime
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.plans import ingestion
from lintel.plans.workspace import Workspace
from lintel.queries import ingestion as queries
from lintel.sources.deliveries import (
    LARGE_FILE_BYTES,
    split_csv_into_chunks,
    parse_files,
)
from lintel.sources.schemas import LISTINGS, MARKET
from lintel.sources.workbook import CorruptWorkbookError, read_first_sheet
from tests.files import (
    SAMPLE_RECORD,
    cell,
    csv_file,
    make_files_df,
    workbook_file,
    make_workbook,
)
from tests.helpers import assert_same_rows, column, recorded_plans


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


def _rejects(workspace: Workspace, table: str) -> list[tuple]:
    rows = workspace.spark.read.parquet(
        workspace.table_path(f"{table}_rejects")
    ).collect()
    return sorted(
        (row.file_id, row.record_no, row.reason.partition(":")[0]) for row in rows
    )


def test_market_files_are_parsed_with_per_file_headers(spark, workspace):
    files_df = make_files_df(
        spark,
        (
            "a.csv",
            b"\xef\xbb\xbf\r\n STATE ,City,Price,House Size,Prev Sold Date,price\r\n"
            b'OH," E,""m\n",1e5,,2020-02-30,1',
        ),
        (
            "b.csv",
            b"house_sqft,price,city,state,zip,sold_date\n"
            b'900,12d,"",Ohio,00501,2020-02-03\n\n800\n1,2,3,4,5,6,7\n',
        ),
        ("c.csv", b"state,city,price\nOH,Elm,1\n"),
        ("d.csv", "state,city,price,house_sqft\nOH,Elm,1,1\n".encode("utf-16")),
        ("e.csv", b""),
        ("f.csv", b"state,city,price,house_sqft\n"),
    )
    market_df = ingestion.ingest_market(workspace, files_df)
    rows = market_df.select(
        "file_id", "city", "zip", "price", "house_sqft", "sold_date"
    ).collect()
    assert Counter(map(tuple, rows)) == {
        (1, ' E,"m\n', None, 100_000.0, None, None): 1,
        (2, None, "00501", None, 900.0, datetime.date(2020, 2, 3)): 1,
        (2, None, None, None, 800.0, None): 1,
    }
    assert _rejects(workspace, "market") == [
        (2, 3, "more fields than the header"),
        (3, 0, "missing columns"),
        (4, 0, "not valid UTF-8"),
        (5, 0, "empty file"),
    ]


def test_status_filter_applies_only_to_files_with_status_column(spark, workspace):
    files_df = make_files_df(
        spark,
        (
            "a.csv",
            b"state,city,price,house_size\nOH,Elm,100000,1000\nOH, ,100000,500\n",
        ),
        (
            "b.csv",
            b"state,city,price,house_size,status\nOhio,ELM,600000,3000,Active\nOH,Elm,100000,9000,\n",
        ),
    )
    assert sorted(
        map(tuple, ingestion.city_stats_from_files(workspace, files_df).collect())
    ) == [
        ("OH", "", 500, 500, 500, 0, 200, 1),
        ("OH", "elm", 2000, 1500, 2500, 1000, 150, 2),
    ]


def test_workbook_and_csv_in_folder_produce_same_listings(workspace, tmp_path):
    records = [
        SAMPLE_RECORD | {"listing_remarks": ' "Big" \\ <b>\n🏠 ' + "x" * 200_000},
        SAMPLE_RECORD | {"beds": "n/a", "zip": 501},
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/homes.csv").write_bytes(csv_file(*records))
    (tmp_path / "files/homes.xlsx").write_bytes(workbook_file(*records))
    from_csv = (
        ingestion.ingest_listings(workspace, str(tmp_path / "files"), ".csv")
        .drop("file_id")
        .toArrow()
    )
    from_workbook = ingestion.ingest_listings(
        workspace, str(tmp_path / "files"), ".xlsx"
    ).drop("file_id")
    assert_same_rows(from_workbook, from_csv)
    assert column(from_workbook, "listing_remarks", "zip") == [
        records[0]["listing_remarks"],
        None,
    ]
    assert column(from_workbook, "beds", "zip") == [3, None]
    assert column(from_workbook, "is_new_construction") == [1, 1]


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(st.text('a,"\r\n é', max_size=30), st.integers(1, 3))
def test_csv_chunking_preserves_records(text, chunk_size):
    def parse_records(content: bytes) -> list[list[str]]:
        return list(
            filter(
                None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            )
        )

    expected = parse_records(text.encode())
    reassembled = []
    for chunk, record_offset in split_csv_into_chunks(text.encode(), chunk_size):
        assert (
            record_offset == len(reassembled)
            and parse_records(chunk)[:1] == expected[:1]
        )
        reassembled += parse_records(chunk)[1:]
    assert reassembled == expected[1:]


def test_large_file_is_split_across_tasks(spark):
    lines = [f'OH,"{i}\n{i**4:x}",{i},{i * 7919 % 10007}' for i in range(1, 150_001)]
    content = "\r\n".join(["state,city,price,house_size", *lines]).encode()
    assert len(content) > LARGE_FILE_BYTES
    records_df = parse_files(
        make_files_df(spark, ("a.csv", content), ("b.csv", content + b"\xff")), MARKET
    )
    result_df = records_df.selectExpr(
        "file_id",
        "record_no",
        "reason",
        "get(fields, 4) price",
        "spark_partition_id() task",
    )
    valid, rejected = (
        rows
        for _, rows in result_df.toArrow()
        .to_pandas()
        .sort_values("record_no")
        .groupby("file_id")
    )
    assert (
        valid.record_no.tolist() == list(range(150_001))
        and (valid.price == valid.record_no.astype(str))[1:].all()
    )
    assert valid.task.nunique() > 1 and rejected.reason.tolist() == ["not valid UTF-8"]


def test_read_first_sheet_parses_all_cell_types():
    shared_strings = "<si><r><t> rich </t></r><r><rPr><b/></rPr><t>text_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    row = (
        '<c r="A1" t="s"><v>0</v></c><c r="C1" t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c><v>2.7706E4</v></c>'
        f'<c><v>1.5</v></c><c t="str"><f>A1</f><v>1.0</v></c>{cell("far", "AB1")}'
    )
    expected = [
        " rich text\r",
        None,
        "true",
        None,
        "27706",
        "1.5",
        "1.0",
        *[None] * 20,
        "far",
    ]
    assert read_first_sheet(make_workbook([row, ""], shared_strings)) == [expected, []]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_corrupted_workbooks_raise_only_corrupt_workbook_error(data):
    content = bytearray(workbook_file(SAMPLE_RECORD))
    for _ in range(data.draw(st.integers(1, 4))):
        content[data.draw(st.integers(0, len(content) - 1))] = data.draw(
            st.integers(0, 255)
        )
    try:
        assert len(read_first_sheet(bytes(content))) == 2
    except CorruptWorkbookError:
        pass


def test_each_delivery_loads_only_its_preferred_source(spark, workspace):
    one_row_csv = csv_file(SAMPLE_RECORD)
    two_row_csv = csv_file(SAMPLE_RECORD, SAMPLE_RECORD)
    files_df = make_files_df(
        spark,
        ("a/listings.csv", one_row_csv),
        ("a/listings_enriched.xlsx", workbook_file(SAMPLE_RECORD)[:300]),
        ("b/listings.xlsx", workbook_file(SAMPLE_RECORD)),
        ("b/listings.csv", one_row_csv),
        ("b/listings.csv", two_row_csv),
        ("c/Listings.csv", one_row_csv),
        ("d/listings.csv", one_row_csv.splitlines()[0]),
        (
            "e/listings.xlsx",
            workbook_file(
                SAMPLE_RECORD,
                dict.fromkeys(SAMPLE_RECORD),
                SAMPLE_RECORD | {"year_built": 1990},
            ),
        ),
    )
    for _ in range(2):
        outcomes_df = ingestion.load_deliveries(workspace, files_df)
    assert sorted(map(tuple, outcomes_df.collect())) == [
        ("a", 2, "listings_enriched.xlsx", "rejected", 0),
        ("b", 5, "listings.csv", "loaded", 2),
        ("c", None, None, "no_source", 0),
        ("d", 7, "listings.csv", "loaded", 0),
        ("e", 8, "listings.xlsx", "loaded", 2),
    ]
    assert column(spark.read.parquet(workspace.table_path("listings")), "file_id") == [
        5,
        5,
        8,
        8,
    ]
    assert _rejects(workspace, "listings") == [(2, 0, "damaged workbook")]


def test_empty_file_in_folder_is_rejected_not_skipped(workspace, tmp_path):
    for folder, content in (("june 1%", b""), ("june 2é+", csv_file(SAMPLE_RECORD))):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "listings.csv").write_bytes(content)
        (tmp_path / "in" / folder / "listings.xlsx").write_bytes(
            workbook_file(SAMPLE_RECORD)
        )
    outcomes_df = ingestion.load_deliveries(workspace, str(tmp_path / "in"))
    assert column(outcomes_df, "outcome") == ["rejected", "loaded"] and column(
        outcomes_df, "n_rows"
    ) == [0, 1]


@pytest.mark.parametrize(
    ("query", "table", "layout"),
    [
        (queries.ingest_market_csv, "market_files", MARKET),
        (queries.ingest_listing_csv, "listing_files", LISTINGS),
    ],
)
def test_csv_ingestion_matches_stdlib_reader(spark, tables, query, table, layout):
    expected = Counter()
    for file in pq.read_table(f"{tables}/{table}.parquet").to_pylist():
        text = file["file_bytes"].decode("utf-8-sig", errors="replace")
        if file["file_name"].endswith(".csv") and "\ufffd" not in text:
            reader = csv.DictReader(io.StringIO(text.lstrip("\r\n"), newline=""))
            reader.fieldnames = [
                layout.column_for(name) for name in reader.fieldnames or []
            ]
            if set(layout.required) <= set(reader.fieldnames):
                expected.update(
                    (file["file_id"], row["city"] or None)
                    for row in reader
                    if None not in row
                )
    assert (
        Counter(map(tuple, query(spark, tables).select("file_id", "city").collect()))
        == expected
    )


def test_delivery_row_counts_match_ingested_rows(spark, tables):
    listings_df = queries.ingest_listing_csv(spark, tables).union(
        queries.ingest_listing_workbooks(spark, tables)
    )
    row_counts = dict(listings_df.groupBy("file_id").count().collect())
    for delivery in queries.load_listing_deliveries(spark, tables).collect():
        assert delivery.n_rows == row_counts.get(delivery.file_id, 0)


def test_file_bytes_column_is_scanned_once(spark, small_tables):
    with recorded_plans(spark) as plans:
        queries.ingest_market_csv(spark, small_tables).collect()
    assert sum(len(re.findall("ReadSchema: .*file_bytes", plan)) for plan in plans) == 1


def test_enrich_deliveries_keeps_all_records_and_ignores_source_statistics(
    spark, workspace
):
    duplicate = SAMPLE_RECORD | {"city": " ELM ", "median_sqft": 1}
    listing_files_df = make_files_df(
        spark,
        (
            "a/listings.csv",
            csv_file(
                duplicate,
                duplicate,
                duplicate | {"listing_id": "", "city": "Oak", "price_value": -1},
            ),
        ),
        ("b/listings.xlsx", workbook_file(SAMPLE_RECORD | {"state": "TX"})),
        ("c/notes.txt", b"nothing"),
    )
    market_files_df = make_files_df(
        spark,
        (
            "one.csv",
            b'state,city,price,house_size,note\nOH,Elm,200000,1000,"a\nb"\nOH,Elm,200000,9000,x,too long',
        ),
        (
            "two.csv",
            b"state,city,price,house_size,status\nOH,Ash,200000,2000,active\nOH,Ash,200000,9000,sold",
        ),
    )
    enriched_df = ingestion.enrich_deliveries(
        workspace, listing_files_df, market_files_df
    )
    assert sorted(
        enriched_df.select(
            "folder", "sqft_join_level", "listing_id", "median_sqft"
        ).collect()
    ) == [
        ("a", "city", 7, 1000),
        ("a", "city", 7, 1000),
        ("a", "state", None, 1500),
        ("b", "global_fallback", 7, 1000),
    ]
    assert _rejects(workspace, "market") == [(1, 2, "more fields than the header")]
    assert workspace.is_complete(workspace.report_path("enrichment_coverage"))


def test_loaded_rows_of_each_folder_are_enriched_with_pooled_statistics(
    spark, small_tables
):
    enriched_df = queries.enrich_deliveries(spark, small_tables)
    assert enriched_df.schema.simpleString() == (
        "struct<folder:string,file_id:bigint,listing_id:bigint,price_value:double,city:string,state:string,"
        "median_sqft:double,p25_sqft:double,p75_sqft:double,sqft_range:double,median_ppsqft:double,market_n:double,"
        "sqft_join_level:string>"
    )
    loaded_df = (
        queries.load_listing_deliveries(spark, small_tables)
        .where("n_rows > 0")
        .select("folder", "n_rows")
    )
    assert dict(enriched_df.groupBy("folder").count().collect()) == dict(
        loaded_df.collect()
    )
    city_stats_df = queries.market_files_to_city_stats(spark, small_tables)
    assert city_stats_df.schema.simpleString() == (
        "struct<state_abbr:string,city_norm:string,median_sqft:double,p25_sqft:double,p75_sqft:double,"
        "sqft_range:double,median_ppsqft:double,market_n:bigint>"
    )
    stats_by_city = {row[:2]: row[2:] for row in city_stats_df.collect()}
    matched = enriched_df.where("sqft_join_level = 'city'").collect()
    assert len(stats_by_city) == city_stats_df.count() and matched
    assert all(
        row[6:12] == stats_by_city[row.state, row.city.strip().lower()]
        for row in matched
    )
