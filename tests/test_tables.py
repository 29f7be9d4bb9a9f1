import codecs
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lintel.errors import MissingColumnError, MissingInputError, UnreadableInputError
from lintel.operators.cleaning import clean_listings
from lintel.plans.preparation import read_listings
from lintel.sources.large_csv import read_csv_chunks
from lintel.sources.replaceable import ReplaceableTable
from lintel.sources.schemas import LISTINGS, MARKET, conform_to_schema
from lintel.sources.tables import read_input, write_table
from lintel.support.frames import create_small_df
from tests.files import SAMPLE_RECORD, csv_file, workbook_file
from tests.helpers import column, listings


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_stage_tables_round_trip_special_characters(spark, tmp_path, file_format):
    # Synthetic strings built from characters that CSV writers and readers tend to mangle.
    rng, fragments = random.Random(1), [
        *',"\\\n\r \t#é🏠\x00\ufeff0a',
        '""',
        "\r\n",
        "null",
    ]
    texts = [
        "",
        None,
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(3000)),
    ]
    rows = [
        (text, row_id, rng.random() * 10 ** rng.randint(-9, 12), text)
        for row_id, text in enumerate(texts)
    ]
    path = str(tmp_path / "table")
    write_table(spark.range(50, numPartitions=9), path, file_format)
    stored_df = write_table(
        create_small_df(spark, rows, "first string, id int, x double, last string"),
        path,
        file_format,
    )
    assert sorted(map(tuple, stored_df.collect()), key=lambda row: row[1]) == rows


def test_reads_highest_priority_source_in_directory(spark, tmp_path):
    file_builders = {
        "listings.xlsx": workbook_file,
        "listings.csv": csv_file,
        "listings_enriched.xlsx": workbook_file,
    }
    for name, build_file in file_builders.items():
        (tmp_path / name).write_bytes(
            build_file(SAMPLE_RECORD | {"listing_remarks": f'from\n"{name}"'})
        )
        [row] = read_listings(spark, str(tmp_path)).collect()
        assert (row.listing_remarks, row.zip, row.beds, len(row)) == (
            f'from\n"{name}"',
            "04321",
            3,
            len(SAMPLE_RECORD),
        )


def test_portal_exports_get_ids_and_canonical_column_names(spark, tmp_path):
    column_aliases = {
        "lot_size_value": "lotSize_value",
        "listing_remarks": "listingRemarks",
    }
    record = {
        column_aliases.get(name, name): value
        for name, value in SAMPLE_RECORD.items()
        if name != "listing_id"
    }
    (tmp_path / "export.csv").write_bytes(
        csv_file(record | {"agent.name": "A"}, record | {"agent.name": "B"})
    )
    listings_df = clean_listings(read_listings(spark, str(tmp_path / "export.csv")))
    assert column(listings_df, "listing_id") == [0, 1] and column(
        listings_df, "agent.name"
    ) == ["A", "B"]


def test_bom_is_stripped_from_csv_header(spark, tmp_path):
    (tmp_path / "marked.csv").write_bytes(codecs.BOM_UTF8 + csv_file(SAMPLE_RECORD))
    assert column(read_listings(spark, str(tmp_path / "marked.csv")), "listing_id") == [
        SAMPLE_RECORD["listing_id"]
    ]


def test_market_csv_headers_are_normalized(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        " STATE ,City,Price,House Size\nOhio,Elm,$5,900\n"
    )
    [row] = read_input(spark, str(tmp_path), MARKET).collect()
    assert row.asDict() == {
        "state": "Ohio",
        "city": "Elm",
        "price": None,
        "house_sqft": 900,
    }


@pytest.mark.parametrize(
    ("name", "error"),
    [
        ("x.parquet", UnreadableInputError),
        ("x.xlsx", UnreadableInputError),
        ("x.csv", MissingColumnError),
    ],
)
def test_missing_or_invalid_inputs_raise_clear_errors(spark, tmp_path, name, error):
    with pytest.raises(MissingInputError, match=name):
        read_listings(spark, str(tmp_path / name))
    (tmp_path / name).write_text("not,a\ntable,at all")
    with pytest.raises(error, match="listings"):
        read_listings(spark, str(tmp_path / name))


def test_validation_skips_missing_optional_columns(spark):
    listings_df = listings(spark, {"zip": None, "full_baths": None})
    assert clean_listings(listings_df).count() == 0
    assert clean_listings(listings_df.drop("zip", "full_baths", "is_hot")).count() == 1
    with pytest.raises(MissingColumnError, match="latitude"):
        clean_listings(listings_df.drop("latitude"))


def test_numeric_and_boolean_flags_are_parsed(spark):
    listings_df = listings(spark, {}).drop("is_hot", "is_new_construction")
    [row] = clean_listings(
        conform_to_schema(
            listings_df.selectExpr("*", "1D is_hot", "true is_new_construction"),
            LISTINGS,
        )
    ).collect()
    assert (row.is_hot, row.is_new_construction) == (1, 1)


def test_replaceable_table_preserves_data_after_failed_overwrite(spark, tmp_path):
    table = ReplaceableTable(spark, str(tmp_path / "table"), "numbers")
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(3))
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            table.read().selectExpr("if(id = 4, raise_error('lost'), id) AS id")
        )
    assert column(table.read(), "id") == [2, 3, 4]
    assert column(table.replace(table.read().selectExpr("-id AS id")), "id") == [
        -4,
        -3,
        -2,
    ]


def test_quoted_newline_does_not_split_market_record(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        'state,note,city,price,house_size\nOH,"a\nb",Elm,200000,1000\n'
    )
    [row] = read_input(spark, str(tmp_path), MARKET).collect()
    assert (row.state, row.note, row.city, row.price) == ("OH", "a\nb", "Elm", 200_000)
    (tmp_path / "other.csv").write_text("state,city,price,house_size\nOH,Elm,1,2,3\n")
    with pytest.raises(
        UnreadableInputError, match="other.csv.*more fields than the header"
    ):
        read_input(spark, str(tmp_path), MARKET)


def test_reads_all_rows_from_mixed_csv_and_xlsx_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        csv_file(SAMPLE_RECORD | {"listing_id": 1}, SAMPLE_RECORD | {"listing_id": 2})
    )
    (tmp_path / "b.xlsx").write_bytes(workbook_file(SAMPLE_RECORD | {"listing_id": 3}))
    assert column(read_listings(spark, str(tmp_path)), "listing_id") == [1, 2, 3]
    (tmp_path / "c.parquet").touch()
    with pytest.raises(UnreadableInputError, match="mixes Parquet"):
        read_listings(spark, str(tmp_path))


def test_large_csv_is_split_and_parsed_in_parallel(spark, tmp_path, setting):
    # Synthetic remarks full of quotes and newlines; one spans several input splits.
    rng = random.Random(2)
    fragments = ['"', '""', "\n", "\r\n", "\r", ",", '",', ',"', "é", "words "]
    remarks = [
        "".join(rng.choices(fragments, k=20_000 if i == 150 else rng.randint(1, 40)))
        for i in range(600)
    ]
    content = csv_file(
        *(
            SAMPLE_RECORD | {"listing_id": i, "listing_remarks": text}
            for i, text in enumerate(remarks)
        )
    )
    (tmp_path / "large.csv").write_bytes(
        b"\r\n" + content.replace(b",Elm,", b',5" Elm,').removesuffix(b"\r\n")
    )
    with setting("spark.sql.files.maxPartitionBytes", 8000):
        lines_df = spark.read.text(str(tmp_path), lineSep="\n")
        assert (
            lines_df.rdd.getNumPartitions() > 10
            and read_csv_chunks(lines_df)[1].count() > 10
        )
        listings_df = read_listings(spark, str(tmp_path / "large.csv"))
    assert column(listings_df, "listing_remarks") == remarks and set(
        column(listings_df, "city")
    ) == {'5" Elm'}
