"""Helpers for building CSV and Excel input files with synthetic test data."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from lintel.support.frames import create_small_df
from tests.helpers import SAMPLE_HOME

SAMPLE_RECORD = {
    "listing_id": 7,
    "price_value": 300_000.0,
    **SAMPLE_HOME,
    "is_new_construction": "TRUE",
    "is_hot": "no",
}

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_files_df(spark: SparkSession, *files: tuple[str, bytes]) -> DataFrame:
    """Build a files DataFrame from ("folder/name" or "name", bytes) pairs, with IDs starting at 1."""
    rows = [
        (file_id, *path.rpartition("/")[::2], content)
        for file_id, (path, content) in enumerate(files, 1)
    ]
    return create_small_df(
        spark,
        rows,
        "file_id bigint, folder string, file_name string, file_bytes binary",
    )


def csv_file(*records: dict) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([records[0], *(record.values() for record in records)])
    return buffer.getvalue().encode()


def cell(value: object, address: str = "") -> str:
    ref_attr = f' r="{address}"' if address else ""
    if isinstance(value, str):
        return f'<c{ref_attr} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return f"<c{ref_attr}/>" if value is None else f"<c{ref_attr}><v>{value}</v></c>"


def make_workbook(rows: list[str], shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet, stored as sheet2.xml, has the given cell XML in each row."""
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
        "</workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row>{cell('notes')}</row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{''.join(f'<row>{row}</row>' for row in rows)}"
        "</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, markup in parts.items():
            archive.writestr(name, markup)
    return buffer.getvalue()


def workbook_file(*records: dict) -> bytes:
    return make_workbook(
        [
            "".join(map(cell, row))
            for row in (records[0], *(r.values() for r in records))
        ]
    )
