"""Read cell text from the first sheet of an .xlsx workbook, a format for which Spark has no reader."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree.ElementTree import Element, ParseError, iterparse

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{1,3}")


class CorruptWorkbookError(ValueError):
    """Raised when the content is not a complete, valid workbook."""


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Return the rows of the first sheet listed in the workbook. Missing, empty and error cells are None."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            relationships = _iter_elements(
                archive, "_rels/workbook.xml.rels", "Relationship"
            )
            rels_by_id = {rel.get("Id"): dict(rel.attrib) for rel in relationships}
            sheet_rel_ids = [
                _get_relationship_id(sheet)
                for sheet in _iter_elements(archive, "workbook.xml", "sheet")
            ]
            shared_strings = [
                _extract_text(item)
                for rel in rels_by_id.values()
                if rel["Type"].endswith("/sharedStrings")
                for item in _iter_elements(archive, rel["Target"], "si")
            ]
            return [
                _parse_row(row, shared_strings)
                for row in _iter_elements(
                    archive, rels_by_id[sheet_rel_ids[0]]["Target"], "row"
                )
            ]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise CorruptWorkbookError(str(error)) from error


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    with archive.open(
        posixpath.normpath(posixpath.join("/xl", part_path)).lstrip("/")
    ) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _get_relationship_id(sheet: Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def _extract_text(item: Element) -> str:
    """Return the text of a plain or rich text string. Phonetic runs are skipped because they are not displayed."""
    text = "".join(
        node.text or "" for node in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_row(row: Element, shared_strings: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    column = 0
    for cell in row.iterfind("{*}c"):
        if letters := _COLUMN_LETTERS.match(cell.get("r", "")):
            column = sum(
                (ord(letter) - ord("A") + 1) * 26**power
                for power, letter in enumerate(letters[0][::-1])
            )
        else:
            column += 1
        cells[column] = _parse_cell(cell, shared_strings) or None
    return [cells.get(column) for column in range(1, max(cells, default=0) + 1)]


def _parse_cell(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "true" if raw_value.strip() in ("1", "true") else "false"
    if cell_type == "n" and float(raw_value).is_integer():
        return str(round(Decimal(raw_value)))
    return raw_value
