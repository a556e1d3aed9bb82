"""Read and write the cell values of a single-sheet ``.xlsx`` file using the standard library."""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from string import digits
from xml.etree import ElementTree
from xml.sax.saxutils import escape

Cell = str | int | float | bool | dt.datetime | None

_EPOCH = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}

# XML cannot contain control characters, so XLSX escapes them, for example as _x001F_.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# The static parts of a single-sheet workbook, as defined by the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STATIC_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="r1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="r1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="r1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="r2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<fonts><font/></fonts><fills><fill><patternFill/></fill></fills><borders><border/></borders>
<cellStyleXfs><xf/></cellStyleXfs>
<cellXfs><xf/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}


def read_first_sheet(content: bytes) -> Iterator[list[Cell]]:
    """Yield the rows of the first sheet, from row 1 to the last row with a value or an error.

    Formula cells return their cached result, and error cells return None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.parse(archive.open("xl/workbook.xml"))
        part_paths = {}
        for rel in ElementTree.parse(
            archive.open("xl/_rels/workbook.xml.rels")
        ).getroot():
            path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            part_paths[rel.get("Id")] = part_paths[
                posixpath.basename(rel.get("Type"))
            ] = path

        def read_part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                archive.read(part_paths[name]) if name in part_paths else "<none/>"
            )

        shared_strings = [_extract_text(item) for item in read_part("sharedStrings")]
        is_1904 = any(
            item.get("date1904") in ("1", "true") for item in workbook.getroot()
        )
        epoch_by_style = dict.fromkeys(
            _find_date_style_ids(read_part("styles")),
            _EPOCH_1904 if is_1904 else _EPOCH,
        )
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        rel = next(value for name, value in first_sheet.items() if name.endswith("}id"))
        row_no = last_yielded_no = 0
        for _, element in ElementTree.iterparse(archive.open(part_paths[rel])):
            if element.tag.endswith("}row"):
                row_no, cells, row = (
                    int(element.get("r", row_no + 1)),
                    _find_children(element, "c"),
                    [],
                )
                for cell in cells:
                    if cell_ref := cell.get("r"):
                        row += [None] * (
                            _parse_column_number(cell_ref.rstrip(digits)) - 1 - len(row)
                        )
                    row.append(_parse_cell_value(cell, shared_strings, epoch_by_style))
                if set(row) - {None, ""} or any(cell.get("t") == "e" for cell in cells):
                    yield from [[]] * (row_no - last_yielded_no - 1) + [row]
                    last_yielded_no = row_no
                element.clear()


def write_sheet(rows: Iterable[Sequence], comment: bytes = b"") -> bytes:
    """Serialize ``rows`` as a single-sheet workbook that ends with the ZIP archive ``comment``."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = comment
        for name, part_xml in _STATIC_PARTS.items():
            archive.writestr(name, part_xml)
        rows_xml = "".join(
            f"<row>{''.join(map(_serialize_cell, row))}</row>" for row in rows
        )
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        archive.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return buffer.getvalue()


def _parse_cell_value(
    cell: ElementTree.Element,
    shared_strings: list[str],
    epoch_by_style: dict[str, dt.datetime],
) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, _find_children(cell, "is")))
    raw_value = "".join(value.text or "" for value in _find_children(cell, "v"))
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return raw_value == "1"
    if cell_type != "n":
        return raw_value
    if epoch := epoch_by_style.get(cell.get("s", "0")):
        # Excel's 1900 date system includes the nonexistent 29 February 1900 as day 60.
        days = float(raw_value) + (epoch == _EPOCH and 1 <= float(raw_value) < 60)
        return epoch + dt.timedelta(milliseconds=round(days * 86_400_000))
    return int(raw_value) if raw_value.lstrip("-").isdigit() else float(raw_value)


def _find_children(
    element: ElementTree.Element, name: str
) -> list[ElementTree.Element]:
    """Find children by name in the element's own namespace. Much faster than a wildcard path."""
    return element.findall(element.tag[: element.tag.find("}") + 1] + name)


def _extract_text(item: ElementTree.Element) -> str:
    runs = _find_children(item, "t") or item.findall("{*}r/{*}t")
    text = "".join([run.text or "" for run in runs])
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_style_ids(styles: ElementTree.Element) -> list[str]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = re.sub(
            r'"[^"]*"|\[[^]]*\]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dmyhs]", placeholders, re.IGNORECASE):
            date_format_ids.add(int(custom_format.get("numFmtId")))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return [
        str(style_id)
        for style_id, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    ]


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _serialize_cell(value: object) -> str:
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, (int, float, Decimal)):
        return f"<c><v>{value}</v></c>"
    if isinstance(value, dt.date):
        timestamp = dt.datetime.fromisoformat(value.isoformat()).replace(tzinfo=None)
        return f'<c s="1"><v>{(timestamp - _EPOCH) / dt.timedelta(days=1)}</v></c>'
    text = _NEEDS_ESCAPE_PATTERN.sub(
        lambda match: f"_x{ord(match[0]):04X}_", escape(str(value))
    )
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
