"""A minimal xlsx writer and a simple reference reader for standard workbooks."""

import io
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from tests.support.frames import STAGED_LINE
from tillhouse.rules import EXPORT_HEADERS, TEXT_FIELDS

# Office Open XML namespaces.
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawXml(str):
    """Cell or row XML that is written verbatim."""


def _cell_xml(value):
    if isinstance(value, RawXml):
        return value
    if isinstance(value, str):
        return (
            f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )
    return "<c/>" if value is None else f"<c><v>{value}</v></c>"


def sheet(*rows):
    body = (
        row if isinstance(row, RawXml) else f"<row>{''.join(map(_cell_xml, row))}</row>"
        for row in rows
    )
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(body)}</sheetData><rowBreaks/></worksheet>'


def _relationships_xml(relationships):
    items = (
        f'<Relationship Id="{id_}" Type="{_DOCUMENT_RELS_NS}/{kind}" Target="{target}"/>'
        for id_, kind, target in relationships
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'


def build_workbook(*sheets, shared=(), from_1904=False):
    """Return xlsx bytes with sheets named ``Tab 1``, ``Tab 2``, etc., whose part files are numbered in reverse."""
    sheet_files = {
        number: f"sheet{len(sheets) - number}.xml"
        for number in range(1, len(sheets) + 1)
    }
    sheets_xml = "".join(
        f'<sheet name="Tab {number}" r:id="s{number}"/>' for number in sheet_files
    )
    relationships = [
        (f"s{number}", "worksheet", filename)
        for number, filename in sheet_files.items()
    ]
    parts = {
        "_rels/.rels": _relationships_xml([("w", "officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [*relationships, ("t", "sharedStrings", "/xl/texts.xml")]
        ),
        "xl/texts.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
        **{
            f"xl/{filename}": xml for filename, xml in zip(sheet_files.values(), sheets)
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_export(*overrides):
    """Build a workbook with the standard headers and one row per dict of overrides to ``STAGED_LINE``."""
    rows = (
        [{**STAGED_LINE, **override}[name] for name in TEXT_FIELDS]
        for override in overrides
    )
    return build_workbook(sheet(EXPORT_HEADERS, *rows))


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def read_reference_rows(content):
    """Yield each data row's sheet index, sheet name, row number and eight text fields.

    Every cell must have an explicit cell reference.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    workbook = parts["xl/workbook.xml"]
    targets_by_id = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    epoch = (
        datetime(1904, 1, 1)
        if workbook.findall("*[@date1904='1']")
        else datetime(1899, 12, 30)
    )

    def read_cell(cell, is_date=False):
        if cell is None or len(cell) == 0 or cell.get("t") == "e":
            return None
        raw_value = "".join(cell.itertext())
        if is_date and cell.get("t") is None:
            return str(epoch + timedelta(seconds=round(Decimal(raw_value) * 86_400)))
        return shared_strings[int(raw_value)] if cell.get("t") == "s" else raw_value

    for index, sheet_entry in enumerate(workbook.iter(f"{{{SPREADSHEET_NS}}}sheet"), 1):
        tree = parts[
            "xl/" + targets_by_id[sheet_entry.get(f"{{{_DOCUMENT_RELS_NS}}}id")]
        ]
        rows = {
            int(row.get("r")): {c.get("r")[0]: c for c in row}
            for row in tree.iter(f"{{{SPREADSHEET_NS}}}row")
        }
        column_by_header = {
            str(read_cell(cell)).lower(): letter
            for letter, cell in reversed(rows.pop(1, {}).items())
        }
        for row_number, cells in rows.items():
            if any(read_cell(cell) is not None for cell in cells.values()):
                export_cells = (
                    (cells.get(column_by_header.get(name.lower())), name)
                    for name in EXPORT_HEADERS
                )
                yield index, sheet_entry.get("name"), row_number, *(
                    read_cell(c, name == "InvoiceDate") for c, name in export_cells
                )
