"""Builders for small synthetic input files, and simple reference readers for verifying the library's readers."""

import io
import json
import lzma
import re
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from ghg_ledger.vocabulary import ROLE_SECTORS
from tests.support import create_table_df

ROLES = {sector: role for role, sector in ROLE_SECTORS.items()}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "decimal(38,18)": pa.decimal128(38, 18),
}

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def inbox(spark, files):
    return create_table_df(
        spark,
        "archivos_entrada",
        [{"ruta": path, "contenido": data} for path, data in files.items()],
    )


def record(
    uid,
    sector="agriculture",
    name="[3.A Cattle][Total][Emissions][CH₄][none][kt]",
    **extra_fields,
):
    return {
        "uid": uid,
        "name": name,
        "role_node_uid": ROLES.get(sector, sector),
        **extra_fields,
    }


def build_catalog_file(*records, container=lzma.FORMAT_XZ):
    release = {
        "version": {"name": "1.30.4", "publication_date": "2025-01-31"},
        "variable": records,
    }
    return lzma.compress(json.dumps({"Metadata": [release]}).encode(), container)


def element(uid, year, value, value_type="numeric", **extra_fields):
    return {
        "variable_uid": uid,
        "year": year,
        "type": value_type,
        "value": value,
        **extra_fields,
    }


def document(*elements, release="1.30.4"):
    return json.dumps(
        {
            "version": {"metadata_ver": release, "data_version": "1"},
            "data": {"values": elements},
        }
    )


def build_sheet_xml(*rows):
    """Return worksheet row XML numbered from 1, using inline strings and omitting None cells."""

    def build_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    cells = [
        [
            build_cell(f"{chr(65 + col_idx)}{n}", value)
            for col_idx, value in enumerate(row)
        ]
        for n, row in enumerate(rows, 1)
    ]
    return "".join(
        f'<row r="{row_number}">{"".join(row)}</row>'
        for row_number, row in enumerate(cells, 1)
    )


def build_workbook(sheets, shared_strings=""):
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="link{n}"/>' for n, name in enumerate(sheets)
        )
        rels_xml = "".join(
            f'<Relationship Id="link{n}" Target="worksheets/s{n}.xml"/>'
            for n in range(len(sheets))
        )
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>"
        )
        for n, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/worksheets/s{n}.xml",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def read_archived_files(data_dir, suffix):
    files = pq.read_table(f"{data_dir}/archivos_entrada.parquet").to_pylist()
    return dict(
        sorted(
            (file["ruta"], file["contenido"])
            for file in files
            if file["ruta"].endswith(suffix)
        )
    )


def read_reference_release(content):
    """Return a catalogue file's first release, or None if the file is unreadable."""
    try:
        release = json.loads(lzma.decompress(content))["Metadata"][0]
        return release if isinstance(release["variable"], list) else None
    except (lzma.LZMAError, ValueError, LookupError):
        return None


def _read_reference_cells(archive, sheet_name):
    def find_nodes(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for match in node.getElementsByTagName(tag)
            for child in match.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_nodes("xl/sharedStrings.xml", "si")
    ]
    targets = {
        n.getAttribute("Id"): n.getAttribute("Target")
        for n in find_nodes("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_paths = {
        n.getAttribute("name"): targets[n.getAttribute("r:id")]
        for n in find_nodes("xl/workbook.xml", "sheet")
    }
    rows = {}
    for cell in find_nodes(f"xl/{sheet_paths.get(sheet_name)}", "c"):
        column, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = get_text(cell, "v") or get_text(cell, "t")
        rows.setdefault(int(row_number), {})[column] = (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        )
    headers = rows.pop(1, {})
    return {
        row_number: {headers.get(column): value for column, value in cells.items()}
        for row_number, cells in rows.items()
    }


def _parse_reference_number(text, data_type):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    number = Decimal(text)
    if data_type == "int":
        return (
            int(number)
            if -(2**31) <= number < 2**31 and number == int(number)
            else None
        )
    return (
        number.quantize(Decimal("1e-18"), ROUND_HALF_UP, Context(prec=60))
        if abs(number) < 10**20
        else None
    )


def read_reference_sheet_rows(data_dir, sheet):
    """Return a sheet's typed rows from every workbook in the extract, and the paths of the readable workbooks."""
    rows, readable_paths = [], set()
    for path, content in read_archived_files(data_dir, ".xlsx").items():
        try:
            cells_by_row = _read_reference_cells(
                ZipFile(io.BytesIO(content)), sheet.name
            )
        except BadZipFile:
            continue
        readable_paths.add(path)
        for row_number, cells in cells_by_row.items():
            row = {"archivo_origen": path, "fila": row_number}
            for field in sheet.fields:
                text = cells.get(field.name)
                trimmed = (text or "").strip(" ")
                row[field.name] = (
                    text
                    if field.type == "string"
                    else _parse_reference_number(trimmed, field.type)
                )
                if trimmed and row[field.name] is None:
                    row.setdefault("motivo", field.name)
            if any(field.name in cells for field in sheet.fields):
                rows.append(row)
    column_types = {field.name: ARROW_TYPES[field.type] for field in sheet.fields}
    schema = pa.schema(
        {
            "archivo_origen": pa.string(),
            "fila": pa.int32(),
            **column_types,
            "motivo": pa.string(),
        }
    )
    return pa.Table.from_pylist(rows, schema), readable_paths
