"""Shared test helpers."""

import io
import math
import zipfile
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

import duckdb


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, label=""):
    """Assert that two Arrow tables have the same columns, types and rows (in any order), within float tolerance."""
    assert actual.schema.names == expected.schema.names, label
    assert actual.schema.types == expected.schema.types, label
    assert len(actual) == len(expected), label
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{label} {actual_row} != {expected_row}"


def _sorted_rows(table):
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_raw_line(**overrides):
    """Build a valid raw invoice line with optional column overrides."""
    defaults = {
        "invoice": "1001",
        "stock_code": "A1",
        "description": "Mug",
        "quantity": "6",
        "invoice_ts": "2010-01-01 08:00:00",
        "price": "2.55",
        "customer_id": "17",
        "country": "Norvessa",
        "loaded_on": date(2010, 1, 2),
    }
    return defaults | overrides


def make_invoice_line(**overrides):
    """Build a typed invoice line for the ledger with optional column overrides."""
    line = (
        make_raw_line(quantity=6, invoice_ts=datetime(2010, 1, 1, 8), price=2.55)
        | overrides
    )
    return {"line_total": round(line["quantity"] * line["price"], 2)} | line


def make_workbook(sheets, shared_strings=(), styles=None, properties=""):
    """Build XLSX bytes. Each sheet is a list of rows of strings, numbers, datetimes, ``None`` or raw ``<c>`` cells."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_xmlns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    # Number the worksheet parts in reverse tab order to simulate a user reordering the tabs.
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    tabs = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    styles = styles or '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
    parts = {
        "xl/workbook.xml": f"<workbook {main_xmlns} {rels_xmlns}>{properties}<sheets>{tabs}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
    }
    if shared_strings:
        parts["xl/sharedStrings.xml"] = (
            f"<sst {main_xmlns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>"
        )
    for name, sheet in sheets.items():
        body = "".join(
            _row_xml(row_number, row)
            for row_number, row in enumerate(sheet, start=1)
            if row
        )
        part = f"xl/worksheets/sheet{sheet_ids[name]}.xml"
        parts[part] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _row_xml(row_number, values):
    cells = (
        _cell_xml(f"{letter}{row_number}", value)
        for letter, value in zip(ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _cell_xml(address, value):
    if value is None:
        return ""
    if isinstance(value, datetime):
        return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400!r}</v></c>'
    if not isinstance(value, str):
        return f'<c r="{address}"><v>{value:.17g}</v></c>'
    if value.startswith("<c"):
        return value
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
