"""Build small spreadsheet packages (.xlsx) in memory for tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def column_letters(position: int) -> str:
    out = ""
    while position:
        position, rem = divmod(position - 1, 26)
        out = chr(65 + rem) + out
    return out


def workbook(rows: dict[int, dict[int, object]], *, second_sheet: bool = True) -> bytes:
    """A workbook whose first sheet holds ``rows`` (row number -> position -> cell).

    A cell is ``str`` (shared string), ``("inline", text)``, a number, or
    ``("time", day_fraction)`` for a time-formatted number.
    """
    shared: list[str] = []
    cells_xml = []
    for r in sorted(rows):
        parts = []
        for pos in sorted(rows[r]):
            ref = f"{column_letters(pos)}{r}"
            v = rows[r][pos]
            if isinstance(v, str):
                if v not in shared:
                    shared.append(v)
                parts.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            elif isinstance(v, tuple) and v[0] == "inline":
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1])}</t></is></c>')
            elif isinstance(v, tuple) and v[0] == "time":
                parts.append(f'<c r="{ref}" s="1"><v>{v[1]!r}</v></c>')
            else:
                parts.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(parts)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>'
    notes = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>not data</t></is></c></row></sheetData></worksheet>'
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared) + "</sst>"
    styles = (
        f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="21" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    sheets = '<sheet name="Casualties" sheetId="1" r:id="rId1"/>'
    rels = (
        f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId3" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        f'<Relationship Id="rId4" Type="{REL}/styles" Target="styles.xml"/>'
    )
    if second_sheet:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId2"/>'
        rels += f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
    wb = f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheets}</sheets></workbook>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", notes)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()
