"""Read the first sheet of a spreadsheet package (.xlsx) from its bytes.

A small per-file helper that Spark tasks call on the bytes of one
workbook each.  It needs only ``zipfile`` and ``xml.etree``: the package
is a zip of XML parts, and the first sheet is found through the workbook
part and its relationships.  Cells are rendered as text the way staging
stores them:

* shared strings, inline strings and formula strings keep their text;
* numbers print whole values without a fraction (``80``, ``-9``) and
  others in shortest round-trip form (``60.5``);
* numbers in a time-of-day format print as ``HH:MM:SS``, rounded to the
  nearest second;
* blank cells and the missing-value tokens below are missing (``None``).
"""

from __future__ import annotations

import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

# Cell texts that mean "no value", as a spreadsheet reader treats them.
MISSING_TOKENS = frozenset(["", "N/A", "NA", "NULL", "None", "nan"])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a time of day only, and those that
# show a date (with or without a time).
_TIME_FORMATS = frozenset([18, 19, 20, 21, 45, 46, 47])
_DATE_FORMATS = frozenset([14, 15, 16, 17])
_DATETIME_FORMATS = frozenset([22])

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class WorkbookError(ValueError):
    """The bytes are not a readable spreadsheet package."""


@dataclass
class Sheet:
    """Header cells (position -> text) and, to read once, data rows (row number, position -> text or None)."""

    headers: dict[int, str]
    rows: Iterator[tuple[int, dict[int, str | None]]]


def column_position(letters: str) -> int:
    """Spreadsheet column letters to a 1-based position (A -> 1, AA -> 27)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def render_number(value: float) -> str:
    """Whole values without a fraction, others in shortest round-trip form."""
    if math.isfinite(value) and value == int(value):
        return str(int(value))
    return repr(value)


def render_time_of_day(day_fraction: float) -> str:
    """A fraction of a day as HH:MM:SS, rounded to the nearest second."""
    seconds = int(math.floor(day_fraction * 86400 + 0.5)) % 86400
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def _render_serial_date(serial: float, with_time: bool) -> str:
    import datetime as dt

    base = dt.datetime(1899, 12, 30)
    stamp = base + dt.timedelta(seconds=int(math.floor(serial * 86400 + 0.5)))
    return stamp.strftime("%Y-%m-%d %H:%M:%S" if with_time else "%Y-%m-%d")


def _format_kind(code: str) -> str | None:
    """Classify a custom number format code as 'time', 'date', 'datetime' or None."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    has_time = "h" in plain or "s" in plain
    has_date = "y" in plain or "d" in plain
    if has_time and has_date:
        return "datetime"
    if has_time:
        return "time"
    if has_date:
        return "date"
    return None


def _style_kinds(pkg: zipfile.ZipFile, styles_path: str | None) -> list[str | None]:
    """Per cell style index: the kind of date/time format it applies, if any."""
    if not styles_path or styles_path not in pkg.namelist():
        return []
    root = ET.fromstring(pkg.read(styles_path))
    custom: dict[int, str | None] = {}
    num_fmts = root.find(f"{_MAIN}numFmts")
    if num_fmts is not None:
        for fmt in num_fmts.findall(f"{_MAIN}numFmt"):
            custom[int(fmt.get("numFmtId", "0"))] = _format_kind(fmt.get("formatCode", ""))
    kinds: list[str | None] = []
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is None:
        return kinds
    for xf in xfs.findall(f"{_MAIN}xf"):
        fmt_id = int(xf.get("numFmtId", "0"))
        if fmt_id in custom:
            kinds.append(custom[fmt_id])
        elif fmt_id in _TIME_FORMATS:
            kinds.append("time")
        elif fmt_id in _DATE_FORMATS:
            kinds.append("date")
        elif fmt_id in _DATETIME_FORMATS:
            kinds.append("datetime")
        else:
            kinds.append(None)
    return kinds


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts: list[str] = []
    for piece in (base_dir + "/" + target).split("/"):
        if piece in ("", "."):
            continue
        if piece == "..":
            if parts:
                parts.pop()
        else:
            parts.append(piece)
    return "/".join(parts)


def _package_parts(pkg: zipfile.ZipFile) -> tuple[str, str | None, str | None]:
    """Paths of the first sheet, the shared strings and the styles parts."""
    names = set(pkg.namelist())
    if "xl/workbook.xml" not in names:
        raise WorkbookError("no workbook part")
    workbook = ET.fromstring(pkg.read("xl/workbook.xml"))
    sheets = workbook.find(f"{_MAIN}sheets")
    if sheets is None or len(sheets) == 0:
        raise WorkbookError("workbook lists no sheet")
    first_rid = sheets[0].get(f"{_REL}id")
    rels: dict[str, tuple[str, str]] = {}
    rels_path = "xl/_rels/workbook.xml.rels"
    if rels_path in names:
        for rel in ET.fromstring(pkg.read(rels_path)).findall(f"{_PKG_REL}Relationship"):
            rels[rel.get("Id", "")] = (rel.get("Type", ""), _resolve("xl", rel.get("Target", "")))
    if first_rid in rels:
        sheet_path = rels[first_rid][1]
    else:
        sheet_path = "xl/worksheets/sheet1.xml"
    if sheet_path not in names:
        raise WorkbookError(f"first sheet part {sheet_path} is missing")
    shared = styles = None
    for rel_type, target in rels.values():
        if rel_type.endswith("/sharedStrings"):
            shared = target
        elif rel_type.endswith("/styles"):
            styles = target
    shared = shared or ("xl/sharedStrings.xml" if "xl/sharedStrings.xml" in names else None)
    styles = styles or ("xl/styles.xml" if "xl/styles.xml" in names else None)
    return sheet_path, shared, styles


_MISSING = frozenset(MISSING_TOKENS)
# A header is kept as written, even if it reads like a missing value.
_HEADER_MISSING = frozenset({""})


def _shared_strings(pkg: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in pkg.namelist():
        return []
    root = ET.fromstring(pkg.read(path))
    return [_plain_text(si) for si in root.findall(f"{_MAIN}si")]


def _plain_text(item: ET.Element) -> str:
    """The text of a string item: its own and that of its runs, without phonetic guides."""
    return "".join(t.text or "" for t in [*item.findall(f"{_MAIN}t"), *item.findall(f"{_MAIN}r/{_MAIN}t")])


def _cell_text(
    cell: ET.Element,
    shared: list[str],
    kinds: list[str | None],
    as_time: bool = False,
    missing: frozenset[str] = _MISSING,
) -> tuple[str | None, bool]:
    """(rendered text or None, whether the cell held anything at all).

    With ``as_time`` a plain number (no date or time style) is read as a
    fraction of a day, as in a time-of-day column.  Text in ``missing`` reads
    as no text.
    """
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        if node is None:
            return None, False
        text = _plain_text(node)
        return (None if text in missing else text), True
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, False
    raw = v.text
    if cell_type == "s":
        text = shared[int(raw)]
    elif cell_type in ("str", "e"):
        text = raw
    elif cell_type == "b":
        text = "True" if raw.strip() == "1" else "False"
    else:
        try:
            number = float(raw)
        except ValueError as exc:
            raise WorkbookError(f"bad numeric cell {raw!r}") from exc
        style = int(cell.get("s", "0"))
        kind = kinds[style] if style < len(kinds) else None
        if kind == "time" or (as_time and kind is None and math.isfinite(number)):
            return render_time_of_day(number % 1.0), True
        if kind in ("date", "datetime"):
            return _render_serial_date(number, kind == "datetime"), True
        if math.isnan(number):
            return None, True
        return render_number(number), True
    return (None if text in missing else text), True


def _open(content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError) as exc:
        raise WorkbookError("not a zip package") from exc


def iter_first_sheet(
    content: bytes, header_only: bool = False, time_headers: frozenset[str] = frozenset()
) -> Iterator[tuple[int, dict[int, str | None], bool]]:
    """Yield (row number, position -> text or None, row holds a cell) for the first sheet.

    Numbers in a column whose row-1 header is in ``time_headers`` print as
    a time of day even without a time style.
    """
    pkg = _open(content)
    try:
        sheet_path, shared_path, styles_path = _package_parts(pkg)
        shared = _shared_strings(pkg, shared_path)
        kinds = _style_kinds(pkg, styles_path)
        next_row = 1
        time_positions: set[int] = set()
        with pkg.open(sheet_path) as stream:
            sheet_data = None
            for event, elem in ET.iterparse(stream, events=("start", "end")):
                if event == "start" and elem.tag == f"{_MAIN}sheetData":
                    sheet_data = elem
                if event == "start" or elem.tag != f"{_MAIN}row":
                    continue
                row_number = int(elem.get("r", next_row))
                next_row = row_number + 1
                values: dict[int, str | None] = {}
                any_cell = False
                next_col = 1
                for cell in elem.findall(f"{_MAIN}c"):
                    ref = cell.get("r")
                    if ref:
                        match = _CELL_REF.match(ref)
                        if not match:
                            raise WorkbookError(f"bad cell reference {ref!r}")
                        position = column_position(match.group(1))
                    else:
                        position = next_col
                    next_col = position + 1
                    text, held = _cell_text(
                        cell, shared, kinds, position in time_positions, _HEADER_MISSING if row_number == 1 else _MISSING
                    )
                    any_cell = any_cell or held
                    values[position] = text
                (elem if sheet_data is None else sheet_data).clear()
                if row_number == 1 and time_headers:
                    time_positions = {p for p, v in values.items() if v in time_headers}
                yield row_number, values, any_cell
                if header_only and row_number >= 1:
                    return
    except (ET.ParseError, KeyError, IndexError) as exc:
        raise WorkbookError(f"unreadable sheet: {exc}") from exc
    finally:
        pkg.close()


def read_first_sheet(content: bytes, time_headers: frozenset[str] = frozenset()) -> Sheet:
    """Headers of row 1 and, read as they are asked for, the later rows that hold at least one cell."""
    found = iter_first_sheet(content, time_headers=time_headers)
    first = next(found, None)
    headers: dict[int, str] = {}
    if first is not None and first[0] == 1:
        headers = {p: v for p, v in first[1].items() if v is not None}
    elif first is not None:
        found = chain([first], found)
    return Sheet(headers, ((row_number, values) for row_number, values, any_cell in found if any_cell))


def read_headers(content: bytes) -> dict[int, str]:
    """Only the header cells of row 1; stops parsing after the first row."""
    for row_number, values, _ in iter_first_sheet(content, header_only=True):
        if row_number == 1:
            return {p: v for p, v in values.items() if v is not None}
        return {}
    return {}
