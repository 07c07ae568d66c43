"""Helpers shared by the tests: made-up staging rows and order-insensitive comparison."""

from __future__ import annotations

import math

from relform.crash_model import STAGING_SCHEMA

_USUAL = dict(crash_type="Multiple", heavy_vehicle="-9", time_text="nan")


def staged_row(src_file, src_row, **values):
    """A staging row made up for a test; columns that are not given are NULL or as usual."""
    row = _USUAL | values | {"src_file": src_file, "src_row": src_row}
    return tuple(row.get(f.name) for f in STAGING_SCHEMA.fields)


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def row_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, so two results compare regardless of order."""
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=row_key)
