"""Column functions: value cleaners and type narrowing, all JVM-side expressions."""

from relform.functions.cleaning import (
    CASED_RUNS,
    NUMBER_PATTERN,
    parse_number,
    replace_text,
    round_half_away,
    slice_text,
    title_case,
)

__all__ = [
    "CASED_RUNS",
    "NUMBER_PATTERN",
    "parse_number",
    "replace_text",
    "round_half_away",
    "slice_text",
    "title_case",
]
