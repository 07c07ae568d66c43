"""Value cleaners as Spark Column expressions.

Each function maps a Column to a Column and stays inside the JVM, so a
chain of cleaners fuses into one projection under whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number: optional blanks and sign,
# digits with an optional point and fraction (or a point and digits), an
# optional exponent, optional blanks.  Everything else (nan, inf, 80d,
# hexadecimal, digit separators, <40, Unspecified) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Maximal runs of cased characters (upper, lower or title case letters),
# or of anything else.  Title-casing capitalizes each cased run, so a word
# starts after any uncased character: hyphen, digit, apostrophe or blank.
CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text to double; NULL for anything that is not a plain decimal number.

    A bare cast would fail under ANSI mode, and ``try_cast`` alone accepts
    ``nan``, ``inf`` and ``80d``, so the cast is guarded by NUMBER_PATTERN.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def title_case(c: Column | str) -> Column:
    """Capitalize every maximal run of cased letters and lower-case the rest.

    ``initcap`` alone only starts words after blanks, so ``SUB-ARTERIAL``
    would become ``Sub-arterial``; splitting into cased runs first gives
    ``Sub-Arterial``.  Nothing is trimmed; NULL stays NULL.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(CASED_RUNS), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of the literal ``old`` (case-sensitive, substrings too)."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def slice_text(c: Column | str, length: int) -> Column:
    """The first ``length`` characters (code points), without parsing."""
    return F.substring(_col(c), 1, length)


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero (60.5 -> 61, -60.5 -> -61)."""
    return F.round(_col(c).cast("double"), 0)
