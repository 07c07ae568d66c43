"""Removal of boilerplate lines by their frequency within a site.

A line that a large share of a host's pages contain (a menu, a licence notice) says little about
any of them. The share is taken per host, so a line that is common on one site only stays
elsewhere. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.operators.sizes import broadcast_if_small

#: Lines in more than this share of a host's distinct texts are dropped ...
MAX_RATIO = 0.1
#: ... if at least this many of its texts have them: fewer may be one text and an edited copy.
MIN_PAGES = 3

_UNSEEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
#: Character references that stand for markup characters; the ampersand's own comes last.
_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "#39": "'", "nbsp": " ", "amp": "&"}


def text_lines(text: Column) -> Column:
    """The lines of a text as they are."""
    return F.split(text, "\n", -1)


def html_lines(html: Column) -> Column:
    """The visible lines of a page: blocks end lines, other markup and blank lines are removed."""
    seen = F.regexp_replace(html, _UNSEEN, "")
    text = F.regexp_replace(F.regexp_replace(seen, _BREAKS, "\n"), "<[^>]*>", "")
    for name, character in _ENTITIES.items():
        text = F.replace(text, F.lit(f"&{name};"), F.lit(character))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _mark(line: Column) -> Column:
    """A line's identity: its text without surrounding space, hashed."""
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Each host's boilerplate lines as (host, marks), from pages as (host, lines).

    Each distinct text of a host counts once, however many of its pages are copies of it, and a
    line counts once per text. A host has at most (distinct lines per text / ``max_ratio``) marks,
    however many pages it has. Blank lines never count.
    """
    shown = F.filter("lines", lambda line: F.trim(line) != "")
    texts = pages.where("lines IS NOT NULL").select("host", F.transform(shown, _mark).alias("marks")).distinct()
    # Every text also has the mark NULL, whose count is the host's number of texts.
    marks = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct("marks"))
    counts = texts.select("host", F.explode(marks).alias("mark")).groupBy("host", "mark").agg(F.count(F.lit(1)).alias("having"))
    counts = counts.where(F.col("mark").isNull() | (F.col("having") >= min_pages)).checkpoint()
    total = broadcast_if_small(counts.where("mark IS NULL").select("host", F.col("having").alias("total")))
    common = counts.where("mark IS NOT NULL").join(total, "host").where(F.col("having") > F.col("total") * F.lit(max_ratio))
    return common.groupBy("host").agg(F.collect_list("mark").alias("marks"))


def drop_boilerplate(
    df: DataFrame, host: Column, lines: Column, text: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Write each page's lines, without its host's boilerplate, to the column ``text``.

    Adds ``n_lines`` and ``n_dropped``, in place of earlier columns of these names. Every row and other column stays: a page of boilerplate
    alone gets an empty text, a NULL text stays NULL with 0 lines. Pages with a NULL host form a
    host of their own. Lines are compared without surrounding space.
    """
    rows = df.withColumns({"__host": F.coalesce(F.concat(F.lit("="), host), F.lit("")), "__lines": lines})
    found = boilerplate(rows.select(F.col("__host").alias("host"), F.col("__lines").alias("lines")), max_ratio, min_pages)
    marks = broadcast_if_small(found.select(F.col("host").alias("__host"), F.col("marks").alias("__marks")).checkpoint())
    kept = F.filter("__lines", lambda line: ~F.coalesce(F.array_contains("__marks", _mark(line)), F.lit(False)))
    size = lambda c: F.when(F.col(c).isNull(), 0).otherwise(F.size(c))
    return (
        rows.join(marks, "__host", "left")
        .withColumn("__kept", kept)
        .withColumns({
            text: F.array_join("__kept", "\n"),
            "n_lines": size("__lines"),
            "n_dropped": size("__lines") - size("__kept"),
        })
        .drop("__host", "__lines", "__marks", "__kept")
    )
