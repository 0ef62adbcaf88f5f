"""Splitting and tokenising text with built-in expressions.

Field splitting follows the rule the line-oriented exports were written
for: a line is cut at every separator, empty fields between separators and
a leading empty field count, trailing empty fields are dropped, a line made
only of separators has no fields, and an empty line is one empty field.
Spark's own ``split`` keeps trailing empties, so the trailing run of
separators is stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def _quoted(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_fields(col: Column | str, sep: str) -> Column:
    """Split ``col`` at each ``sep`` with trailing empty fields dropped."""
    c = F.col(col) if isinstance(col, str) else col
    q = _quoted(sep)
    if len(sep) == 1:
        # Removing a trailing run of one character needs no regular expression.
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{q})+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, q, -1)))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (from 0) of a split array, NULL when absent."""
    return F.get(fields, F.lit(index))


def last_field(fields: Column) -> Column:
    """The last field of a split array, NULL when there is none."""
    return F.try_element_at(fields, F.lit(-1))


def lower_ascii_whitespace_tokens(col: Column | str) -> Column:
    """Lower-case and split on runs of ASCII white space, dropping empty tokens.

    NULL and empty text give an empty array.  Other spaces (such as U+3000)
    and markup stay inside tokens.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.split(F.lower(c), ASCII_WHITESPACE_RUN, -1)
    return F.coalesce(F.filter(tokens, lambda t: t != ""), F.array().cast("array<string>"))


def remove_words(tokens: Column, stop_words: list[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats stay."""
    lowered = [w.lower() for w in stop_words]
    return F.filter(tokens, lambda t: ~F.lower(t).isin(lowered))
