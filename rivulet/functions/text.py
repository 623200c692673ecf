"""Text column expressions: splitting, tokens and clean-up.

All of them are native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " "
# Any single whitespace character: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# Runs of characters other than ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]+"


def literal_pattern(separator: str) -> str:
    """Regular expression that matches ``separator`` literally."""
    return re.escape(separator) if separator else separator


def split_keep_inner(text: Column | str, pattern: str = SPACE) -> Column:
    """Split at every match of ``pattern`` and drop trailing empty pieces.

    Leading and inner empty pieces stay, an empty text gives ``[""]``, a text
    made only of separators gives ``[]`` and a null text gives null. This is
    the rule of ``String.split(regex)`` on the JVM; Spark's own ``split``
    keeps trailing empties, so they are cut after the split.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, pattern, -1)
    # 1-based position, counted from the end, of the last non-empty piece; 0 when none.
    from_end = F.array_position(F.reverse(F.transform(parts, lambda p: p != F.lit(""))), True)
    kept = F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, (F.size(parts) - from_end + 1).cast("int"))
    )
    return F.when(text.isNull(), F.lit(None).cast("array<string>")).when(text == "", F.array(F.lit(""))).otherwise(kept)


def lower_word_tokens(text: Column | str) -> Column:
    """Lower-case, split on runs of non-word characters and drop empty tokens."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(text), NON_WORD, -1), lambda t: t != F.lit(""))


def explode_tokens(
    lines: DataFrame,
    line_col: str = "line",
    pattern: str = SPACE,
    keep: tuple[str, ...] = ("line_id",),
    word_col: str = "word",
    pos_col: str = "pos",
) -> DataFrame:
    """One row per token of ``line_col``, numbered from 0 within its line.

    Lines without tokens (null lines, lines of separators only) give no row.
    """
    return lines.select(*keep, F.posexplode(split_keep_inner(line_col, pattern)).alias(pos_col, word_col))


def explode_lower_words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per lower-cased word token (see :func:`lower_word_tokens`)."""
    return lines.select(*keep, F.posexplode(lower_word_tokens(line_col)).alias("pos", "word"))


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other whitespace stay."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(" "))
