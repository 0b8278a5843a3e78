"""Text clean-up for inventor display names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantline.functions.nulls import NULL_TOKENS, null_if_token

# Characters stripped from both ends of a name: every character with the Unicode
# White_Space property (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) plus the information
# separators U+001C-U+001F, as a regular-expression character class.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"


def strip_white_space(col: Column) -> Column:
    """Remove white space at both ends; inner characters stay as they are.

    ``F.trim`` removes only U+0020, so names padded with tabs, no-break or
    ideographic spaces need this wider rule.
    """
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def display_name(
    first: Column, last: Column, tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """``first + ' ' + last`` with a missing part as empty text, stripped.

    A name that is empty after stripping, or that equals a missing-value token,
    is NULL. No case folding or Unicode normalisation is done.
    """
    joined = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    stripped = strip_white_space(joined)
    return null_if_token(stripped, tuple(tokens) if "" in tokens else ("",) + tuple(tokens))
