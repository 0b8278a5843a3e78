"""Column expressions used by the cleaning and report operators."""

from grantline.functions.nulls import NULL_TOKENS, EMPTY_ONLY, null_if_token, apply_null_tokens
from grantline.functions.text import WHITE_SPACE_CLASS, strip_white_space, display_name
from grantline.functions.dates import leading_year
from grantline.functions.formatting import thousands, percent_label

__all__ = [
    "NULL_TOKENS",
    "EMPTY_ONLY",
    "null_if_token",
    "apply_null_tokens",
    "WHITE_SPACE_CLASS",
    "strip_white_space",
    "display_name",
    "leading_year",
    "thousands",
    "percent_label",
]
