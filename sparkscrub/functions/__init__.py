"""Column-level helpers: keys, null handling and text clean-up."""

from sparkscrub.functions.columns import (
    all_not_null,
    any_null,
    col,
    concat_key,
    nan_to_null,
)
from sparkscrub.functions.text import (
    clean_text_column,
    filter_tokens,
    lower_text,
    strip_digits,
    strip_markup,
    strip_urls,
    tokenize,
)

__all__ = [
    "all_not_null",
    "any_null",
    "clean_text_column",
    "col",
    "concat_key",
    "filter_tokens",
    "lower_text",
    "nan_to_null",
    "strip_digits",
    "strip_markup",
    "strip_urls",
    "tokenize",
]
