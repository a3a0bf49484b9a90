"""Column expressions used by the cleaning jobs and the analytics."""

from routenet.functions.numeric import (
    NUMBER_PATTERN,
    coalesce_add,
    is_present,
    parse_decimal,
    parse_exact,
    parse_whole,
    percentage,
)
from routenet.functions.text import (
    DEFAULT_NULL_TOKENS,
    PANDAS_NULL_TOKENS,
    WHITESPACE_CLASS,
    blank_to_null,
    clean_code,
    clean_text,
    concat_key,
    contains_literal,
    null_tokens_to_null,
    split_tokens,
    strip_text,
    upper_code,
)

__all__ = [
    "DEFAULT_NULL_TOKENS", "NUMBER_PATTERN", "PANDAS_NULL_TOKENS", "WHITESPACE_CLASS",
    "blank_to_null", "clean_code", "clean_text", "coalesce_add", "concat_key",
    "contains_literal", "is_present", "null_tokens_to_null", "parse_decimal",
    "parse_exact", "parse_whole", "percentage", "split_tokens", "strip_text", "upper_code",
]
