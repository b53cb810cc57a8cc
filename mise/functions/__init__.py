"""Column expressions used by the operators: all built-in Spark functions, no UDFs."""

from mise.functions.dates import publish_date
from mise.functions.difficulty import (
    InvalidKeywordsError,
    contains_any,
    difficulty_of,
    has_time,
    keyword_terms,
    keywords_valid,
    parse_keywords,
    total_minutes,
)
from mise.functions.durations import (
    duration_matches,
    minutes_keep_unknown,
    minutes_of,
    minutes_zero_fill,
)
from mise.functions.text import (
    decimal_value,
    default_stop_words,
    first_line,
    is_whole_number,
    title_key,
    trim_space,
    without_stop_words,
    word_tokens,
)
from mise.functions.urls import HOST_PATTERN, host_of, title_from_url

__all__ = [
    "HOST_PATTERN",
    "InvalidKeywordsError",
    "contains_any",
    "decimal_value",
    "default_stop_words",
    "difficulty_of",
    "duration_matches",
    "first_line",
    "has_time",
    "host_of",
    "is_whole_number",
    "keyword_terms",
    "keywords_valid",
    "minutes_keep_unknown",
    "minutes_of",
    "minutes_zero_fill",
    "parse_keywords",
    "publish_date",
    "title_from_url",
    "title_key",
    "trim_space",
    "without_stop_words",
    "word_tokens",
]
