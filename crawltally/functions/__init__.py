"""Column -> Column functions: tokenisers, URL host and payload decoding."""

from crawltally.functions.payload import payload_text
from crawltally.functions.text import (
    ASCII_WHITESPACE,
    LATIN_TOKEN,
    PUNCTUATION,
    RAW_TOKEN_SEPARATORS,
    drop_bom,
    filter_latin_tokens,
    is_latin_token,
    latin_word_candidates,
    latin_words,
    line_count,
    lowercase,
    split_whitespace,
    strip_punctuation,
    text_lines,
    tokenize_whitespace,
    value_counts,
)
from crawltally.functions.url import HOST_PATTERN, SCHEME_PREFIX, extract_host, has_host, url_host, url_search

__all__ = [
    "ASCII_WHITESPACE", "HOST_PATTERN", "SCHEME_PREFIX", "extract_host", "has_host", "LATIN_TOKEN", "PUNCTUATION",
    "RAW_TOKEN_SEPARATORS", "drop_bom", "filter_latin_tokens", "is_latin_token",
    "latin_word_candidates", "latin_words", "line_count", "lowercase",
    "payload_text", "split_whitespace", "strip_punctuation", "text_lines",
    "tokenize_whitespace", "url_host", "url_search",
    "value_counts",
]
