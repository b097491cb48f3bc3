"""DataFrame -> DataFrame operators over archive records and text files."""

from crawltally.operators.counts import (
    file_arrival_delay,
    archive_latin_word_count,
    archive_word_count,
    corpus_token_totals,
    file_record_counts,
    file_site_stats,
    host_word_rows,
    latin_word_count,
    latin_word_rows,
    mime_type_counts,
    page_word_counts,
    site_avg_size,
    site_avg_size_legacy,
    site_distinct_urls,
    site_page_count,
    site_languages,
    site_page_size_quantiles,
    site_stats,
    site_vocabulary_size,
    site_word_counts,
    site_word_page_frequency,
    text_file_latin_word_count,
    text_file_word_count,
    token_rows,
    word_count,
)
from crawltally.operators.layout import spread
from crawltally.operators.ranking import distinctive_words, global_top_k, top_k_per_group, top_words, with_position
from crawltally.operators.records import (
    PLAIN_TEXT,
    bad_url_records,
    counted_pages,
    filter_plain_text,
    is_plain_text,
    record_headers,
    record_texts,
    unique_payloads,
    unique_records,
)
from crawltally.operators.report import report_blocks, site_report

__all__ = [
    "file_arrival_delay",
    "PLAIN_TEXT", "archive_latin_word_count", "archive_word_count", "bad_url_records",
    "corpus_token_totals", "counted_pages", "distinctive_words", "file_record_counts", "file_site_stats",
    "filter_plain_text", "global_top_k", "host_word_rows", "is_plain_text",
    "latin_word_count", "latin_word_rows", "mime_type_counts", "page_word_counts", "record_headers",
    "record_texts", "report_blocks", "site_avg_size", "site_avg_size_legacy",
    "site_distinct_urls", "site_page_count", "site_languages", "site_page_size_quantiles", "site_report", "site_stats",
    "site_vocabulary_size", "site_word_counts", "site_word_page_frequency", "spread", "text_file_latin_word_count",
    "text_file_word_count", "token_rows", "top_k_per_group", "top_words",
    "unique_payloads", "unique_records", "with_position", "word_count",
]
