"""DuckDB expressions shared by the reference SQL of the queries.

The SQL constants beside each query state its result independently of the
Spark plan; tests run them in DuckDB over the same Parquet tables and
compare.  These fragments spell the package's text rules in DuckDB's
dialect.
"""

from __future__ import annotations

# url_host: any scheme, optional user info, bracketed IPv6 or the characters
# up to '/', '?', '#' or ':'; null without a 'scheme://' prefix.
HOST_SQL = (r"CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://') THEN "
            r"regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1) END")

# Hex pairs of one well-formed UTF-8 sequence.
_UTF8_VALID = ("[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
               "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
               "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
               "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]")
# Hex pairs of one maximal ill-formed subpart: a cut-off valid prefix or a single byte.
_UTF8_SUBPART = ("C[2-9A-F]|D[0-9A-F]|E0(?:[AB][0-9A-F])?|ED(?:[89][0-9A-F])?"
                 "|E[1-9A-CEF](?:[89AB][0-9A-F])?|F0(?:[9AB][0-9A-F](?:[89AB][0-9A-F])?)?"
                 "|F[1-3](?:[89AB][0-9A-F](?:[89AB][0-9A-F])?)?|F4(?:8[0-9A-F](?:[89AB][0-9A-F])?)?"
                 "|[0-9A-F]{2}")


def payload_text_sql(col: str = "payload") -> str:
    """UTF-8 text of a BLOB with each maximal ill-formed subpart replaced by
    U+FFFD, done on the hex form since DuckDB has no lenient decoder."""
    repaired = (f"decode(unhex(regexp_replace(regexp_replace(regexp_replace(hex({col}), "
                f"'({_UTF8_VALID})|({_UTF8_SUBPART})', '\\1_\\2;', 'g'), "
                f"'_[0-9A-F]+;', 'EFBFBD', 'g'), '_;', '', 'g')))")
    return f"coalesce(try(decode({col})), {repaired})"


def drop_bom_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\x{{FEFF}}', '')"


def raw_tokens_sql(col: str) -> str:
    """Raw tokens: runs of characters other than space, tab, LF, CR, form feed."""
    return f"list_filter(regexp_split_to_array({col}, '[ \\t\\n\\r\\f]+'), lambda w: w <> '')"


def strip_punctuation_sql(col: str) -> str:
    return f"regexp_replace({col}, '\\p{{P}}', '', 'g')"


def lowercase_sql(col: str) -> str:
    """Lower-case mapping as used before the Latin filter.  DuckDB maps 'İ'
    to a bare 'i', so it is given its combining dot first.  DuckDB has no
    Final_Sigma rule; that only affects Greek tokens, which the Latin filter
    drops, so this is exact for Latin words but not for whole texts."""
    return f"lower(replace({col}, 'İ', 'i' || chr(775)))"


def split_whitespace_sql(col: str) -> str:
    return f"list_filter(regexp_split_to_array({col}, '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> '')"


def latin_filter_sql(list_sql: str) -> str:
    return f"list_filter({list_sql}, lambda w: regexp_full_match(w, '\\p{{Latin}}+'))"


def latin_words_sql(col: str) -> str:
    return latin_filter_sql(split_whitespace_sql(lowercase_sql(strip_punctuation_sql(col))))


# Counted pages: exact text/plain and a host.
PAGES_CTE = (f"pages AS (SELECT *, {HOST_SQL} AS host FROM crawl_records "
             f"WHERE mime = 'text/plain' AND ({HOST_SQL}) IS NOT NULL)")

# Distinct plain-text records with decoded text.
TEXTS_CTE = (f"texts AS (SELECT record_id, {payload_text_sql()} AS text FROM "
             f"(SELECT DISTINCT record_id, payload FROM crawl_records WHERE mime = 'text/plain'))")
