"""The host of a URL, as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any scheme, optional user info, then a bracketed IPv6 literal or the
# characters up to the first '/', '?', '#' or ':'.  Case, 'www.', brackets,
# underscores and non-ASCII letters are kept as written.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"

# The host pattern matches exactly the URLs that start with 'scheme://':
# everything after that prefix may be empty.
SCHEME_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*://"

# The first query parameter named q, with or without a value.
SEARCH_PATTERN = r"^[^?#]*\?(?:[^&#]*&)*?q(?:=([^&#]*))?(?:[&#]|$)"


def url_host(url: Column | str) -> Column:
    """The URL's host without user info or port; null when the URL is null
    or has no ``scheme://`` prefix (no scheme, '//host', 'dns:host', '')."""
    c = F.col(url) if isinstance(url, str) else url
    return F.when(has_host(c), extract_host(c))


def has_host(url: Column | str) -> Column:
    """True when ``url_host`` gives a host (null URL: null)."""
    c = F.col(url) if isinstance(url, str) else url
    return c.rlike(SCHEME_PREFIX)


def extract_host(url: Column | str) -> Column:
    """The host of a URL already known to have one (see ``has_host``)."""
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(c, HOST_PATTERN, 1)


def url_search(url: Column | str) -> Column:
    """What a URL searches for: its first query parameter named ``q``, '+' read
    as a space and percent signs decoded as UTF-8.  A percent sign without two
    hex digits stays.  Null without such a parameter."""
    c = F.col(url) if isinstance(url, str) else url
    value = F.regexp_extract(c, SEARCH_PATTERN, 1)
    return F.when(c.rlike(SEARCH_PATTERN), F.url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25")))
