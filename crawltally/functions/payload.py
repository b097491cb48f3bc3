"""Decoding of archive record payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(payload: Column | str) -> Column:
    """Payload bytes decoded as UTF-8; each maximal ill-formed subsequence
    becomes one U+FFFD.  Never fails, also on binary payloads."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(c.cast("string"))
