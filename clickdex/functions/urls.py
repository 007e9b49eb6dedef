"""Referrer URL normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_host(referrer: Column | str) -> Column:
    """Extract the host from a host name or URL, without scheme, ``www.``, port or path. Return null if empty.

    Only A to Z are lowercased, because host names are case-insensitive only for ASCII.
    """
    lowercased = F.translate(
        F.trim(referrer), string.ascii_uppercase, string.ascii_lowercase
    )
    host = F.regexp_extract(lowercased, r"^(?:https?://)?(?:www\.)?([^/?#:]*)", 1)
    return F.nullif(host, F.lit(""))
