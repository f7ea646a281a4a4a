"""Surrogate keys of the star schema."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(col: Column | str) -> Column:
    """MD5 of the exact UTF-8 text as 32 lower-case hex digits.

    No trimming or case folding: ``'Brazil'`` and ``'Brazil '`` get different
    keys. Non-string input is cast to its text form first, because Spark's
    ``md5`` accepts only strings and binaries.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c.cast("string"))


def md5_text(text: str) -> str:
    """The same key computed for one known text, as a literal a filter can push into a scan."""
    return hashlib.md5(text.encode("utf-8")).hexdigest()
