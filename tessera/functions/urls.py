"""Entity ids from detail URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text after the last slash once every trailing slash is removed.
_LAST_SEGMENT = r"([^/]*)/*\z"


def last_path_segment(url: Column) -> Column:
    """Last path segment of a URL, ignoring any number of trailing slashes."""
    return F.regexp_extract(url, _LAST_SEGMENT, 1)


def url_id(url: Column) -> Column:
    """The last path segment as a 64-bit integer when it is one or more ASCII digits, else NULL.

    Leading zeros are allowed; a value that does not fit in 64 bits is NULL.  ``try_cast`` keeps
    the expression safe under ANSI mode.
    """
    segment = last_path_segment(url)
    return F.when(segment.rlike(r"^[0-9]+\z"), segment.try_cast("bigint"))
