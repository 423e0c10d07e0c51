"""Web request constants and predicates shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log values that, like null, mean the request had no cookie.
NO_COOKIE = ("", "-")

# An inactivity gap longer than this starts a new session.
SESSION_GAP_SECONDS = 1800


def has_cookie() -> Column:
    return F.col("cookie").isNotNull() & ~F.col("cookie").isin(*NO_COOKIE)


def is_valid_visit() -> Column:
    """Return whether a request has both a cookie and a timestamp."""
    return has_cookie() & F.col("hit_time").isNotNull()


def is_error() -> Column:
    return F.col("http_status") >= 400
