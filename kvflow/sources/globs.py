"""Spark's path glob syntax: ``*``, ``?``, ``[a-c]``, ``[!a]``, ``{a,b}`` and ``\\`` escapes.

Wildcards never match across a path separator.
"""

from __future__ import annotations

import re
from functools import lru_cache

_SPECIAL_CHARS = re.compile(r"[*?\[\]{}\\]")
_LITERAL_PREFIX = re.compile(r"(?:[^*?\[{\\]+|\\.)*", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TOKEN = re.compile(r"\\.|\[[!^]?[^\]]+\]|\{[^{}]*\}|.", re.DOTALL)


def escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _SPECIAL_CHARS.sub(r"\\\g<0>", path)


def split_at_wildcard(glob: str) -> tuple[str, str | None, str]:
    """Split ``/a/b*/c`` into the directory ``/a``, the pattern ``b*`` and the remainder ``/c``.

    For a glob without wildcards, return the full unescaped path and no pattern.
    """
    literal_prefix = _LITERAL_PREFIX.match(glob)[0]
    if literal_prefix == glob:
        return _ESCAPED.sub(r"\1", glob), None, ""
    folder = literal_prefix.rpartition("/")[0]
    pattern, slash, rest = glob[len(folder) + 1 :].partition("/")
    return _ESCAPED.sub(r"\1", folder), pattern, slash + rest


def _token_to_regex(match: re.Match) -> str:
    token = match[0]
    if len(token) == 1:
        return {"*": ".*", "?": "."}.get(token) or re.escape(token)
    if token[0] == "\\":
        return re.escape(token[1])
    body = token[1:-1]
    if token[0] == "{":
        return (
            "(?:"
            + "|".join(_TOKEN.sub(_token_to_regex, part) for part in body.split(","))
            + ")"
        )
    negation, members = ("^", body[1:]) if body[0] in "!^" else ("", body)
    return "[" + negation + "-".join(map(re.escape, members.split("-"))) + "]"


@lru_cache(maxsize=1024)
def name_regex(pattern: str) -> re.Pattern:
    """Compile a single path segment of a glob into a regular expression."""
    return re.compile(_TOKEN.sub(_token_to_regex, pattern), re.DOTALL)
