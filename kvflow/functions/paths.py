"""Column expressions for slash-separated paths, using string operations and no file access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_path(path: Column, home: Column) -> Column:
    """Resolve a user-supplied path to a normalized absolute path, or null if it is null or empty.

    A leading ``scheme://host:port`` is dropped, relative paths are resolved against ``home``, and
    ``..`` never goes above ``/``.
    """
    local_path = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "/")
    absolute_path = F.when(local_path.startswith("/"), local_path).otherwise(
        F.concat(home, F.lit("/"), local_path)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", _strip_base_name(acc))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    return F.when(
        path != "",
        F.aggregate(
            F.split(absolute_path, "/"), F.lit(""), apply_segment, _root_if_empty
        ),
    )


def _strip_base_name(path: Column) -> Column:
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def _root_if_empty(path: Column) -> Column:
    return F.when(path == "", "/").otherwise(path)


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def name_from_end(path: Column, position: int) -> Column:
    """Return the segment at ``position`` from the end: 1 is the base name, 2 its parent's name."""
    return F.split_part(path, F.lit("/"), F.lit(-position))


def extension(path: Column) -> Column:
    """Return the lowercase text after the base name's last dot, or "" if it has no dot."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)\z", 1))


def parent_path(path: Column) -> Column:
    """Return the parent directory of ``path``, or null for ``/``."""
    return F.when(path != "/", _root_if_empty(_strip_base_name(path)))


def child_path(directory: Column, name: Column) -> Column:
    return F.when(name == "", directory).otherwise(
        F.concat(_with_trailing_slash(directory), name)
    )


def _with_trailing_slash(directory: Column) -> Column:
    return F.when(directory == "/", directory).otherwise(
        F.concat(directory, F.lit("/"))
    )


def is_descendant(path: Column, directory: Column) -> Column:
    """Return whether ``directory`` is an ancestor of ``path``; ``/a/bc`` is not under ``/a/b``."""
    return path.startswith(_with_trailing_slash(directory)) & (path != directory)


def path_and_ancestors(path: Column) -> Column:
    """Return an array of the path and its ancestors, e.g. ``[/, /a, /a/b]`` for ``/a/b``."""
    depth = F.when(path == "/", 1).otherwise(F.size(F.split(path, "/")))
    return F.transform(
        F.sequence(F.lit(1), depth),
        lambda level: _root_if_empty(
            F.call_function("substring_index", path, F.lit("/"), level)
        ),
    )


def strip_root(path: Column, root: str) -> Column:
    """Remove the ``root`` prefix from a path under it, keeping the leading ``/``."""
    return F.substr(path, F.lit(len(root) + 1))


def has_hidden_name(path: Column) -> Column:
    """Return whether the base name starts with ``_`` or a dot."""
    return base_name(path).rlike("^[_.]")


def has_hidden_part(path: Column) -> Column:
    """Return whether any path segment starts with ``_`` or a dot."""
    return path.rlike("/[_.]")


def is_valid_path(path: Column) -> Column:
    """Return whether file systems accept the path: no segment has a NUL or exceeds 255 bytes."""
    return ~path.contains("\0") & F.forall(
        F.split(path, "/"), lambda n: F.octet_length(n) <= 255
    )


def escape_glob(path: Column) -> Column:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return F.regexp_replace(path, r"[*?\[\]{}\\]", r"\\$0")


def wildcard_to_glob(pattern: Column) -> Column:
    """Convert a wildcard pattern to a glob by escaping every metacharacter except ``*``."""
    return F.regexp_replace(pattern, r"[?\[\]{}\\]", r"\\$0")


def matches_any(name: Column, patterns: Column) -> Column:
    """Return whether the whole name matches any ``*`` pattern. A null array matches every name."""

    def matches(pattern: Column) -> Column:
        escaped = F.regexp_replace(pattern, r"[%_\\]", r"\\$0")
        return F.coalesce(F.like(name, F.translate(escaped, "*", "%")), F.lit(False))

    return patterns.isNull() | F.exists(patterns, matches)
