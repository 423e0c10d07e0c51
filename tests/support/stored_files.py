"""Read the records in a ``seq_files`` table with the naive reference parser."""

import re
from collections import defaultdict

from tests.support import naive_files
from tests.support.tables import read_table_rows

COUNT_FILES_PATTERN = "/data/counts/[^/]+/[^/]+/[^/]+"


def parse_matching_files(data_dir, pattern=".*") -> dict[str, naive_files.ParsedFile]:
    """Parse the non-hidden files whose path matches the regex ``pattern``."""
    return {
        path: naive_files.parse(content)
        for path, _, content in read_table_rows(data_dir, "seq_files")
        if re.fullmatch(pattern, path) and not re.search("/[_.]", path)
    }


def read_matching_records(data_dir, pattern=COUNT_FILES_PATTERN) -> list[tuple]:
    """Return (path, key, value) for every record in the non-hidden files matching ``pattern``."""
    files = parse_matching_files(data_dir, pattern)
    return [
        (path, *record) for path, parsed in files.items() for record in parsed.records
    ]


def group_values_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
