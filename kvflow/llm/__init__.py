"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``bigint`` column ``doc_id`` and a string column ``text``. Each operator
reads only the columns it names, so other columns never collide with its own. Those pass through
unchanged, with two exceptions: rewriting ``text`` also updates ``n_chars``, and sharding replaces
``shard``. Operators read text of any length without truncation and return no rows for empty input.
Nothing else in :mod:`kvflow` depends on this package.
"""
