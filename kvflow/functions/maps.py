"""Conversions between maps and ordered lists of (name, value) rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, without evaluating ``value`` again for every element inside a lambda."""
    return F.transform(F.array(value), use)[0]


def last_rule_per_name(rules: Column, name: str, value: str) -> Column:
    """The last rule for each name, ordered by name. ``rules`` is an array of structs.

    ``map_from_entries`` accepts the result whatever the session's policy on repeated keys.
    """
    latest_first = F.transform(
        rules,
        lambda rule, place: F.struct(rule[name].alias("name"), (-place).alias("age")),
    )

    def winners(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda rule, place: ~rule["name"].eqNullSafe(
                F.get(ordered, place - 1)["name"]
            ),
        )

    def look_up(stored: Column) -> Column:
        return F.transform(
            _evaluate_once(F.sort_array(latest_first), winners),
            lambda rule: F.struct(
                rule["name"].alias(name), stored[-rule["age"]][value].alias(value)
            ),
        )

    return _evaluate_once(rules, look_up)


def sorted_entries(mapping: Column, name: str, value: str) -> Column:
    """A map's entries in ascending order of key, as structs with the two given field names."""
    return F.transform(
        F.sort_array(F.map_entries(mapping)),
        lambda entry: F.struct(entry["key"].alias(name), entry["value"].alias(value)),
    )
