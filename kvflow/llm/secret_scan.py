"""Credential detection and redaction using native DataFrame operations.

High-confidence patterns are always reported. Others, such as a short password, a random-looking
string, a username or an endpoint, are usually harmless in isolation. They are reported only when an
interval join finds a complementary part of the credential nearby, in the same scope.
"""

from __future__ import annotations

import codecs
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvflow.llm.documents import let, pack, row_key, unpack, text_or_empty
from kvflow.session import materialize

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "password|passwd|secret|token|api_?key"
_KEY_NAME = "pwd(?!=/)|passphrase|(?:secret|access|account|private)_?key"
_PLAIN_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"

# A value may contain any punctuation. A quoted value ends at its closing quote. An unquoted value
# ends at whitespace, at the end of an enclosing string, or at a semicolon before the next setting.
_VALUE = (
    r"""(?=.{4})(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')[^'\n]++(?=')"""
    r"""|(?=\S{4})(?:[^\s\ufeff"';]++|["'](?![\s,;)\]}>/]|\z)"""
    r"""|;(?![\s"']|\z|[a-z_\x20]{1,32}=))++)"""
)

# Patterns for credential parts. Each is matched independently, leftmost first and without overlaps.
PATTERNS = {
    "assign": rf"(?i)({_SECRET_NAME}){_ASSIGNMENT_OPERATOR}({_PLAIN_VALUE_CHAR}+)",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "labelled": rf"(?i)(?:{_KEY_NAME}|{_SECRET_NAME})(?>{_ASSIGNMENT_OPERATOR}){_VALUE}|bearer\x20+{_PLAIN_VALUE_CHAR}{{16,}}",
    "opaque": r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_-]{24,}={0,2}",
    "url_login": r"//[^\s/:@]+:[^\s/@]+@",
    "account": (
        r"(?i)(?:user(?:_?name|[_\x20]?id)?|(?<![a-z])uid|login"
        r"|client_?id|app_?id|key_?id|account_?(?:name|s?id))"
        rf"{_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}"
    ),
    "endpoint": (
        r"""(?<=://)[^\s/"'<>]+"""
        rf"|(?i:host|server|endpoint){_ASSIGNMENT_OPERATOR}[A-Za-z0-9-]+\.[A-Za-z0-9.:-]+"
        r"|[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{2,5}"
    ),
}

# A scope ends at a blank line or an INI-style section header.
SCOPE_END = r"\n(?:\[[^\[\]\n]+\])?[\x20\t\r]*(?=\n)"

BASE_KINDS = ["assign", "access", "hex"]
HIGH_CONFIDENCE_KINDS = [*BASE_KINDS, "whole_assign"]
KINDS = [
    *HIGH_CONFIDENCE_KINDS,
    "short_assign",
    "labelled",
    "opaque",
    "url_login",
    "account",
    "endpoint",
]

# Maps each secret kind to the identifier and endpoint kinds it can pair with to form a credential.
COMPLEMENTARY_KINDS = {
    "assign": ["access", "account", "endpoint"],
    "short_assign": ["access", "account", "endpoint"],
    "labelled": ["access", "account", "endpoint"],
    "hex": ["access", "account"],
    "opaque": ["access", "account"],
    "url_login": ["endpoint"],
}

_MIN_ASSIGNED, _MIN_SHORT_ASSIGNED = 12, 4


def find_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by ``start``, then ``KINDS`` order.

    A span has code point offsets ``start`` and ``end`` (exclusive), a ``kind``, and a ``partner``:
    the start offset of its nearest complementary part, if any. ``BASE_KINDS`` are always reported:
    12 or more characters assigned to a name like ``password``, an access key id, and 16 or more hex
    digits. So is ``whole_assign``, which extends such an assignment to the end of a value that
    continues past punctuation. All other kinds require a partner within ``max_gap`` code points in
    the same scope. Of these, ``labelled`` is a value identified by its label: a key in a config
    file or connection string, a bearer token, or a password containing punctuation.

    Null or empty text has no spans. Rows are scanned independently, even if their ids are null or
    duplicated. Only offsets are shuffled and materialized, never the secrets themselves.
    """
    return _with_spans(docs, max_gap).select("key.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, max_gap: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans found by :func:`find_secrets` with ``mask``.

    All rows are returned. Overlapping or adjacent spans share one mask. Text with no spans,
    including null, is unchanged. An ``n_chars`` column is set to the resulting text length.
    """
    text, spans = F.col("row.text"), F.col("spans")

    def apply_mask(utf32_bytes: Column) -> Column:
        # UTF-32 is fixed-width, so code points can be indexed without scanning the preceding text.
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        segments = F.transform(
            "gaps", lambda gap: slice_text(gap["covered"], gap["start"])
        )
        tail = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.array_join(F.array_append(segments, tail), mask)

    redacted = F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), apply_mask)
    ).otherwise(text)
    return unpack(_with_spans(docs, max_gap), redacted)


def may_complete_a_secret(line: Column) -> Column:
    """Check whether ``line`` contains an identifier or endpoint that secret detection may need."""
    return _matches_any_kind(
        line, {kind for kinds in COMPLEMENTARY_KINDS.values() for kind in kinds}
    )


def may_hold_a_secret(text: Column) -> Column:
    """Check whether ``text`` has a candidate secret that a complementary part could confirm."""
    return _matches_any_kind(text, set(COMPLEMENTARY_KINDS))


def _matches_any_kind(text: Column, kinds: set[str]) -> Column:
    return reduce(
        or_,
        (text.rlike(pattern) for kind, pattern in PATTERNS.items() if kind in kinds),
    )


def _with_spans(docs: DataFrame, max_gap: int) -> DataFrame:
    """Return packed ``docs`` with their ``spans`` and the ``gaps`` before each merged span."""
    if max_gap < 1:
        raise ValueError("The gap between parts must be allowed at least one character")
    candidates = materialize(
        _find_candidates(
            docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        )
    )
    high_confidence = candidates.where(
        F.col("kind").isin(HIGH_CONFIDENCE_KINDS)
    ).select("key", "start", "kind", "end")
    findings = (
        high_confidence.unionByName(
            _link_candidates(candidates, max_gap), allowMissingColumns=True
        )
        .repartition("key")
        .groupBy("key", "start", "kind", "end")
        .agg(F.min("link")["partner"].alias("partner"))
        .withColumn("rank", F.array_position(F.lit(KINDS), F.col("kind")))
    )
    doc_window = Window.partitionBy("key").orderBy("start", "rank")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.struct(F.coalesce(prev_end, F.lit(0)).alias("covered"), "start")
    span = F.struct("start", "end", "kind", "partner").alias("span")
    spans_by_doc = (
        findings.withColumn(
            "gap", F.when(prev_end.isNull() | (prev_end < F.col("start")), gap)
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "rank", span)))["span"].alias(
                "spans"
            ),
            F.sort_array(F.collect_list("gap")).alias("gaps"),
        )
    )
    joined = pack(docs, key=row_key()).join(spans_by_doc, "key", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _classify_match(pattern_name: str, match: Column) -> Column:
    """Return the kind of a match, or null if it should be ignored."""
    if pattern_name == "assign":
        value_length = F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
        kind = F.when(value_length >= _MIN_ASSIGNED, "assign")
        return kind.when(value_length >= _MIN_SHORT_ASSIGNED, "short_assign")
    if pattern_name == "labelled":
        is_plain = match.rlike(rf"\A{PATTERNS['assign']}\z")
        has_suffix = match.rlike(
            rf"(?is)(?:{_SECRET_NAME}){_ASSIGNMENT_OPERATOR}{_PLAIN_VALUE_CHAR}{{{_MIN_ASSIGNED},}}+."
        )
        return F.when(has_suffix, "whole_assign").when(~is_plain, "labelled")
    if pattern_name == "opaque":
        return F.when(
            match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]"), "opaque"
        )
    return F.lit(pattern_name)


def _extract_matches(name: str, pattern: str) -> Column:
    """Extract the matches in ``text``, each with its length and distance from the previous one."""

    def build_match_struct(match: Column, skipped: Column) -> Column:
        return F.struct(
            F.lit(name).alias("pattern"),
            _classify_match(name, match).alias("kind"),
            F.length(skipped).alias("skipped"),
            F.length(match).alias("length"),
        )

    def annotate_matches(matches: Column) -> Column:
        skipped = F.slice(F.split("text", pattern), 1, F.size(matches))
        annotated = F.when(
            F.size(matches) > 0, F.zip_with(matches, skipped, build_match_struct)
        )
        return annotated.otherwise(F.array())

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), annotate_matches)


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return ``key``, ``scope``, ``kind``, ``start`` and ``end`` for every candidate match."""

    def append_scope_ends(match_array: Column) -> Column:
        return F.when(
            F.size(match_array) > 0,
            F.concat(match_array, _extract_matches("scope_end", SCOPE_END)),
        )

    match_array = let(
        F.concat(*(_extract_matches(*entry) for entry in PATTERNS.items())),
        append_scope_ends,
    )
    matches = texts.select("key", F.posexplode(match_array)).select(
        "key", "pos", "col.*"
    )
    pattern_window = Window.partitionBy("key", "pattern").orderBy("pos")
    end = F.sum(F.col("skipped") + F.col("length")).over(pattern_window)
    is_scope_end = F.col("kind") == "scope_end"
    scope = F.count_if(is_scope_end).over(Window.partitionBy("key").orderBy("start"))
    return (
        matches.repartition("key")
        .distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", scope)
        .where(~is_scope_end)
        .select("key", "scope", "kind", "start", "end")
    )


def _link_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Pair secrets with nearby complementary parts, returning a row for each side of each pair.

    The interval join is implemented as an equi-join on bins of ``max_gap`` code points. Matches of
    one pattern never overlap, so each bin holds few candidates regardless of text length.
    """

    def explode_bins(name: str, condition: Column, padding: int) -> DataFrame:
        first = (F.col("start") - padding) / max_gap
        last = (F.col("end") + padding) / max_gap
        bins = F.explode(F.sequence(F.floor(first), F.floor(last))).alias("bin")
        span = F.struct("start", "kind", "end").alias(name)
        return candidates.where(condition).select("key", "scope", bins, span)

    is_secret = F.col("kind").isin(list(COMPLEMENTARY_KINDS))
    secret, other = F.col("secret"), F.col("other")
    gap = F.greatest(secret["start"] - other["end"], other["start"] - secret["end"])
    kind_conditions = [
        (secret["kind"] == k) & other["kind"].isin(c)
        for k, c in COMPLEMENTARY_KINDS.items()
    ]
    pairs = (
        explode_bins("secret", is_secret, max_gap)
        .join(explode_bins("other", ~is_secret, 0), ["key", "scope", "bin"])
        .where((gap <= max_gap) & reduce(or_, kind_conditions))
    )
    linked_spans = (
        span.withField(
            "link", F.struct(gap.alias("gap"), partner["start"].alias("partner"))
        )
        for span, partner in ((secret, other), (other, secret))
    )
    return pairs.select("key", F.inline(F.array(*linked_spans)))
