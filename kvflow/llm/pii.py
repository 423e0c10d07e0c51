"""PII detection and redaction using anchor expansion.

A single Aho-Corasick automaton finds the *anchors* in a text: at-signs, URI schemes, the leading
digits of a number, and cue words such as "IBAN". A small parser runs only at those positions,
expanding the anchor to the full address or account number and validating it. Each parser reads a
character only a few times, so runtime is linear even on adversarial input. No shuffle is required.
"""

from __future__ import annotations

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from itertools import product
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvflow.llm.documents import map_values, pack, unpack, text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")

Bounds = tuple[int, int]


class _Anchor(NamedTuple):
    """An anchor's position in a text. ``floor`` is the end of the previous match of its kind."""

    text: str
    start: int
    end: int
    floor: int


class _DetectionRule(NamedTuple):
    """Detection rule for one PII kind. Invalid matches are dropped, not retried as substrings."""

    anchors: Iterable[str]
    expand: Callable[[_Anchor], Bounds | None]
    is_valid: Callable[[str], object] = bool


def _surrounding_matcher(
    leading_chars: str, pattern: str
) -> Callable[[_Anchor], Bounds | None]:
    """Build a matcher that scans left over ``leading_chars`` and matches ``pattern`` from there."""
    match_at = re.compile(pattern).match

    def expand(anchor: _Anchor) -> Bounds | None:
        start = anchor.start
        while start > anchor.floor and anchor.text[start - 1] in leading_chars:
            start -= 1
        match = match_at(anchor.text, start)
        return match and match.span()

    return expand


def _after_cue_matcher(pattern: str) -> Callable[[_Anchor], Bounds | None]:
    """Build a matcher for ``pattern`` after a cue word and any filler, e.g. ``account no.: ``."""
    filler = (
        r"""(?i:[\x20_]?(?:number|num|nummer|no|nr))?(?![A-Za-z])[\x20\t.:=#"']{0,8}+"""
    )
    match_at = re.compile(rf"{filler}({pattern})(?![0-9A-Za-z])").match

    def expand(anchor: _Anchor) -> Bounds | None:
        if anchor.start and anchor.text[anchor.start - 1].isalnum():
            return None
        match = match_at(anchor.text, anchor.end)
        return match and match.span(1)

    return expand


def _whole_token_matcher(
    token_chars: str, longest: int
) -> Callable[[_Anchor], Bounds | None]:
    """Build a matcher that expands both ways over ``token_chars`` and rejects partial words."""

    def expand(anchor: _Anchor) -> Bounds | None:
        text = anchor.text
        min_start = max(anchor.floor, anchor.start - longest)
        start = min_start + len(text[min_start : anchor.start].rstrip(token_chars))
        lookahead = text[anchor.end : anchor.end + longest]
        end = anchor.end + len(lookahead) - len(lookahead.lstrip(token_chars))
        if text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum():
            return None
        return start, start + len(text[start:end].rstrip("."))

    return expand


_HOUSE_AND_NAME = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?:\x20[A-Z][a-z'-]{1,19}){1,3}\Z")


def _match_street_address(anchor: _Anchor) -> Bounds | None:
    """Match the house number and capitalised name that precede a suffix such as "Street"."""
    text = anchor.text
    if (
        not text[anchor.start + 1].isupper()
        or text[anchor.end : anchor.end + 1].isalnum()
    ):
        return None
    match = _HOUSE_AND_NAME.search(
        text, max(anchor.floor, anchor.start - 70), anchor.start
    )
    return match and (match.start(), anchor.end)


def _has_digit_count(fewest: int, most: int, match: str) -> bool:
    return fewest <= sum(map(match.count, digits)) <= most


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    # Require three groups to exclude loopback addresses, and slices or scope operators in code.
    return len(list(filter(None, match.split(":")))) >= 3


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    if not _has_digit_count(14, 19, match):
        return False
    reversed_digits = [
        int(character) for character in reversed(match) if character in digits
    ]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def _is_iban(match: str) -> bool:
    """Validate the length and the ISO 13616 mod-97 checksum of an IBAN."""
    compact = match.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_social_security_number(match: str) -> bool:
    number = re.sub("[^0-9]", "", match)
    area = int(number[:3])
    group = int(number[3:5])
    serial = int(number[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _concat_combinations(*choices: Iterable[str]) -> list[str]:
    return list(map("".join, product(*choices)))


_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_SPELLED_AT = r"\x20?[\[(](?i:at)[\])]\x20?"
_SPELLED_DOT = r"(?:\.|\x20?[\[(](?i:dot)[\])]\x20?)"

# A URI counts as PII if it has login details, a profile path, or an identifying query parameter.
_PERSONAL_URI = re.compile(
    r"(?i)\A[a-z]+://[^/?#@]+@"
    r"|/(?:~|@|users?/|profiles?/|people/)[a-z0-9]"
    r"|[?&](?:e-?mail|phone|user(?:_?name|_?id)?|ssn)=[^&#]"
)

_RULES = {
    "email": _DetectionRule(
        ["@"],
        _surrounding_matcher(
            _EMAIL_LOCAL_CHARS,
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ),
    ),
    "ip": _DetectionRule(
        _concat_combinations(digits, ".", digits),
        _surrounding_matcher(digits, r"[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
    ),
    "card": _DetectionRule(
        _concat_combinations(digits, ["", " ", "-"], digits),
        _surrounding_matcher("", r"[0-9](?:[\x20-]?[0-9])++"),
        _is_card,
    ),
    "phone": _DetectionRule(
        _concat_combinations("+", digits),
        _surrounding_matcher("", r"\+[0-9][\x20().0-9-]+[0-9]"),
        partial(_has_digit_count, 10, 15),
    ),
    "spelled_email": _DetectionRule(
        _concat_combinations(["", " "], ["[at]", "(at)"]),
        _surrounding_matcher(
            _EMAIL_LOCAL_CHARS,
            rf"[A-Za-z0-9._%+-]++{_SPELLED_AT}[A-Za-z0-9-]++(?:{_SPELLED_DOT}[A-Za-z0-9-]++)++",
        ),
    ),
    "personal_uri": _DetectionRule(
        _concat_combinations(["http", "https", "ftp", "ssh"], ["://"]),
        _surrounding_matcher(
            ascii_letters, r"""[A-Za-z]++://[^\s<>"']*[^\s<>"'.,;:!?)\]]"""
        ),
        _PERSONAL_URI.search,
    ),
    "contact_uri": _DetectionRule(
        _concat_combinations(["mailto", "sip", "xmpp", "skype", "callto"], ":"),
        _surrounding_matcher(
            "",
            r"(?<![A-Za-z])[A-Za-z]++:[A-Za-z0-9+][A-Za-z0-9._%+@-]{1,253}[A-Za-z0-9]",
        ),
    ),
    "ipv6": _DetectionRule(
        _concat_combinations(":", hexdigits.lower()),
        _whole_token_matcher(hexdigits + ":.", longest=46),
        _is_ipv6,
    ),
    "mac": _DetectionRule(
        _concat_combinations(":", hexdigits.lower()),
        _whole_token_matcher(hexdigits + ":", longest=18),
        re.compile(r"[^:]{2}(?::[^:]{2}){5}").fullmatch,
    ),
    "street": _DetectionRule(
        _concat_combinations(
            " ", ["street", "avenue", "road", "lane", "drive", "boulevard"]
        ),
        _match_street_address,
    ),
    "local_phone": _DetectionRule(
        [
            "tel",
            "telephone",
            "telefon",
            "téléphone",
            "teléfono",
            "phone",
            "mobile",
            "fax",
        ],
        _after_cue_matcher(r"\(?[0-9][\x20()./0-9-]{5,22}[0-9]"),
        partial(_has_digit_count, 7, 15),
    ),
    "iban": _DetectionRule(
        ["iban"],
        _after_cue_matcher(
            r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
        ),
        _is_iban,
    ),
    "account": _DetectionRule(
        ["account", "acct", "konto", "compte", "cuenta"],
        _after_cue_matcher(r"[0-9](?:-?[0-9]){5,16}+"),
    ),
    "ssn": _DetectionRule(
        ["ssn", "social security"],
        _after_cue_matcher(r"[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}"),
        _is_social_security_number,
    ),
}

KINDS = tuple(_RULES)


def find_personal_data(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by ``start``, then ``KINDS`` order.

    A span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Each kind is
    matched independently, leftmost first and without overlaps, so spans of different kinds may
    overlap.

    - ``email``, ``ip`` (IPv4), ``card`` (Luhn-validated) and ``phone`` (with a leading plus sign)
      are the ``BASE_KINDS``. They are detected by format, as are ``ipv6``, ``mac``, ``street`` and
      ``spelled_email`` (e.g. ``ann [at] example [dot] org``).
    - ``personal_uri`` and ``contact_uri`` start with a URI scheme.
    - ``local_phone``, ``iban``, ``account`` and ``ssn`` follow a case-insensitive cue word.

    Null or empty text has no spans. Rows are scanned independently, including duplicate rows and
    those with duplicate or null ids. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    kinds = _validate_kinds(kinds)

    def scan_batch(texts: pa.Array) -> list:
        return [[_find_spans(text, kinds) for text in texts.to_pylist()]]

    schema = "spans array<struct<kind:string,start:long,end:long>>"
    return map_values(docs, _valid_utf8_text(), scan_batch, schema)


def redact_personal_data(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a mask such as ``[EMAIL]``.

    All rows are returned. Overlapping spans are merged and take the first span's mask. Text with no
    spans, including null, is unchanged. An ``n_chars`` column is set to the resulting text length.
    """
    kinds = _validate_kinds(kinds)

    def redact_text(text: str) -> str | None:
        segments, last_end = [], 0
        for kind, start, end in _find_spans(text, kinds):
            if start >= last_end:
                segments += text[last_end:start], f"[{kind.upper()}]"
            last_end = max(last_end, end)
        return "".join(segments) + text[last_end:] if segments else None

    def redact_batch(texts: pa.Array) -> list:
        return [list(map(redact_text, texts.to_pylist()))]

    packed = pack(docs, text=F.col("text"))
    redacted = map_values(
        packed, _valid_utf8_text(), redact_batch, "masked string", keep=["row"]
    )
    return unpack(redacted, F.coalesce("masked", "row.text"))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _validate_kinds(kinds: Sequence[str]) -> tuple[str, ...]:
    if not kinds or set(kinds) - set(KINDS):
        raise ValueError(f"Name one or more of the kinds {KINDS}")
    return tuple(kind for kind in KINDS if kind in kinds)


@cache
def _automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and candidate (kind, rule) pairs."""
    rules_by_anchor = defaultdict(dict)
    for kind in kinds:
        for anchor in _RULES[kind].anchors:
            rules_by_anchor[anchor][kind] = _RULES[kind]
    automaton = ahocorasick.Automaton()
    for anchor, rules in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), tuple(rules.items())))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str, kinds: tuple[str, ...]) -> list[tuple[str, int, int]]:
    # Unlike str.lower, this preserves code point offsets.
    lowercased = text.encode("latin-1", "replace").lower().decode("latin-1")
    spans = []
    last_match_end = dict.fromkeys(kinds, 0)
    for last_index, (length, rules) in _automaton(kinds).iter(lowercased):
        anchor_start = last_index + 1 - length
        for kind, rule in rules:
            if anchor_start < last_match_end[kind]:
                continue
            if bounds := rule.expand(
                _Anchor(text, anchor_start, last_index + 1, last_match_end[kind])
            ):
                start, last_match_end[kind] = bounds
                if rule.is_valid(text[start : last_match_end[kind]]):
                    spans.append((kind, *bounds))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
