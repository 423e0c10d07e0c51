"""Render conversations as training texts that are verified to parse back into the same turns.

Content is first rendered unescaped. The result is parsed and compared with the source, and the
first mismatched turn is escaped, repeating until the round trip succeeds. Text without conflicts
is therefore left unchanged, and text containing control strings cannot inject a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kvflow.llm.documents import SLICE_BYTES, text_or_empty
from kvflow.operators.joins import lookup_join
from kvflow.operators.python_values import to_python
from kvflow.session import map_batches, materialize

Turn = tuple[str, str]

_PART_SCHEMA = (
    "conv_id long, section long, part long, text string, "
    "loss_spans array<struct<start:long,end:long>>, n_escaped long"
)
_SUMMARY_SCHEMA = (
    "summary struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,"
    "formatted_chars:long,n_escaped:long>"
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template with grammar ``(opener content closer)*`` and two control strings per role.

    For any other role, the name is written between the first two strings of ``other`` and the third
    closes the turn. Escaping inserts a backslash after the first character of a control string, as
    in ``<\/s>``, which also hides it from tokenizers. Already escaped text gets another backslash.
    """

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if len({*self._roles_by_opener, self.other[0]}) <= len(self.roles):
            raise ValueError("Each role needs an opener of its own")

    @cached_property
    def _controls(self) -> list[str]:
        controls = {control for pair in self.roles.values() for control in pair} | {
            *self.other
        }
        return sorted(controls, key=lambda control: (-len(control), control))

    @cached_property
    def _roles_by_opener(self) -> dict[str, str]:
        return {opener: role for role, (opener, _) in self.roles.items()}

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _control_head(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in self._controls
        )
        return re.compile("|".join(patterns))

    def escape(self, content: str) -> str:
        return self._control_head.sub(lambda match: match[0] + "\\", content)

    def unescape(self, content: str) -> str:
        return self._control_head.sub(
            lambda match: match[0].removesuffix("\\"), content
        )

    def parse(self, text: str) -> Iterator[Turn | None]:
        """Yield the turns of ``text`` in order. On a syntax error, yield None and stop."""
        tokens, position = self._control.finditer(text), 0

        def read_until(control: str) -> str | None:
            nonlocal position
            token = next(tokens, None)
            if token is None or token[0] != control:
                return None
            content, position = text[position : token.start()], token.end()
            return self.unescape(content)

        for opener in tokens:
            is_adjacent, position = opener.start() == position, opener.end()
            if opener[0] == self.other[0]:
                turn = read_until(self.other[1]), read_until(self.other[2])
            else:
                role = self._roles_by_opener.get(opener[0])
                turn = role, None if role is None else read_until(self.roles[role][1])
            if not is_adjacent or None in turn:
                yield None
                return
            yield turn
        if position < len(text):
            yield None

    def _frame(self, role: str, content: str, escaped: bool) -> tuple[str, str, str]:
        maybe_escape = self.escape if escaped else str
        fallback_delimiters = (
            self.other[0] + maybe_escape(role) + self.other[1],
            self.other[2],
        )
        opener, closer = self.roles.get(role, fallback_delimiters)
        return opener, maybe_escape(content), closer

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]], int]:
        """Return the text, the trained role's content spans and the number of escaped turns."""
        frames = [self._frame(*turn, escaped=False) for turn in turns]
        escaped_indices = set()
        # Resume parsing at the last escaped turn. Only a clean pass over the full text ends the loop.
        resume_index = 0
        while (
            conflict := self._first_conflict(frames, turns, resume_index)
        ) is not None or resume_index:
            if conflict in escaped_indices:
                raise ValueError(
                    "This template's control strings overlap and cannot be escaped"
                )
            if conflict is not None:
                frames[conflict] = self._frame(*turns[conflict], escaped=True)
                escaped_indices.add(conflict)
            resume_index = conflict or 0

        spans, position = [], 0
        for (role, _), (opener, content, closer) in zip(turns, frames):
            start = position + len(opener)
            position = start + len(content) + len(closer)
            if role == self.trained_role:
                spans.append((start, start + len(content)))
        return "".join(map("".join, frames)), spans, len(escaped_indices)

    def _first_conflict(
        self, frames: list[tuple], turns: list[Turn], start: int
    ) -> int | None:
        parsed = self.parse("".join(map("".join, frames[start:])))
        pairs = enumerate(zip_longest(parsed, turns[start:], fillvalue=()), start)
        return next(
            (
                min(i, len(turns) - 1)
                for i, (actual, expected) in pairs
                if actual != expected
            ),
            None,
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_part: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, ordered by ``turn``.

    Returns ``conv_id``, ``section``, ``part``, the ``text``, its ``loss_spans`` in code points and
    ``n_escaped``, the number of turns that needed escaping. A conversation of up to
    ``turns_per_part`` turns becomes one row with ``is_whole`` set, however its turns are numbered.
    A longer one is partitioned into sections of that many turn numbers, each split into parts of at
    most that many turns. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation.
    """

    def render_parts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, section, is_whole), section_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            turns = map(itemgetter(3, 4), section_rows)
            part = 0
            while chunk := list(islice(turns, turns_per_part)):
                yield conv_id, section, part, *template.render(chunk), is_whole
                part += 1

    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    normalized_df = turns_df.select(
        conv_id,
        F.struct(conv_id).alias("key"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        "turn",
    )
    long_convs_df = materialize(
        normalized_df.groupBy("key").count().where(F.col("count") > turns_per_part)
    )
    is_whole = F.col("count").isNull().alias("is_whole")
    section = F.when(is_whole, 0).otherwise(F.floor(F.col("turn") / turns_per_part))
    sorted_df = (
        lookup_join(normalized_df, long_convs_df, "key", spread_by="turn")
        .select("conv_id", section.alias("section"), is_whole, "role", "text", "turn")
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
    )
    return _map_rows(sorted_df, render_parts, f"{_PART_SCHEMA}, is_whole boolean")


def summarize_formatted(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute each conversation's sizes and digests from only its rendered texts and loss spans.

    ``turns_sha256`` hashes the role, newline, text and newline of every parsed turn, and
    ``loss_sha256`` the unescaped text within the loss spans. Single-row conversations are
    summarized before the shuffle. SHA-256 is sequential, so all parts of a longer conversation
    stream through one task.
    """

    def summarize(parts: Iterable[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_escaped = 0
        for conv_id, _, _, text, spans, part_n_escaped, summary in parts:
            if summary:
                return summary
            formatted_chars = formatted_chars + len(text)
            n_escaped = n_escaped + part_n_escaped
            for turn in template.parse(text):
                if turn is None:
                    raise ValueError(
                        f"Conversation {conv_id} does not follow the template"
                    )
                turns_hash.update("{}\n{}\n".format(*turn).encode())
                n_turns += 1
            for loss_text in (
                template.unescape(text[start:end]) for start, end in spans
            ):
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_escaped,
        )

    def summarize_whole(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *part, is_whole in rows:
            row = (*part, None)
            yield (*part[:3], None, None, None, summarize([row])) if is_whole else row

    def summarize_remaining(rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (conv_id, summarize(parts))
            for conv_id, parts in groupby(rows, itemgetter(0))
        )

    parts_df = formatted_df.select(*StructType.fromDDL(_PART_SCHEMA).names, "is_whole")
    sorted_df = (
        _map_rows(parts_df, summarize_whole, f"{_PART_SCHEMA}, {_SUMMARY_SCHEMA}")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "part")
    )
    summaries_df = _map_rows(
        sorted_df, summarize_remaining, f"conv_id long, {_SUMMARY_SCHEMA}"
    )
    return summaries_df.select("conv_id", "summary.*")


def _map_rows(
    df: DataFrame, func: Callable[[Iterable], Iterable], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batches: _to_record_batches(func(_rows(batches)), arrow_schema),
        schema,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(to_python, batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) if isinstance(value, str) else 64 for value in row)
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
