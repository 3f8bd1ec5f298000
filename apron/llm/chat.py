"""Conversation formatting with round-trip validation.

The output follows the ChatML grammar::

    chat = { "<|im_start|>" role "\\n" content "<|im_end|>" "\\n" }

Neither role nor content may contain a control string, and a role may not contain a line feed. In
both, ``<\\|`` encodes ``<|``, ``<\\n`` encodes a line feed and ``<\\\\`` encodes ``<\\``.

Each turn is first rendered unescaped and parsed back. It is retried with stricter escaping until
the result matches the source, so ordinary text is never altered and no text can inject a turn.
"""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.functions.columns import ColumnOrName, to_column
from apron.llm.expressions import (
    code_points,
    let,
    prefix_scan,
    text_between,
    with_struct_fields,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>")
_TURN_SUFFIX = f"{TURN_END}\n"

_ESCAPE_ITSELF = ("<\\", "<\\\\")
_ESCAPE_LINE_FEED = ("\n", "<\\n")
_ESCAPE_CONTROL = tuple((control, f"<\\{control[1:]}") for control in CONTROL_STRINGS)
_UNESCAPE = (("<\\n", "\n"), ("<\\|", "<|"), ("<\\\\", "<\\"))
# Escaping strategies in the order they are tried, from least to most strict.
_ESCAPE_STRATEGIES = ((), _ESCAPE_CONTROL, (_ESCAPE_ITSELF, *_ESCAPE_CONTROL))


def format_chats(
    turns_df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return the ``formatted`` ChatML text and ``loss_spans`` for each ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers, so a very long conversation is never collected
    into one row; concatenating its parts in order gives the full text. The spans give the ``start``
    and exclusive ``end`` of the content of each turn whose role is in ``loss_roles``, as code point
    offsets within the part. ``n_escaped`` counts the turns that needed escaping. Each part is
    parsed back, and the job fails if the result differs from the source.

    Null roles and texts become empty strings, and rows with a null conversation ID are grouped
    together. Null turn numbers sort first. Ties are broken by role and then text, and duplicate
    rows are kept. Other columns are ignored.
    """
    source_row = F.struct(
        F.col(turn).alias("turn"),
        F.make_valid_utf8(F.coalesce(role, F.lit(""))).alias("role"),
        F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text"),
    )
    part = F.floor(F.col(turn) / turns_per_part)
    parts_df = (
        turns_df.select(
            F.col(conversation).alias("conv_id"),
            part.alias("part"),
            source_row.alias("row"),
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    source_turns = F.transform(
        "rows", lambda row: _turn_struct(row["role"], row["text"])
    )
    rendered = let(source_turns, lambda turns: _render_part(turns, loss_roles))
    return with_struct_fields(
        parts_df, rendered, ["formatted", "loss_spans", "n_escaped"]
    ).drop("rows")


def parse_chat(formatted: ColumnOrName) -> Column:
    """Parse ChatML into an array of unescaped ``role`` and ``text`` structs; null if malformed."""

    def parse_turn(segment: Column) -> Column:
        body = F.substr(segment, F.lit(len(TURN_START) + 1))
        role_end = F.instr(body, "\n")
        is_valid = segment.startswith(TURN_START) & (role_end > 0)
        is_valid &= reduce(
            operator.and_, (~body.contains(control) for control in CONTROL_STRINGS)
        )
        role = F.left(body, role_end - 1)
        content = F.substr(body, role_end + 1)
        return F.when(is_valid, _turn_struct(unescape(role), unescape(content)))

    def parse_turns(segments: Column) -> Column:
        turns = F.transform(F.slice(segments, 1, F.size(segments) - 1), parse_turn)
        is_terminated = F.element_at(segments, -1) == ""
        return let(
            turns,
            lambda parsed: F.when(
                is_terminated & F.forall(parsed, F.isnotnull), parsed
            ),
        )

    return let(F.split(formatted, re.escape(_TURN_SUFFIX)), parse_turns)


def extract_loss_texts(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract and unescape the text of each loss mask span."""
    return let(
        code_points(to_column(formatted)),
        lambda encoded: F.transform(
            spans,
            lambda span: unescape(text_between(encoded, span["start"], span["end"])),
        ),
    )


def unescape(content: Column) -> Column:
    """Decode the escape sequences in a role or content string."""
    return _apply_replacements(content, _UNESCAPE)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )


def _render_turn(written: Column) -> Column:
    header = F.concat(F.lit(TURN_START), written["role"], F.lit("\n"))
    return F.concat(header, written["text"], F.lit(_TURN_SUFFIX))


def _escape_for_round_trip(turn: Column) -> Column:
    """Escape the turn's role and text with the first strategy that round-trips."""

    def try_escape(escapes: Sequence[tuple[str, str]]) -> Column:
        role_escapes = (*escapes, _ESCAPE_LINE_FEED) if escapes else ()
        escaped = _turn_struct(
            _apply_replacements(turn["role"], role_escapes),
            _apply_replacements(turn["text"], escapes),
        )
        return let(
            escaped, lambda t: F.when(parse_chat(_render_turn(t)) == F.array(turn), t)
        )

    return F.coalesce(*map(try_escape, _ESCAPE_STRATEGIES))


def _render_part(turns: Column, loss_roles: Sequence[str]) -> Column:
    def build_loss_span(written: Column, turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(_TURN_SUFFIX)
        span = F.struct(
            (end - F.length(written["text"])).alias("start"), end.alias("end")
        )
        return F.when(turn["role"].isin(*loss_roles), span)

    def validate_round_trip(formatted: Column) -> Column:
        mismatch_error = F.raise_error(
            "A formatted conversation doesn't parse back into its turns"
        )
        return F.when(parse_chat(formatted) == turns, formatted).otherwise(
            mismatch_error
        )

    def build_part(written: Column) -> Column:
        end_offsets = prefix_scan(
            F.transform(written, lambda t: F.length(_render_turn(t))), operator.add
        )
        spans = F.transform(
            end_offsets, lambda end, i: build_loss_span(written[i], turns[i], end)
        )
        return F.struct(
            let(
                F.array_join(F.transform(written, _render_turn), ""),
                validate_round_trip,
            ).alias("formatted"),
            F.array_compact(spans).alias("loss_spans"),
            F.size(F.filter(written, lambda t, i: t != turns[i])).alias("n_escaped"),
        )

    return let(F.transform(turns, _escape_for_round_trip), build_part)
