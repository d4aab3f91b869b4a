"""Conversations as training text with a loss mask.

A template names the roles, the control strings around a turn and the order in
which roles may follow each other. A state machine walks through each
conversation and turns every message into segments of text, each marked with
whether the model learns from it. Control strings inside messages are escaped so
that they never appear there, and reading the text back restores them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from sourcegauge.functions.shipping import ship_by_value

ship_by_value(__name__)


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learnt, and which role may follow which."""

    header: str = "### "
    after_role: str = ": "
    end: str = " </turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    titles: dict[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant", "tool": "Tool"}
    )
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(
        default_factory=lambda: {
            None: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "tool"}),
            "tool": frozenset({"assistant"}),
        }
    )

    def escape(self, text: str, *more: str) -> str:
        """``text`` with a backslash inside every control string, and each backslash doubled."""
        controls = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in (*self.controls, *more))
        return re.sub(rf"(\\)|({controls})", lambda m: "\\\\" if m[1] else m[2] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def title(self, role: str) -> str:
        """The role's title; a role without one is written as itself after a question mark."""
        return self.titles.get(role) or "?" + self.escape(role, self.after_role)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as (text, learnt) segments."""
        opening = f"{self.header}{self.title(role)}{self.after_role}"
        return [(opening, False), (self.escape(text), role in self.learnt), (self.end, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and message of one formatted turn."""
        title, _, rest = turn.removeprefix(self.header).partition(self.after_role)
        roles = {title: role for role, title in self.titles.items()}
        role = roles[title] if title in roles else self.unescape(title.removeprefix("?"))
        return role, self.unescape(rest[: rest.index(self.end)])


SEGMENTS = "array<struct<text:string,loss:boolean>>"


def format_conversations(messages: DataFrame, template: Template | None = None) -> DataFrame:
    """``conv_id, turn, in_order, segments``, one row per message of ``conv_id, turn, role, text``.

    Rows of a conversation stand together, by turn, within one partition, and are
    written one after the other; no conversation is held in memory as a whole. A null
    role or text counts as empty. ``in_order`` is false where the template does not
    allow the role at that place; the turn is still written and the next one is
    judged from it. Repeated rows are turns of their own.
    """
    template = template or Template()
    rows = (
        messages.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def run(batches):
        current, last = object(), None
        for batch in batches:
            in_order, written = [], []
            ids, roles, texts = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for conversation, role, text in zip(ids, roles, texts, strict=True):
                if conversation != current:
                    current, last = conversation, None
                role = role or ""
                in_order.append(role in template.follows.get(last, frozenset()))
                written.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")])
                last = role
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(in_order, pa.bool_()), pa.array(written, segment)],
                ["conv_id", "turn", "in_order", "segments"],
            )

    return rows.mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, in_order boolean, segments {SEGMENTS}")


def read_turns(rows: Iterable[list[dict]], template: Template) -> Iterator[tuple[str, str, str, int]]:
    """Role, message, learnt text and formatted length of each turn, read from its segments."""
    for segments in rows:
        whole = "".join(s["text"] for s in segments)
        learnt = template.unescape("".join(s["text"] for s in segments if s["loss"]))
        yield *template.read(whole), learnt, len(whole)
