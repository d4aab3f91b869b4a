"""Per-conversation digests of formatted conversations, to compare them with their source."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from sourcegauge.functions.shipping import ship_by_value
from sourcegauge.llm.chat import Template, read_turns

ship_by_value(__name__)


def digest_conversations(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation of ``format_conversations``, read back from its text.

    ``turns_sha256`` covers role, newline, message, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask, unescaped;
    ``formatted_chars`` all text as written. The input must come straight from
    ``format_conversations``, whose partitions hold each conversation together.
    """
    template = template or Template()
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row(state) -> list:
        conversation, n, turns, loss_chars, loss, chars = state
        return [conversation, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

    def run(batches):
        state = None
        id_type = None
        for batch in batches:
            id_type, done = batch.schema.field(0).type, []
            turns = read_turns(batch.column(1).to_pylist(), template)
            for conversation, (role, text, learnt, length) in zip(batch.column(0).to_pylist(), turns, strict=True):
                if state is None or state[0] != conversation:
                    if state is not None:
                        done.append(row(state))
                    state = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learnt)
                state[4].update(learnt.encode())
                state[5] += length
            yield table(done, id_type)
        if state is not None:
            yield table([row(state)], id_type)

    def table(rows: list[list], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = (
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return formatted.select("conv_id", "segments").mapInArrow(run, schema)
