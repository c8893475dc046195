"""A digest of formatted conversations, read back from their tokens, to prove that nothing was lost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlens.llm.chat import format_turns, read_turn

COLUMNS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and digest each conversation as read back.

    turns_sha256 covers role and text of every turn, each followed by a line
    break; loss_sha256 the text under the loss mask. Turns stream by in order,
    so a conversation of any length needs little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, turns, loss, counts = None, None, None, None

        def result() -> list:
            return [now[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]

        for batch in batches:
            done = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "formatted", "ids", "loss_start", "loss_end"))
            for conv_id, formatted, ids, loss_start, loss_end in zip(*columns):
                if now != (conv_id,):
                    if now:
                        done.append(result())
                    now, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, text, trained = read_turn(np.frombuffer(ids, "<u4"), loss_start, loss_end, vocabulary)
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(formatted)]
            if done:
                yield _batch(done)
        if now:
            yield _batch([result()])

    # The running sums leave each conversation's turns in order within one task.
    return format_turns(turns, vocabulary).mapInArrow(run, COLUMNS)


def _batch(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)
