"""Conversations as training examples, assembled from tokens.

Roles and texts are encoded by themselves and joined by reserved ids that no
text can produce, so what a user writes never acts as a control token. The
readable form escapes control strings in texts, reversibly. Where a turn lies
in its conversation, and which tokens count for the loss, follow from running
sums of token counts; no conversation is ever gathered in one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.packing import byte_level_encoding, byte_level_ids

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Text without control strings: every ``<|`` gets a backslash inside, as does every one that has some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def reserved_ids(vocabulary: str) -> tuple[int, int]:
    """Ids of the start and the end of a turn: the first two that the vocabulary leaves free."""
    free = byte_level_encoding(vocabulary).n_vocab
    return free, free + 1


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """A row for each row of ``turns(conv_id, turn, role, text)``, in the form a model is trained on.

    Columns: conv_id; number (from 0 by turn, ties by role and text);
    formatted, the turn in readable form; ids, its tokens as little-endian
    unsigned 32-bit integers; start, the conversation's tokens before it;
    loss_start and loss_end, the tokens within the turn that count for the
    loss, the text of assistant turns. A NULL role or text counts as empty, a
    NULL turn comes first, and repeated rows are turns of their own. Rows
    without conv_id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, end = reserved_ids(vocabulary)
        line_end = byte_level_ids("\n", vocabulary)
        for batch in batches:
            rows = []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                head, body = _escape_role(role) + "\n", escape(text)
                before, tokens = [start, *byte_level_ids(head, vocabulary)], byte_level_ids(body, vocabulary)
                ids = np.array([*before, *tokens, end, *line_end], "<u4")
                loss = len(before), len(before) + len(tokens) if role == TRAINED_ROLE else len(before)
                rows.append((f"{START}{head}{body}{END}\n", ids.tobytes(), len(ids), *loss))
            kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], names)

    names = ["conv_id", "turn", "formatted", "ids", "tokens", "loss_start", "loss_end"]
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    encoded = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *filled).mapInArrow(
        run, "conv_id bigint, turn bigint, formatted string, ids binary, tokens bigint, loss_start bigint, loss_end bigint"
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "formatted")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return encoded.select(
        "conv_id", (F.row_number().over(order) - 1).alias("number"), "formatted", "ids",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "loss_start", "loss_end",
    )


def read_turn(ids: np.ndarray, loss_start: int, loss_end: int, vocabulary: str) -> tuple[str, str, str]:
    """Role, text and the text under the loss mask, read back from a turn's tokens."""
    encoding = byte_level_encoding(vocabulary)
    start, end = reserved_ids(vocabulary)
    first, last = int(np.flatnonzero(ids == start)[0]), int(np.flatnonzero(ids == end)[0])
    role, _, text = encoding.decode(ids[first + 1 : last].tolist()).partition("\n")
    return _unescape_role(role), unescape(text), unescape(encoding.decode(ids[loss_start:loss_end].tolist()))
