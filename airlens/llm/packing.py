"""Packing of tokenised documents into fixed-length sequences with a controlled mixture of sources.

Every source is a queue of documents. Windows of several sequences are served
by deficit round-robin: each queue earns its share of every window, a queue
served less than it earned carries the deficit on, and the next window pays it
back. The balance after any number of windows follows from the shares alone,
so every task can start at any window with the deficits that the windows
before it leave, and documents are cut and placed where they lie: only token
counts are shuffled, never tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.bpe import BYTE_LEVEL_PATTERN, byte_symbols, encoder
from airlens.llm.tables import broadcast_if_small, stored

SEQUENCE = 1024
SEQUENCES_PER_WINDOW = 64
_OUT_ROWS = 20_000
#: White space on which the faster library's split expression runs out of stack.
_LONG_SPACE = re.compile(r"\s{100000}")


@lru_cache
def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizers`` JSON file, for the faster library with the same ids."""
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    octets = {c: b for b, c in enumerate(byte_symbols())}
    return tiktoken.Encoding(
        os.path.basename(vocabulary),
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks={bytes(octets[c] for c in t): i for t, i in spec["model"]["vocab"].items()},
        special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
    )


def byte_level_ids(text: str, vocabulary: str, special: bool = False) -> np.ndarray:
    """Token ids of a text; with ``special``, the vocabulary's special strings in it get their own ids."""
    if _LONG_SPACE.search(text):
        return np.frombuffer(b"".join(encoder(vocabulary).stream(text, special)), "<u4")
    encoding = byte_level_encoding(vocabulary)
    allowed = encoding.special_tokens_set if special else set()
    return encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


def fair_shares(weights: list[int], tokens: int) -> list[int]:
    """``tokens`` dealt to queues by weight, each time to the queue whose deficit is most overdue.

    Shares never shrink as ``tokens`` grows, and sum to it exactly.
    """
    total = sum(weights)
    shares = [(2 * tokens * w + total) // (2 * total) for w in weights]
    while (rest := tokens - sum(shares)) > 0:
        shares[max(range(len(weights)), key=lambda q: (Fraction(weights[q], 2 * shares[q] + 1), -q))] += 1
    while rest < 0:
        shares[min((q for q, n in enumerate(shares) if n), key=lambda q: (Fraction(weights[q], 2 * shares[q] - 1), -q))] -= 1
        rest += 1
    return shares


class RoundRobin:
    """Where every token of every queue is served.

    ``lengths`` are the queues' tokens. With ``weights``, windows keep to those
    shares for as long as every queue can pay; what is left then, and
    everything without weights, is served in proportion to what each queue
    still holds, so that all queues end together.
    """

    def __init__(self, lengths: list[int], window: int, weights: list[int] | None = None):
        self.window, self.weights, self.total = window, weights, sum(lengths)
        self.mixed = 0
        if weights:
            low, high = 0, self.total // window
            while low < high:
                middle = (low + high + 1) // 2
                fits = all(n <= m for n, m in zip(fair_shares(weights, middle * window), lengths))
                low, high = (middle, high) if fits else (low, middle - 1)
            self.mixed = low * window
        first = fair_shares(weights, self.mixed) if self.mixed else [0] * len(lengths)
        self.first, self.left = first, [n - m for n, m in zip(lengths, first)]
        self.sent = lru_cache(1024)(self._sent)

    def _sent(self, windows: int) -> list[int]:
        """Tokens that each queue has sent after so many windows."""
        tokens = min(windows * self.window, self.total)
        if tokens <= self.mixed:
            return fair_shares(self.weights, tokens) if tokens else [0] * len(self.left)
        return [a + b for a, b in zip(self.first, fair_shares(self.left, tokens - self.mixed))]

    def places(self, queue: int, start: int, tokens: int) -> Iterator[tuple[int, int]]:
        """(position in the packed stream, length) of each part of a queue's tokens from ``start`` on."""
        low, high = 0, -(-self.total // self.window)
        while low + 1 < high:
            middle = (low + high) // 2
            low, high = (middle, high) if self.sent(middle)[queue] <= start else (low, middle)
        end = start + tokens
        while start < end:
            before, after = self.sent(low), self.sent(low + 1)
            length = min(end, after[queue]) - start
            if length > 0:
                ahead = sum(after[:queue]) - sum(before[:queue])
                yield low * self.window + ahead + start - before[queue], length
                start += length
            low += 1


def sequence_bounds(total: int, sequence: int) -> list[int]:
    """Ends of the sequences after the last full one: the rest split into powers of two, which need no padding."""
    end, bounds = total // sequence * sequence, []
    for bit in reversed(range(sequence.bit_length())):
        if (total % sequence) >> bit & 1:
            end += 1 << bit
            bounds.append(end)
    return bounds


def tokenise(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Token ids of every row of ``docs(doc_id, source, text)`` with its place in its source's queue within its task.

    Columns: doc_id, task, queue (the source, '' for NULL), start, tokens, ids
    (little-endian unsigned 32-bit integers, ``end_id`` last).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            starts, counts, ids = [], [], []
            for queue, text in zip(batch["queue"].to_pylist(), batch["text"]):
                found = byte_level_ids(text.as_py(), vocabulary, special=True)
                starts.append(held[queue])
                counts.append(len(found) + 1)
                ids.append(np.append(found, end_id).astype("<u4").tobytes())
                held[queue] += len(found) + 1
            columns = [pa.array([task] * len(ids), pa.int32()), batch["queue"], pa.array(starts, pa.int64()),
                       pa.array(counts, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], TOKEN_COLUMNS)

    text, queue = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in (("text", "text"), ("source", "queue")))
    return docs.select(F.col("doc_id").cast("bigint"), queue, text).mapInArrow(
        run, "doc_id bigint, task int, queue string, start bigint, tokens bigint, ids binary"
    )


TOKEN_COLUMNS = ["doc_id", "task", "queue", "start", "tokens", "ids"]
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 0,
    sequence: int = SEQUENCE,
    sequences_per_window: int = SEQUENCES_PER_WINDOW,
    mixture: dict[str, int] | None = None,
) -> DataFrame:
    """Pack every token of ``docs(doc_id, source, text)`` into sequences; a row for each piece of a document.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit integers), ids_crc32 of those bytes,
    doc_tokens, sequence_id, offset (in the sequence). ``end_id`` follows each
    document. A NULL text counts as empty, so its document is one token; rows
    without source share a queue; repeated rows are packed each. No documents
    give no rows.

    All sequences hold exactly ``sequence`` tokens, a power of two, but for the
    last ones: the rest of the stream is split into smaller powers of two, so
    nothing is padded. ``mixture`` gives target weights by source (a source
    that it leaves out waits until the others run low); by default windows keep
    the proportions that the sources have in the corpus. The number of sources
    must fit the driver's memory.
    """
    tokens = stored(tokenise(docs, vocabulary, end_id), "tokens")
    in_task = tokens.groupBy("queue", "task").agg(F.sum("tokens").alias("sent"))
    before = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(in_task.withColumn("ahead", F.coalesce(F.sum("sent").over(before), F.lit(0))), "queue_places")
    lengths = {r.queue: r.sent for r in places.groupBy("queue").agg(F.sum("sent").alias("sent")).sort("queue").collect()}
    numbers = {q: i for i, q in enumerate(lengths)}
    weights = [mixture.get(q, 0) for q in lengths] if mixture else None
    window, total = sequence * sequences_per_window, sum(lengths.values())
    full, last = total // sequence * sequence, sequence_bounds(total, sequence)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        served = RoundRobin(list(lengths.values()), window, weights if weights and sum(weights) else None)
        for batch in batches:
            rows = []
            for doc_id, queue, place, count, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "queue", "place", "tokens")), batch["ids"]):
                packed, start = memoryview(ids.as_buffer()), 0
                for position, length in served.places(numbers[queue], place, count):
                    end = position + length
                    while position < end:
                        if position < full:
                            number, offset = divmod(position, sequence)
                            stop = min(end, position - offset + sequence)
                        else:
                            k = next(i for i, bound in enumerate(last) if position < bound)
                            number, offset = full // sequence + k, position - (last[k - 1] if k else full)
                            stop = min(end, last[k])
                        piece = bytes(packed[4 * start : 4 * (start + stop - position)])
                        rows.append((doc_id, start, stop - position, piece, zlib.crc32(piece), count, number, offset))
                        start, position = start + stop - position, stop
                if len(rows) >= _OUT_ROWS:
                    yield _pieces(rows)
                    rows = []
            if rows:
                yield _pieces(rows)

    placed = tokens.join(broadcast_if_small(places).select("queue", "task", "ahead"), ["queue", "task"])
    return placed.select("doc_id", "queue", (F.col("ahead") + F.col("start")).alias("place"), "tokens", "ids").mapInArrow(run, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
