"""Token alignment of two tokenizers over the same texts.

Each text is tokenised whole by both. Where a token of each ends at the same
byte, the text can be cut: what lies between two such ends is a window, which
mostly holds one token of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.packing import byte_level_encoding, byte_level_ids

_KNOWN_WINDOWS = 100_000
_OUT_BYTES = 16 << 20
_PORTION = 8 << 20


class Windows(dict):
    """Windows of one token on each side in readable form, by packed pair; forgets all when it is full."""

    def __init__(self, size: int):
        self._size = size

    def __missing__(self, pair: int) -> str:
        if len(self) >= _KNOWN_WINDOWS:
            self.clear()
        left, right = divmod(pair, self._size)
        self[pair] = value = f"{left}|{right}"
        return value


class Aligner:
    """Aligns a byte-level vocabulary (left) with a model of pieces (right), which puts a space before a text."""

    def __init__(self, vocabulary: str, pieces: str):
        self._vocabulary = vocabulary
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        encoding = byte_level_encoding(vocabulary)
        special = {encoding.encode_single_token(t) for t in encoding.special_tokens_set}
        left = [b"" if i in special else encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        self._right = [self._octets(i) for i in range(len(self._pieces))]
        self._sizes = [np.array([len(t) for t in side]) for side in (left, self._right)]
        self._known = Windows(len(self._right))

    def _octets(self, piece: int) -> bytes:
        text = self._pieces.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if self._pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def align(self, text: str) -> tuple[int, int, str, bytes]:
        """Numbers of tokens, groups in readable form, and packed pairs; nothing if the tokens don't spell the text."""
        found = self._pieces.encode(text)
        # Byte-level tokens always spell their text, pieces don't where the model changes it.
        if not text or b"".join(map(self._right.__getitem__, found)) != (whole := " " + text).encode():
            return 0, 0, "", b""
        left, right = byte_level_ids(whole, self._vocabulary).astype(np.int64), np.array(found)
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, (left, right))]
        at = np.searchsorted(ends[0], ends[1])
        last_right = np.flatnonzero(ends[0][at] == ends[1])
        last_left = at[last_right]
        pairs = left[last_left] * len(self._right) + right[last_right]
        groups = list(map(self._known.__getitem__, pairs.tolist()))
        first_left, first_right = (np.r_[0, last[:-1] + 1] for last in (last_left, last_right))
        several = np.flatnonzero((first_left < last_left) | (first_right < last_right))
        ids = left.tolist()
        bounds = (cuts[several].tolist() for cuts in (first_left, last_left + 1, first_right, last_right + 1))
        for i, a, b, c, d in zip(several.tolist(), *bounds):
            groups[i] = f"{str(ids[a:b])[1:-1]}|{str(found[c:d])[1:-1]}".replace(" ", "")
        return len(left), len(right), ";".join(groups), pairs.astype("<i8").tobytes()


@lru_cache
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The aligner of two vocabulary files, made once in each process."""
    return Aligner(vocabulary, pieces)


ALIGNED = ["doc_id", "n_a", "n_b", "groups", "pairs"]


def align(docs: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """Columns (doc_id, n_a, n_b, groups, pairs), a row for each row of ``docs(doc_id, text)``.

    Tokenizer a is a byte-level ``tokenizers`` JSON file and reads the text with
    a space before it, as tokenizer b, a ``sentencepiece`` model, does by itself;
    every executor must be able to open both. n_a and n_b count tokens.
    ``groups`` lists the ids between common token ends, as ``a1,a2|b1;a3|b2``.
    ``pairs`` packs, for each such end, the tokens that end there as one
    little-endian 64-bit integer: id of a, times the size of b, plus id of b.

    Texts that are NULL or empty, or that either tokenizer changes, have no
    tokens, groups or pairs. Rows without doc_id and repeated rows are aligned
    each; no rows give no rows.
    """

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ALIGNED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(vocabulary, pieces)
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((doc_id, *found.align(text.as_py())))
                size += len(rows[-1][3]) + len(rows[-1][4])
                if size > _OUT_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, groups string, pairs binary"
    )


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches in parts with few ``pairs``, as a batch of long documents holds very many."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["pairs"]).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _PORTION)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(ends)]):
            yield batch.slice(start, end - start)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends together in all of ``aligned(pairs)``: columns (pair, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<i8")
            pairs, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    return aligned.select("pairs").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, pieces: str) -> DataFrame:
    """``aligned`` with figures of its links in place of ``pairs``; give it as a stored table, it is read twice.

    Each pair is a link: n_links counts them, count_sum adds up how often the
    linked tokens end together in all documents, and n_best counts links whose
    token of b ends with no token of a more often than with this one.

    Every task gets the table of counts. Its size has a bound that no corpus
    changes: of two tokens that end together one is the end of the other, so
    there are fewer pairs than the tokens of both vocabularies have bytes.
    """
    size = len(sentencepiece.SentencePieceProcessor(model_file=pieces))
    counted = count_pairs(aligned).sort("pair").toArrow()
    pairs, counts = counted["pair"].to_numpy(), counted["n"].to_numpy()
    highest = np.zeros(size, np.int64)
    np.maximum.at(highest, pairs % size, counts)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[pairs % size]))
    kept = [c for c in aligned.columns if c != "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in portions(batches):
            packed = batch["pairs"].to_pylist()
            ends = np.cumsum([0, *(len(p) // 8 for p in packed)])
            places = np.searchsorted(pairs, np.frombuffer(b"".join(packed), "<i8"))
            sums = [np.r_[0, np.cumsum(figure[places], dtype=np.int64)][ends] for figure in (best, counts)]
            figures = [pa.array(np.diff(f)) for f in (ends, *sums)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *figures], [*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "pairs")
    return aligned.mapInArrow(run, f"{schema}, n_links bigint, n_best bigint, count_sum bigint")
