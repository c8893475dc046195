"""Token alignment against a plain comparison of all token ends."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from airlens.llm import alignment, queries
from airlens.llm.bpe import byte_symbols
from airlens.llm.packing import byte_level_ids

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "The tokens of two vocabularies, side by side.", "", None, "▁ is changed by one of them", "a  b   c\r\n\td ", "unbelievably long-winded",
    "<|endoftext|> and <s> are plain text here", "日本語 😀 naïve café", " ", "The tokens of two vocabularies, side by side.",
]


def plain(texts: list[str | None]) -> list[tuple]:
    left, right = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    octets = {c: b for b, c in enumerate(byte_symbols())}
    found = []
    for text in texts:
        a = left.encode(" " + (text or ""), add_special_tokens=False)
        b = right.encode(text or "")
        a_bytes = [bytes(octets[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(right.id_to_piece, b))]
        if not text or b"".join(b_bytes) != b"".join(a_bytes):
            found.append((0, 0, "", []))
            continue
        ends = [{end: i + 1 for i, end in enumerate(accumulate(map(len, side)))} for side in (a_bytes, b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to_i, to_j = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a.ids[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a.ids[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        found.append((len(a.ids), len(b), ";".join(groups), links))
    return found


def test_query_equals_plain_comparison(spark, tmp_path):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choices(["ing", " ", "the", " re", "é", "\n", "x1", " un", "able", "😀", "  "], k=60)) for _ in range(100)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = plain(texts)
    counts = Counter(link for *_, links in found for link in links)
    highest: dict = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    expected = {
        i: (n_a, n_b, len(links), len(links), sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, (n_a, n_b, groups, links) in enumerate(found)
    }
    assert {r[0]: tuple(r[1:]) for r in queries.aligned_tokens(spark, str(tmp_path)).collect()} == expected


def test_windows_are_forgotten_when_there_are_many(monkeypatch):
    monkeypatch.setattr(alignment, "_KNOWN_WINDOWS", 3)
    found = alignment.Aligner(BYTES, PIECES)
    assert [found.align(t or "")[:3] for t in TEXTS] == [r[:3] for r in plain(TEXTS)]


def test_texts_of_ever_new_words_need_no_more_memory():
    found = alignment.Aligner(BYTES, PIECES)
    draw = random.Random(3)
    syllables = ["an", "er", "ing", "on", "th", "wh", "ea", "ti", "re", "in", "ou", "st"]
    tracemalloc.start()
    for _ in range(100):
        found.align(" ".join("".join(draw.choices(syllables, k=6)) for _ in range(500)))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 4 << 20


def test_batches_of_long_documents_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(alignment, "_PORTION", 100)
    pairs = [b"", b"a" * 48, b"b" * 48, b"c" * 48, b"", b"d" * 1000, b"", b"e" * 8]
    batch = pa.RecordBatch.from_pydict({"pairs": pa.array(pairs, pa.binary())})
    parts = [p["pairs"].to_pylist() for p in alignment.portions([batch.slice(0, 0), batch])]
    assert [p for part in parts for p in part] == pairs
    assert all(sum(map(len, part[1:])) <= 100 for part in parts)


def test_no_rows(spark):
    empty = alignment.align(spark.createDataFrame([], "text string, doc_id long, pairs int"), BYTES, PIECES)
    assert alignment.score_links(empty, PIECES).collect() == []


def test_long_white_space_is_encoded_as_by_the_library():
    left = Tokenizer.from_file(BYTES)
    for text in (" " * 1_200_000 + "a", "b" + "\n" * 1_200_000):
        assert byte_level_ids(text, BYTES).tolist() == left.encode(text).ids
