"""Byte-pair encoding and decoding of whole documents as a stream with bounded lookahead.

A merge can only be decided by text a limited distance to its right. That
distance, the sufficient lookahead, follows from the merge list alone. The
encoder therefore reads a word in windows, emits every token that ends further
than the lookahead before the window's end, and goes on from there, so a word
of any length needs the memory of one window. Decoding is a state machine over
token ids that keeps at most one unfinished character between calls.

Vocabularies are ``tokenizers`` JSON files; ids equal those of that library.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for the vocabulary's end-of-word suffix; byte-level text never holds it.
_END = "\0"
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WINDOW = 4096
_PIECE = 1 << 16
_CACHED = 400_000
_CACHED_LENGTH = 40
#: White space as Unicode has it; Python's own \s also takes four control characters.
_SPACE = "\t-\r \x85\xa0  -     　"
_GAP = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def _other_numbers() -> str:
    """Numbers that are not decimal digits, as part of a character class."""
    return "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Nl", "No"))


def _word_pattern(pattern: str, numbers: str) -> re.Pattern:
    """A split pattern of a vocabulary file in the terms of ``re``, which is faster than ``regex``."""
    for old, new in (
        (r"[^\s\p{L}\p{N}]", rf"(?:[^\w{_SPACE}]|_)"),
        (r"[\p{L}]", r"\p{L}"),
        (r"[\p{N}]", r"\p{N}"),
        (r"\p{L}", rf"[^\W\d_{numbers}]"),
        (r"\p{N}", rf"[\d{numbers}]"),
        (r"\s", f"[{_SPACE}]"),
        (r"\S", f"[^{_SPACE}]"),
    ):
        pattern = pattern.replace(old, new)
    if r"\p" in pattern:
        raise ValueError(f"unknown character class in the split pattern {pattern}")
    return re.compile(pattern)


class Known(dict):
    """Results worked out before; forgets all when it is full."""

    def __init__(self, work_out: Callable):
        self._work_out = work_out

    def __missing__(self, key):
        value = self._work_out(key)
        if len(key) <= _CACHED_LENGTH:
            if len(self) >= _CACHED:
                self.clear()
            self[key] = value
        return value


_NUMBERS = frozenset(_other_numbers())


class Merges:
    """The merge list: tokens that can be neighbours, and the sufficient lookahead."""

    def __init__(self, merges: list[tuple[str, str]], ids: dict[str, int]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.halves = {left + right: (rank, left, right) for (left, right), rank in self.ranks.items()}
        self.longest: dict[str, int] = {}
        for token in ids:
            self.longest[token[:3]] = max(self.longest.get(token[:3], 1), len(token))
        self.fits = Known(self._fit)

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether encoding the two tokens' texts together gives these two tokens."""
        return not self._crossed(*pair)

    def _crossed(self, left: str, right: str) -> bool:
        """Whether a merge joins the end of ``left`` to the start of ``right`` before both are complete.

        Undoes the merges on both sides of the boundary, latest first. At each
        step the two parts that face each other would have merged if their
        rule came before the ones that used them up; of two uses of one rule
        the one further left comes first.
        """
        never = len(self.ranks)
        base = -1, "", ""
        left_used = right_used = never
        while True:
            if (rank := self.ranks.get((left, right), never)) < left_used and rank <= right_used and rank < never:
                return True
            (left_made, _, end), (right_made, start, _) = self.halves.get(left, base), self.halves.get(right, base)
            if left_made == right_made == -1:
                return False
            if left_made > right_made:
                left, left_used = end, left_made
            else:
                right, right_used = start, right_made

    def lookahead(self) -> int:
        """Characters to the right of a token boundary that can still change it, at most.

        A merge reaches as far left of a changed character as it is long. An
        earlier merge that begins with some part of the token it builds passes
        the change on, so its reach adds to that part's place in the token.
        """
        parts: dict[str, set[tuple[str, int]]] = {}
        reach_from: dict[str, int] = {}
        most = 0
        for left, right in self.ranks:
            inside = {(left + right, 0)}
            inside |= parts.get(left, {(left, 0)})
            inside |= {(p, len(left) + at) for p, at in parts.get(right, {(right, 0)})}
            parts[left + right] = parts.get(left + right, set()) | inside
            reach = max(len(left + right), *(at + reach_from.get(p, 0) for p, at in inside))
            reach_from[left] = max(reach_from.get(left, 0), reach)
            most = max(most, reach)
        return most


class Encoder:
    """Encodes texts with the vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        suffix = model["end_of_word_suffix"] or ""
        self._end = _END if suffix else ""

        def own(token: str) -> str:
            return token.removesuffix(suffix) + _END if suffix and token.endswith(suffix) else token

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._ids = {own(t): i for t, i in model["vocab"].items()}
        self.merges = Merges([(own(a), own(b)) for a, b in pairs], self._ids)
        self.lookahead = self.merges.lookahead()
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self._lower = any(s["type"] == "Lowercase" for s in steps)
        self._compose = any(s["type"] == "NFC" for s in steps)
        patterns = [p["pattern"]["Regex"] for p in split.get("pretokenizers", []) if p["type"] == "Split"]
        pattern = patterns[0] if patterns else BYTE_LEVEL_PATTERN
        self._words, self._words_and_numbers = (_word_pattern(pattern, n) for n in ("", _other_numbers()))
        self._symbols = dict(enumerate(byte_symbols()))
        self._packed = {t: i.to_bytes(4, "little") for t, i in self._ids.items()}
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self._marks = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._known = Known(self._word)

    def _normal(self, text: str) -> str:
        if self._compose:
            text = unicodedata.normalize("NFC", text)
        # One character at a time has no final sigma.
        return text.replace("Σ", "σ").lower() if self._lower else text

    def _split(self, text: str) -> list[str]:
        if not text.isascii() and not _NUMBERS.isdisjoint(text):
            return self._words_and_numbers.findall(text)
        return self._words.findall(text)

    def _window(self, text: str, last: bool) -> list[str]:
        """Tokens of one window: the longest that fits its neighbour, stepping back from dead ends."""
        ids, fits, longest = self._ids, self.merges.fits, self.merges.longest
        size = limit = len(text)
        at, before = 0, None
        # The suffix belongs to the last character and is never cut off.
        cut_suffix = size - 1 if last and self._end else -1
        found: list[str] = []
        dead: set[int] = set()
        while at < size:
            end = min(limit, at + longest.get(text[at : at + 3], 2))
            while end > at:
                token = text[at:end]
                if token in ids and end != cut_suffix and (before is None or fits[before, token]) and end not in dead:
                    break
                end -= 1
            if end > at:
                found.append(token)
                before, at, limit = token, end, size
            elif found:
                dead.add(at)
                limit = at - 1
                at -= len(found.pop())
                before = found[-1] if found else None
            else:
                raise ValueError(f"no tokens for {text[:80]!r}")
        return found

    def _word(self, word: str) -> bytes:
        text = word if word.isascii() and word.isprintable() and word[0] != " " else self._byte_level(word)
        text += self._end
        out = []
        at = 0
        while len(text) - at > _WINDOW + self.lookahead:
            stable = at + _WINDOW
            for token in self._window(text[at : stable + self.lookahead], last=False):
                if at + len(token) > stable:
                    break
                out.append(token)
                at += len(token)
        out += self._window(text[at:] if at else text, last=True)
        return b"".join(map(self._packed.__getitem__, out))

    def _byte_level(self, word: str) -> str:
        return word.encode("utf-8").decode("latin-1").translate(self._symbols)

    def stream(self, text: str, special: bool = True) -> Iterator[bytes]:
        """The text's ids, as pieces of little-endian unsigned 32-bit integers.

        Without ``special``, the vocabulary's special strings are plain text.
        """
        for part in self._marks.split(text) if special and self._marks else [text]:
            if special and part in self._special:
                yield self._special[part]
                continue
            at = 0
            while at < len(part):
                # No word goes on after white space, so the text can be cut there.
                cut = _GAP.search(part, at + _PIECE)
                end = cut.end() if cut else len(part)
                yield b"".join(map(self._known.__getitem__, self._split(self._normal(part[at:end]))))
                at = end


class Decoder:
    """Turns ids back into text; ``text`` may be called again and again as ids arrive.

    A vocabulary with a byte-level decoder gives the bytes its tokens stand
    for, read as UTF-8 with a replacement character for each invalid part. One
    without a decoder gives its tokens with a space between them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self._joined = spec["decoder"] is None
        if self._joined:
            self._tokens = tokens
        else:
            octets = {c: b for b, c in enumerate(byte_symbols())}
            self._tokens = {i: bytes(octets[c] for c in t) for i, t in tokens.items()}
        self.reset()

    def reset(self) -> None:
        self._begun = False
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def text(self, ids: Iterable[int], final: bool = False) -> str:
        """The text that is certain after these ids; with ``final``, all that is left."""
        if self._joined:
            more = " ".join(map(self._tokens.__getitem__, ids))
            begun, self._begun = self._begun, self._begun or bool(more)
            return " " + more if begun and more else more
        return self._state.decode(b"".join(map(self._tokens.__getitem__, ids)), final)


@lru_cache
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, made once in each process."""
    return Encoder(path)


def encode_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Columns (doc_id, ids, decoded), a row for each row of ``docs(doc_id, text)``.

    ``ids`` packs the token ids of the whole text as little-endian unsigned
    32-bit integers and ``decoded`` is the text they decode to. A NULL text
    counts as empty: no ids, and an empty text. ``vocabulary`` is the path of a
    ``tokenizers`` JSON file that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            ids, texts = [], []
            for text in batch["text"]:
                decode.reset()
                packed, decoded = [], []
                for piece in encode.stream(text.as_py() or ""):
                    packed.append(piece)
                    decoded.append(decode.text(np.frombuffer(piece, "<u4").tolist()))
                ids.append(b"".join(packed))
                texts.append("".join(decoded) + decode.text([], final=True))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids binary, decoded string"
    )
