"""Fuzzy deduplication of lines across documents.

Every line gets a MinHash signature of its character shingles. Signatures are
cut into bands; lines that share a band are candidates. One bit of every hash
makes a sketch that rules out many chance meetings, the whole signatures rule
out nearly all others, and an exact Jaccard check of the shingle sets decides.
Only lines that come that far have their text sent anywhere. Distributed
union-find joins linked lines into components, of which one line stays in the
corpus. Groups of candidates that several bands repeat are checked once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.components import components
from airlens.llm.tables import broadcast_if_small, discard, stored, whole_groups

SHINGLE_CHARS = 5
SIMILARITY = 0.8
#: Ten bands of four hashes find 99.5 % of the pairs at a similarity of 0.8, and more above.
BANDS, BAND_ROWS = 10, 4
#: Differing bits that sketches may have. Of the 40 bits four differ on average at a similarity of 0.8.
SKETCH_RADIUS = 10
#: Hashes that signatures must share. Of the 40 hashes 32 are equal on average at a similarity of 0.8, and fewer than 22 in 1 of 10,000 pairs.
SHARED_HASHES = 22
#: Lines that a task remembers, so that it works out the bands of a frequent line once.
_REMEMBERED = 1 << 18
_CHARS_AT_ONCE = 1 << 18
_LINES_AT_ONCE = 256
#: Bits by which lines are compared before their shingles are.
SHINGLE_BITS = 1024
_PAD = "\0" * (SHINGLE_CHARS - 1)
_CODE_WEIGHTS = np.random.default_rng(5).integers(0, 1 << 64, SHINGLE_CHARS, np.uint64) | np.uint64(1)


def shingles(line: str) -> set[str]:
    """Character shingles of a line, one from each character on; the last ones are padded."""
    padded = line + _PAD
    return {padded[i : i + SHINGLE_CHARS] for i in range(len(line))}


def _shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the shingle at every character of the joined lines, and where each line begins there."""
    chars = np.frombuffer((_PAD.join(lines) + _PAD).encode("utf-32-le", "replace"), "<u4")
    mixed = np.zeros(len(chars) - len(_PAD), np.uint32)
    for i in range(SHINGLE_CHARS):
        mixed = mixed * np.uint32(0x01000193) ^ chars[i : i + len(mixed)]
    mixed ^= mixed >> 16
    mixed *= np.uint32(0x85EBCA6B)
    return mixed ^ mixed >> 13, np.r_[0, np.cumsum([len(line) + len(_PAD) for line in lines[:-1]], dtype=np.int64)]


def band_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of band keys for each line, from MinHash signatures of its shingles, and its sketch; no line may be empty.

    A key holds 16 bits of each of its band's hashes side by side, so that the keys of a line are its signature too.
    """
    mixed, starts = _shingle_hashes(lines)
    sizes = np.array([len(line) for line in lines])
    # The places between lines must never be a minimum, so each line is reduced from its start to its end alone.
    edges = np.stack([starts, starts + sizes], 1).ravel()[:-1]
    factors = np.random.default_rng(7).integers(0, 1 << 32, (BANDS * BAND_ROWS, 2), np.uint32) | np.uint32(1)
    keys, sketches = np.zeros((len(lines), BANDS), np.uint64), np.zeros(len(lines), np.int64)
    for i, (factor, term) in enumerate(factors):
        # The lowest bits of a minimum and of its factor depend on each other, so higher ones are taken.
        least = np.minimum.reduceat(mixed * factor + term, edges)[::2].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        keys[:, i // BAND_ROWS] = keys[:, i // BAND_ROWS] << np.uint64(16) | least >> np.uint64(48)
        sketches = sketches << 1 | (least >> np.uint64(63)).astype(np.int64)
    return keys.view(np.int64), sketches


def _lines_of(text: str | None) -> Iterator[tuple[int, str]]:
    """Number and content of every line that isn't blank, without the white space around it."""
    return ((number, line) for number, line in enumerate(map(str.strip, (text or "").split("\n"))) if line)


def _name(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63)


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line's place and name; its sketch and bands too, unless the task has just given them for an equal line."""
    known: set[int] = set()

    def batch_of(rows: list[tuple], lines: list[str]) -> pa.RecordBatch:
        keys, sketches = band_keys(lines) if lines else (np.zeros((0, BANDS), np.int64), np.zeros(0, np.int64))
        new = np.array([row[-1] for row in rows])
        ends = np.cumsum(new) * BANDS
        bands = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), keys.ravel())
        places = np.maximum(np.cumsum(new) - 1, 0)
        signs = pa.array(sketches[places] if len(sketches) else np.zeros(len(rows), np.int64), mask=~new)
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays([*columns, signs, bands], ["doc", "doc_id", "number", "line", "sketch", "bands"])

    rows, lines, chars = [], [], 0
    for batch in batches:
        for doc, doc_id, text in zip(batch["doc"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
            for number, line in _lines_of(text.as_py()):
                name = _name(line)
                new = name not in known
                rows.append((doc, doc_id, number, name, new))
                if new:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known.add(name)
                    lines.append(line)
                    chars += len(line)
                if chars >= _CHARS_AT_ONCE or len(rows) >= _CHARS_AT_ONCE:
                    yield batch_of(rows, lines)
                    rows, lines, chars = [], [], 0
    if rows:
        yield batch_of(rows, lines)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and content of every line."""

    def batch_of(lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(map(_name, lines), pa.int64()), pa.array(lines)], ["line", "content"])

    lines, chars = [], 0
    for batch in batches:
        for text in batch["text"]:
            for _, line in _lines_of(text.as_py()):
                lines.append(line)
                chars += len(line)
                if chars >= _CHARS_AT_ONCE:
                    yield batch_of(lines)
                    lines, chars = [], 0
    if lines:
        yield batch_of(lines)


def _close_sketches(lines: np.ndarray, sketches: np.ndarray) -> Iterator[np.ndarray]:
    """Sets of two or more lines that steps between close sketches connect."""
    while len(lines) > 1:
        members, reached = [lines[:1]], [sketches[0]]
        lines, sketches = lines[1:], sketches[1:]
        while reached and len(lines):
            near = np.bitwise_count(sketches ^ reached.pop()) <= SKETCH_RADIUS
            if near.any():
                members.append(lines[near])
                reached.extend(np.unique(sketches[near]))
                lines, sketches = lines[~near], sketches[~near]
        if len(members) > 1:
            yield np.sort(np.concatenate(members))


def _set_names(lines: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each set of lines, made from its members in any order; sets begin at ``starts``."""
    mixed = lines.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(mixed ^ mixed >> np.uint64(32), starts).view(np.int64)


def _named(groups: list[np.ndarray]) -> pa.RecordBatch:
    """Sets of lines, each under a name made from the lines themselves."""
    lines, sizes = np.concatenate(groups), np.array([len(g) for g in groups])
    names = np.repeat(_set_names(lines, np.cumsum(sizes) - sizes), sizes)
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(lines)], ["bucket", "line"])


def _candidate_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each bucket that may be similar by their sketches."""
    for whole in whole_groups(batches, "bucket"):
        keys, lines, sketches = (whole[name].to_numpy() for name in ("bucket", "line", "sketch"))
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        several = np.minimum.reduceat(lines, starts) != np.maximum.reduceat(lines, starts)
        pairs = starts[several & (sizes == 2)]
        pairs = pairs[np.bitwise_count(sketches[pairs] ^ sketches[pairs + 1]) <= SKETCH_RADIUS]
        found = list(np.stack([lines[pairs], lines[pairs + 1]], 1))
        for start, size in zip(starts[several & (sizes > 2)], sizes[several & (sizes > 2)]):
            own, first = np.unique(lines[start : start + size], return_index=True)
            found.extend(_close_sketches(own, sketches[start : start + size][first]))
        if found:
            yield _named(found)


def _close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each group that steps between signatures with enough equal hashes connect."""
    for whole in whole_groups(batches, "bucket"):
        keys, lines = whole["bucket"].to_numpy(), whole["line"].to_numpy()
        hashes = np.stack([whole[name].to_numpy() for name in _SIGNATURE], 1).view(np.uint8)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        pairs = pairs[(hashes[pairs] == hashes[pairs + 1]).sum(1) >= SHARED_HASHES]
        found = list(np.sort(np.stack([lines[pairs], lines[pairs + 1]], 1), 1))
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            left = np.arange(start, start + size)
            while len(left) > 1:
                members, reached, left = [left[:1]], [left[0]], left[1:]
                while reached and len(left):
                    near = (hashes[left] == hashes[reached.pop()]).sum(1) >= SHARED_HASHES
                    if near.any():
                        members.append(left[near])
                        reached.extend(left[near])
                        left = left[~near]
                if len(members) > 1:
                    found.append(np.sort(lines[np.concatenate(members)]))
        if found:
            yield _named(found)


#: Columns that hold a signature, with eight bits of each hash.
_SIGNATURE = [f"s{i}" for i in range(BANDS // 2)]


def _signature() -> list[Column]:
    low = F.lit(0x00FF00FF00FF00FF)
    halves = [F.get("bands", i).bitwiseAND(low) for i in range(BANDS)]
    return [halves[2 * i].bitwiseOR(F.shiftleft(halves[2 * i + 1], 8)).alias(name) for i, name in enumerate(_SIGNATURE)]


def shingle_codes(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each line as ascending 64-bit codes; two shingles share one by a chance of 1 in 2**64."""
    chars = np.frombuffer((_PAD.join(lines) + _PAD).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    mixed = chars[: len(chars) - len(_PAD)] * _CODE_WEIGHTS[0]
    for i, weight in enumerate(_CODE_WEIGHTS[1:], 1):
        mixed += chars[i : i + len(mixed)] * weight
    found, start = [], 0
    for line in lines:
        codes = mixed[start : start + len(line)]
        codes.sort()
        first = np.empty(len(codes), bool)
        first[0] = True
        np.not_equal(codes[1:], codes[:-1], out=first[1:])
        found.append(codes[first])
        start += len(line) + len(_PAD)
    return found


def shingle_bits(codes: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each set of codes, with the bits set that the codes name.

    Every bit in which two rows differ stands for a code that only one of the
    sets has, so rows never differ in more bits than their sets do in codes.
    """
    bits = np.zeros((len(codes), SHINGLE_BITS), bool)
    bits[np.repeat(np.arange(len(codes)), sizes), np.concatenate(codes) % SHINGLE_BITS] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _similar_pairs(contents: pa.Array, firsts: np.ndarray) -> np.ndarray:
    """Which lines of ``firsts`` are similar to the line that follows them."""
    similar = np.zeros(len(firsts), bool)
    lengths = pc.utf8_length(contents).to_numpy()
    # Long lines take few pairs at once.
    parts = np.cumsum(lengths[firsts] + lengths[firsts + 1]) // _CHARS_AT_ONCE
    for at in np.split(np.arange(len(firsts)), np.flatnonzero(np.diff(parts)) + 1):
        codes = shingle_codes(contents.take(pa.array(np.stack([firsts[at], firsts[at] + 1], 1).ravel())).to_pylist())
        for pair, one, other in zip(at, codes[::2], codes[1::2]):
            both = np.concatenate([one, other])
            both.sort()
            shared = np.count_nonzero(both[1:] == both[:-1])
            similar[pair] = shared >= SIMILARITY * (len(both) - shared)
    return similar


def _similar_in_group(contents: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Places of the members and of the first member of every cluster in one group; members of one come in steps."""
    codes = shingle_codes(contents.to_pylist())
    sizes = np.array([len(c) for c in codes])
    bits = shingle_bits(codes, sizes)
    left = np.arange(len(codes))
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            at = reached.pop()
            # Similar sets differ in a ninth of their joint size at most.
            most = (sizes[left] + sizes[at]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
            near = np.bitwise_count(bits[left] ^ bits[at]).sum(1) <= most
            for start in range(0, len(left), _LINES_AT_ONCE):
                part = near[start : start + _LINES_AT_ONCE]
                if part.any():
                    asked = left[start : start + _LINES_AT_ONCE][part]
                    others = np.concatenate([codes[i] for i in asked])
                    places = np.minimum(np.searchsorted(codes[at], others), sizes[at] - 1)
                    shared = np.add.reduceat(codes[at][places] == others, np.cumsum(sizes[asked]) - sizes[asked], dtype=np.int64)
                    part[part] = shared >= SIMILARITY * (sizes[asked] + sizes[at] - shared)
            if near.any():
                reached += left[near].tolist()
                yield left[near], root
                left = left[~near]


def _similar_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (member, first member) of every cluster in a group that steps of sufficient similarity connect.

    Most groups are pairs; these need no bits and no search.
    """
    for whole in whole_groups(batches, "bucket"):
        keys, names = whole["bucket"].to_numpy(), whole["line"].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]
        if len(pairs):
            pairs = pairs[_similar_pairs(whole["content"], pairs)]
        members, roots = [pairs + 1], [pairs]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for found, root in _similar_in_group(whole["content"].slice(start, size)):
                members.append(start + found)
                roots.append(np.full(len(found), start + root))
        links = [pa.array(names[np.concatenate(places)]) for places in (members, roots)]
        yield pa.RecordBatch.from_arrays(links, ["a", "b"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop from ``docs(doc_id, text)``: columns doc (a hash of doc_id and text) and numbers (from 0)."""
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    kinds = "doc bigint, doc_id bigint, number int, line bigint, sketch bigint, bands array<bigint>"
    lines = stored(texts.mapInArrow(_signed_lines, kinds), "lines")
    signed = lines.where("sketch is not null")
    buckets = F.transform("bands", lambda band, i: F.xxhash64(i, band))
    sketched = stored(
        signed.select(F.explode(buckets).alias("bucket"), "line", "sketch").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_candidate_groups, "bucket bigint, line bigint").distinct(),
        "sketched_lines",
    )
    asked = stored(sketched.select("line").distinct(), "candidate_lines")
    signatures = signed.join(broadcast_if_small(asked), "line", "left_semi").select("line", *_signature()).dropDuplicates(["line"])
    groups = stored(
        sketched.join(signatures, "line").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_close_signatures, "bucket bigint, line bigint").distinct(),
        "line_groups",
    )
    near = stored(groups.select("line").distinct(), "near_lines")
    contents = (
        texts.select("text").mapInArrow(_contents, "line bigint, content string")
        .join(broadcast_if_small(near), "line", "left_semi").dropDuplicates(["line"])
    )
    links = (
        groups.join(contents, "line").select("bucket", "line", "content").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_similar_lines, "a bigint, b bigint")
    )
    roots = components(links).withColumnRenamed("node", "line")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "number", "doc")
    distinct = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(roots, "line", "left")
    classes = distinct.where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "line"))
    kept = classes.groupBy("root").agg(F.min("first").alias("kept"))
    owners = classes.select("line", "root").join(kept, "root").select("line", "kept")
    again = lines.select("doc", "doc_id", "number", "line").join(owners, "line").where(place != F.col("kept"))
    found = stored(again.groupBy("doc").agg(F.collect_set("number").alias("numbers")), "repeated_lines")
    discard(lines, sketched, asked, groups, near)
    return found


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat, exactly or nearly, an earlier line of the corpus.

    Of each component of similar lines the one in the document with the
    smallest doc_id stays, there the first. Blank lines are no repeats. A
    document of which only blank lines are left is dropped; one that was blank
    or NULL before stays. ``n_chars``, where there is one, is the new length.
    Rows that repeat both doc_id and text count as one document and stay alike.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    joined = rows.join(broadcast_if_small(repeated_lines(docs)), "doc", "left")
    kept = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("numbers", i))
    whole = F.col("numbers").isNull()
    joined = joined.withColumn("text", F.when(whole, F.col("row.text")).otherwise(F.array_join(kept, "\n")))
    left = joined.where(whole | (F.length(F.trim(F.translate("text", "\n\r\t", ""))) > 0))
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(whole, columns["n_chars"]).otherwise(length)
    return left.select(*(column.alias(name) for name, column in columns.items()))
