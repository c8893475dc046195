"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint: the majority vote, bit by bit, over
the hashes of its word shingles. Two fingerprints are linked if they differ in
at most ``radius`` bits. Candidates come from ``2 ** (radius + 1) - 1`` masks:
each bit position carries a non-zero vector of ``radius + 1`` bits, and mask v
keeps the positions whose vector has an odd product with v. At most ``radius``
differing positions never span the whole vector space, so some mask drops all
of them and the two fingerprints collide there: no pair within the radius is
missed. Equal fingerprints are one row from the start, so thousands of copies
cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.components import components
from airlens.llm.tables import key_groups, stored

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 if it has no word.

    Words are separated by ASCII white space and lower-cased in A-Z. A text
    shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), _AT_ONCE):
        hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + _AT_ONCE], ends[at : at + _AT_ONCE])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns (doc_id, fingerprint), a row for each row of ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Signed 64-bit masks of which any two words within ``radius`` bits agree under at least one."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        bits = sum(1 << i for i in range(64) if ((1 + i % vectors) & v).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def _linked(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links (member, first member) of every cluster of fingerprints that steps within the radius connect."""
    # Of signed numbers bitwise_count would count the bits of the absolute value.
    left = prints.view(np.uint64)
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= radius
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield from zip(found.view(np.int64).tolist(), [int(root.view(np.int64))] * len(found))


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct values of ``prints(fingerprint)`` that connect all pairs within the radius."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "bucket"):
            links = list(_linked(group["fingerprint"].to_numpy(), radius))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    value = F.col("fingerprint")
    buckets = F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(radius))])
    return (
        prints.select(F.explode(buckets).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Columns (doc_id, fingerprint, component_id), a row for each row of ``docs(doc_id, text)``.

    component_id is the smallest doc_id that links reach from the document,
    itself included. Texts that are NULL or have no word share the fingerprint
    0. A row without doc_id takes part like any other, and its component_id is
    NULL only if no row of its component has a doc_id. Repeated rows stay.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = classes.join(first, "root").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with the document of smallest doc_id of every group of near duplicates, all columns kept.

    Of rows that repeat that doc_id one stays. Rows without doc_id stay all.
    """
    kept = near_duplicates(docs, shingle_words, radius).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns)).unionByName(docs.where(F.col("doc_id").isNull()))
