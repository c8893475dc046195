"""Vector codes against rounds that compare every vector with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from airlens.llm import queries
from airlens.llm.vector_codes import Codebook, build_tree, codebook_digest, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows: list[tuple]) -> tuple[dict, list[int]]:
    kept = [(i, [math.floor(1024 * x) for x in v], lab) for i, v, lab, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, -1)
    books = points[np.argsort([i for i, _, _ in kept])[:256]].swapaxes(0, 1).copy()

    def nearest(part: int) -> np.ndarray:
        return ((points[:, part, None] - books[part]) ** 2).sum(-1)

    for _ in range(4):
        for part in range(4):
            owner = nearest(part).argmin(1)
            for entry in set(owner.tolist()):
                books[part, entry] = points[owner == entry, part].sum(0) // (owner == entry).sum()
    away = np.array([nearest(part) for part in range(4)])
    codes, errors = away.argmin(2), away.min(2).sum(0)
    found = {i: ("".join(f"{c:02x}" for c in codes[:, k]), int(errors[k]), lab) for k, (i, _, lab) in enumerate(kept)}
    return found, books.ravel().tolist()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 8))
    near = centres[draw.integers(0, 40, 900)] + draw.normal(scale=0.02, size=(900, 8))
    vectors = np.concatenate([near, draw.normal(size=(300, 8)), np.repeat(near[:1], 400, 0), np.zeros((5, 8))]).astype(np.float32)
    draw.shuffle(vectors)
    found = [(3 * i - 100, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return found + [(-1000 - i, v, 1, None) for i, v in enumerate(odd)]


def test_query_equals_brute_force(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, components = brute_force(rows)
    by_label: dict = {}
    for _, error, label in expected.values():
        by_label[label] = by_label.get(label, 0) + error
    got = queries.compressed_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == {
        i: (code, error, by_label[label]) for i, (code, error, label) in expected.items()
    }
    assert len(got) == len(expected)
    assert {r.codebooks_sha256 for r in got} == {codebook_digest(np.array(components))}


def test_a_ball_far_from_all_but_one_entry_is_taken_whole():
    draw = np.random.default_rng(1)
    points = np.floor(np.concatenate([draw.normal(at, 5, (500, 3)) for at in (0, 10_000)]))
    found = list(Codebook(np.array([[0, 0, 0], [10_000] * 3, [0, 0, 0]])).owners(build_tree(points)))
    assert sorted(entry for _, _, entry, _ in found) == [0, 1]
    assert all(total is not None for *_, total in found)


def test_few_and_repeated_rows(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0], None), (1, [1.0, 2.0, 3.0, 4.0], None), (None, [0.0] * 4, 7)]
    coded, codebooks = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "02020202", 0), (1, "00000000", 0), (1, "00000000", 0)]
    assert codebooks.shape == (4, 3, 1)


def test_no_usable_rows(spark):
    for rows in ([], [(1, None, 2)]):
        coded, _ = encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
        assert coded.collect() == []
