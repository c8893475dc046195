"""Compression of vectors to short codes: each part of a vector becomes the number of its codebook's nearest entry.

The codebooks are improved in rounds that visit all vectors. Blocks of vectors
keep a metric tree for every part, built middle-out: anchors take the points
nearest to them, are joined upwards into balls and split downwards again. A
ball knows the sum and the number of its points. A round sends the codebook
down each tree; a ball passes on only the entries that may own one of its
points, and as soon as a single entry is left it takes the whole ball by that
sum. Results equal those of comparing every vector with every entry.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.tables import broadcast_if_small, stored

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
_BLOCK = 4096
_LEAF = 64


class Tree(NamedTuple):
    """A metric tree. Nodes come before their children; a leaf's ``left`` is 0."""

    points: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray

    def packed(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **self._asdict())
        return file.getvalue()


def unpack(packed: bytes) -> Tree:
    with np.load(io.BytesIO(packed)) as arrays:
        return Tree(**arrays)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    away = points - centre
    return np.sqrt(np.einsum("ij,ij->i", away, away))


def _by_anchor(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Points grouped by the nearest of ``count`` anchors, each the point furthest from those before it."""
    anchors, nearest = [0], np.zeros(len(points), np.int64)
    away = _distances(points, points[0])
    while len(anchors) < count and away[far := int(away.argmax())] > 0:
        # A point less than half as far from its anchor as the new one is stays.
        gaps = _distances(points[anchors], points[far])
        maybe = np.flatnonzero(2 * away > gaps[nearest])
        new = _distances(points[maybe], points[far])
        won = new < away[maybe]
        nearest[maybe[won]], away[maybe[won]] = len(anchors), new[won]
        anchors.append(far)
    return [np.flatnonzero(nearest == i) for i in range(len(anchors))]


def _balls(points: np.ndarray, rows: np.ndarray) -> np.ndarray | tuple:
    """The tree over some rows: an array of rows as a leaf, or a pair of trees."""
    here = points[rows]
    groups = _by_anchor(here, int(np.ceil(np.sqrt(len(rows))))) if len(rows) > _LEAF else []
    if len(groups) < 2:
        return rows
    balls = [_balls(points, rows[g]) for g in groups]
    sizes = np.array([len(g) for g in groups], float)
    centres = np.array([here[g].mean(0) for g in groups])
    radii = np.array([_distances(here[g], c).max() for g, c in zip(groups, centres)])

    def joined(i: int) -> np.ndarray:
        """Diameters of the balls that hold ball i and each other one."""
        return np.maximum(_distances(centres, centres[i]) + radii + radii[i], 2 * np.maximum(radii, radii[i]))

    cost = np.array([joined(i) for i in range(len(balls))])
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(cost.argmin()), len(balls))
        balls[i], balls[j] = (balls[i], balls[j]), None
        radii[i] = cost[i, j] / 2
        centres[i] = (sizes[i] * centres[i] + sizes[j] * centres[j]) / (sizes[i] + sizes[j])
        sizes[i] += sizes[j]
        cost[i] = cost[:, i] = np.where(np.isinf(cost[i]), np.inf, joined(i))
        cost[j] = cost[:, j] = np.inf
    return next(ball for ball in balls if ball is not None)


def build_tree(points: np.ndarray) -> Tree:
    """The metric tree of whole-number points, given in double precision."""
    nodes, order, placed = [], [], 0
    waiting = [(_balls(points, np.arange(len(points))), None)]
    while waiting:
        ball, parent = waiting.pop()
        if parent is not None:
            nodes[parent][2 if not nodes[parent][2] else 3] = len(nodes)
        nodes.append([placed, placed, 0, 0])
        if isinstance(ball, tuple):
            waiting += [(part, len(nodes) - 1) for part in ball]
        else:
            order.append(ball)
            placed += len(ball)
            nodes[-1][1] = placed
    for node in reversed(nodes):
        node[1] = max(node[1], *(nodes[child][1] for child in node[2:] if child), 0)
    rows = np.concatenate(order)
    ordered = points[rows]
    start, end, left, right = np.array(nodes, np.int32).T
    total = np.array([ordered[a:b].sum(0) for a, b in zip(start, end)])
    centre = total / (end - start)[:, None]
    radius = np.array([_distances(ordered[a:b], c).max() for a, b, c in zip(start, end, centre)])
    return Tree(ordered, rows, start, end, left, right, centre, radius, total)


class Codebook:
    """The entries of one part, with the distances between them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.squares = (self.entries**2).sum(1)
        self.gaps = np.array([_distances(self.entries, e) for e in self.entries])
        # An entry that repeats an earlier one is never the first of the nearest.
        self.distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])

    def owners(self, tree: Tree) -> Iterator[tuple[int, int, np.ndarray | int, np.ndarray | None]]:
        """Runs of the tree's points (start, end) with their entry and their sum, or one entry for each point."""
        waiting = [(0, self.distinct)]
        while waiting:
            node, maybe = waiting.pop()
            away = ((self.entries[maybe] - tree.centre[node]) ** 2).sum(1)
            best = int(away.argmin())
            # No point of the ball is nearer to an entry than to the best one if the plane between both misses the ball.
            beyond = away - away[best] - 2 * tree.radius[node] * self.gaps[maybe[best]][maybe]
            maybe = maybe[beyond <= 1e-9 * (1 + away)]
            start, end = int(tree.start[node]), int(tree.end[node])
            if len(maybe) == 1:
                yield start, end, int(maybe[0]), tree.total[node]
            elif tree.left[node]:
                waiting += [(int(tree.left[node]), maybe), (int(tree.right[node]), maybe)]
            else:
                scores = self.squares[maybe] - 2 * tree.points[start:end] @ self.entries[maybe].T
                yield start, end, maybe[scores.argmin(1)], None

    def sums(self, tree: Tree) -> np.ndarray:
        """For each entry the sum of its points, and in the last column their number."""
        found = np.zeros((len(self.entries), self.entries.shape[1] + 1), np.int64)
        for start, end, entry, total in self.owners(tree):
            if total is None:
                np.add.at(found[:, :-1], entry, tree.points[start:end].astype(np.int64))
                np.add.at(found[:, -1], entry, 1)
            else:
                found[entry, :-1] += total.astype(np.int64)
                found[entry, -1] += end - start
        return found

    def assign(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each point, in the order that the tree was given them."""
        entries, errors = np.empty((2, len(tree.rows)), np.int64)
        for start, end, entry, _ in self.owners(tree):
            rows = tree.rows[start:end]
            entries[rows] = entry
            errors[rows] = ((tree.points[start:end] - self.entries[entry]) ** 2).sum(1)
        return entries, errors


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * float(SCALE))


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as one row each: ids, labels, and a packed tree for every part."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            block = batch.slice(at, _BLOCK)
            whole = _whole(block["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            parts = np.split(whole.reshape(block.num_rows, -1), PARTS, axis=1)
            lists = [pa.array([block[c].to_pylist()], pa.list_(block[c].type)) for c in ("vec_id", "label")]
            trees = pa.array([[build_tree(p).packed() for p in parts]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([*lists, trees], ["vec_id", "label", "trees"])


def _improve(forest: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry moves to the floor of the mean of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, found = [Codebook(b) for b in codebooks], 0
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                found = found + np.array([book.sums(unpack(tree)) for book, tree in zip(books, trees)])
        if isinstance(found, np.ndarray):
            cells = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found.ravel()[cells])], ["cell", "total"])

    summed = forest.select("trees").mapInArrow(run, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
    # One number for each component of the codebooks, however many vectors there are.
    cells = summed.toArrow()
    parts, entries, size = codebooks.shape
    totals = np.zeros((parts, entries, size + 1), np.int64)
    totals.ravel()[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    number = totals[:, :, -1:]
    return np.where(number > 0, totals[:, :, :-1] // np.maximum(number, 1), codebooks)


def encode_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows of ``vectors(vec_id, embedding, label)``, and the codebooks (part, entry, component).

    Columns: vec_id, label, code (two hexadecimal digits for each of four
    parts) and error, the squared distance between the vector and what its code
    stands for. Components count in steps of 1/1024, rounded down. The 256
    first vectors by vec_id (then by embedding, rows without vec_id last) are
    the first codebooks; ties go to the smaller entry.

    Vectors that are NULL or hold NULL or components that are not finite are
    left out; repeated rows are coded each; a table without usable vectors
    gives no rows. All vectors must have the same length, a multiple of four,
    and components below 8,192, up to which the distances are exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding").where(F.coalesce(finite, F.lit(False)))
    first = usable.sort(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    kind = vectors.schema["label"].dataType.simpleString()
    forest = stored(usable.mapInArrow(_plant, f"vec_id array<bigint>, label array<{kind}>, trees array<binary>"), "trees")
    start = _whole(np.array([r.embedding for r in first], float)).astype(np.int64)
    codebooks = start.reshape(len(first), PARTS, -1 if first else 0).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        codebooks = _improve(forest, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(b) for b in codebooks] if first else []
        for batch in batches:
            for ids, labels, trees in zip(batch["vec_id"], batch["label"], batch["trees"].to_pylist()):
                entries, errors = zip(*(book.assign(unpack(tree)) for book, tree in zip(books, trees)))
                codes = [bytes(code).hex() for code in np.array(entries, np.uint8).T]
                columns = [ids.values, labels.values, pa.array(codes), pa.array(sum(errors))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return forest.mapInArrow(run, f"vec_id bigint, label {kind}, code string, error bigint"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def add_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with label_error, the errors summed over rows with the same label; give it as a stored table."""
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
