"""Near-duplicate embeddings, and nearest neighbours by exact inner product.

Near duplicates: quantised Gaussian projections of the normalised vectors make
the keys of several hash tables (Euclidean, 2-stable hashing); vectors that
share a bucket are checked by exact cosine, large buckets in pairs of tiles.

Nearest neighbours: queries and candidates are cut into tiles. The product of
two tiles is taken on 8-bit codes with a bound of its quantisation error; only
pairs that may still be among the nearest are worked out on the original
vectors, and heaps merge them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.llm.components import components
from airlens.llm.tables import broadcast_if_small, key_groups, stored

#: A pair at a cosine of 0.98 shares a table's bucket with probability 0.35, so 24 tables miss 3 in 100,000.
TABLES, PROJECTIONS, WIDTH = 24, 6, 1.0
COSINE = 0.98
_ROWS_AT_ONCE = 2048
#: Vectors of a bucket that are compared by one task, or with as many others, on average at most.
BUCKET_TILE = 8192
QUERY_TILE, CANDIDATE_TILE = 4096, 32768


def usable(vector: str | Column) -> Column:
    """Whether a vector is not NULL, not zero, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a double-precision matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@lru_cache
def _projections(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return draw.standard_normal((dimensions, TABLES * PROJECTIONS)), draw.uniform(0, WIDTH, TABLES * PROJECTIONS)


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """A row of bucket keys, one for each table, for each row of unit vectors."""
    directions, offsets = _projections(unit.shape[1])
    cells = np.floor((unit @ directions + offsets) / WIDTH).astype(np.int64).reshape(len(unit), TABLES, PROJECTIONS)
    keys = np.broadcast_to(np.arange(TABLES, dtype=np.int64), (len(unit), TABLES))
    for i in range(PROJECTIONS):
        keys = keys * np.int64(1_000_003) + cells[:, :, i] + 64
    return keys


def _unit(column: pa.Array) -> np.ndarray:
    vectors = _matrix(column)
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch["embedding"]])
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            keys = pa.ListArray.from_arrays(
                np.arange(0, TABLES * part.num_rows + 1, TABLES, np.int32), bucket_keys(_unit(part["embedding"])).ravel()
            )
            yield pa.RecordBatch.from_arrays([*part.columns, keys], [*part.schema.names, "keys"])


def tile_pairs(buckets: DataFrame) -> DataFrame:
    """``buckets(bucket, first_id, ...)`` with large buckets cut into tiles, and a new bucket for each pair of tiles.

    Column side is 0 where all vectors of the new bucket are to be compared,
    else 1 or -1, and only vectors of different sides are.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    large = stored(sizes.where(F.col("size") > BUCKET_TILE), "large_buckets")
    tiles = F.coalesce(F.ceil(F.col("size") / BUCKET_TILE), F.lit(1).cast("bigint"))
    dealt = buckets.join(broadcast_if_small(large), "bucket", "left").withColumn("tile", F.pmod(F.xxhash64("first_id"), tiles))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1)))
    pair = F.xxhash64("bucket", F.least("tile", "other"), F.greatest("tile", "other"))
    side = F.signum(F.col("other") - F.col("tile")).cast("int")
    return paired.withColumns({"bucket": pair, "side": side}).drop("size", "tile", "other")


def _join_linked(root: np.ndarray, members: np.ndarray, others: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``root``, the first member of each vector's component, once ``near`` has linked ``members`` with ``others``."""
    for i in np.flatnonzero(near.any(1)):
        roots = root[others[near[i]]]
        first, last = min(roots.min(), root[members[i]]), max(roots.max(), root[members[i]])
        if first != last:
            joined = np.arange(len(root))
            joined[roots] = joined[root[members[i]]] = first
            root = joined[root]
    return root


def _close_vectors(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "bucket"):
            table = group["place"][0].as_py()
            ids, copies, side = (group[name].to_numpy() for name in ("first_id", "copies", "side"))
            unit = _unit(group["embedding"])
            keys = bucket_keys(unit)[:, :table]
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            left, right = np.flatnonzero(side >= 0), np.flatnonzero(side <= 0)
            across = bool(side.any())
            others = unit[right] if across else unit
            for at in range(0, len(left), _ROWS_AT_ONCE):
                rows = left[at : at + _ROWS_AT_ONCE]
                near = unit[rows] @ others.T >= cosine
                if not across:
                    np.fill_diagonal(near[:, at:], False)
                for i in range(table):  # a pair counts in the first table that it meets in
                    near &= keys[rows, i][:, None] != keys[right, i]
                links[rows] += near @ copies[right]
                if across:
                    links[right] += copies[rows] @ near
                root = _join_linked(root, rows, right, near)
            found = links > 0
            if found.any():
                columns = [ids[found], links[found], ids[root[found]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "n_links", "b"])

    return run


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Columns (vec_id, n_links, component_id), a row for each row of ``vectors(vec_id, embedding, label)``.

    Vectors with equal labels and a cosine of at least ``cosine`` are linked.
    n_links counts the vectors linked directly, component_id is the smallest
    vec_id that links reach, itself included. Vectors without label, and those
    that are NULL, zero or hold NULL or non-finite components, are linked with
    nothing. Equal vectors are compared once; each row counts as a vector.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label"), F.col("embedding").cast("array<double>"))
    linkable = usable("embedding") & F.col("label").isNotNull()
    classes = rows.where(linkable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    fields = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    distinct = stored(classes.mapInArrow(_keyed, f"{fields}, keys array<bigint>"), "distinct_vectors")
    buckets = distinct.select("label", "embedding", "first_id", "copies", F.posexplode("keys").alias("place", "key")).select(
        F.xxhash64(F.col("label").cast("string"), F.size("embedding"), "place", "key").alias("bucket"),
        "place", "first_id", "copies", "embedding",
    )
    close = stored(
        tile_pairs(buckets).repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_close_vectors(cosine), "a bigint, n_links bigint, b bigint"),
        "vector_links",
    )
    links = close.groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("others"))
    roots = components(close).withColumnRenamed("node", "first_id")
    classes = distinct.join(links, "first_id", "left").join(roots, "first_id", "left").select(
        "label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first_id").alias("component_id"),
    )
    found = rows.where(linkable).join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~linkable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone)


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each row, its step, and the norm of what rounding takes away.

    The codes are held as floats, whose products and sums are exact here and fast.
    """
    step = np.abs(vectors).max(1, keepdims=True) / 127
    codes = np.rint(vectors / step)
    lost = np.linalg.norm(vectors - codes * step, axis=1)
    return codes.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64), step[:, 0], lost


def _nearest_in_tile(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps: list[list[tuple[float, int]]] = [[] for _ in range(queries.num_rows)]
        if queries.num_rows and candidates.num_rows:
            query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            q, c = (_matrix(t["embedding"].combine_chunks()) for t in (queries, candidates))
            q_codes, q_step, q_lost = _codes(q)
            q_norm = np.linalg.norm(q, axis=1)
            for at in range(0, len(ids), _ROWS_AT_ONCE):
                block, block_ids = c[at : at + _ROWS_AT_ONCE], ids[at : at + _ROWS_AT_ONCE]
                codes, step, lost = _codes(block)
                product = (q_codes @ codes.T).astype(np.float64) * q_step[:, None] * step
                error = (q_norm[:, None] * lost + q_lost[:, None] * (np.linalg.norm(block, axis=1) + lost)) * (1 + 1e-9)
                product[query_ids[:, None] == block_ids] = -np.inf
                least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
                if product.shape[1] > k:
                    least = np.maximum(least, np.partition(product - error, -k, axis=1)[:, -k])
                rows, columns = np.nonzero((product + error >= least[:, None]) & (product > -np.inf))
                scores = np.einsum("ij,ij->i", q[rows], block[columns])
                for row, score, other in zip(rows.tolist(), scores.tolist(), block_ids[columns].tolist()):
                    heap = heaps[row]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -other))
                    else:
                        heapq.heappushpop(heap, (score, -other))
            found = [(i, -other, score) for i, heap in zip(query_ids.tolist(), heaps) for score, other in heap]
        else:
            found = []
        columns = list(zip(*found)) or [[], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of ``vectors(vec_id, embedding)`` to each row where ``queries`` holds.

    Columns: query_id, rank (from 1), vec_id, score (the inner product in
    double precision). The largest product is nearest, ties go to the smaller
    vec_id. Every row but the query's own is a candidate; fewer than ``k`` give
    all. Vectors that are NULL, zero or hold NULL or non-finite components take
    no part, and only vectors of equal length are compared. Of rows that repeat
    a vec_id one counts.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.coalesce(queries, F.lit(False)).alias("asked")
    )
    rows = stored(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asked").alias("asked")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    across, down = -(-total // CANDIDATE_TILE) or 1, -(-asked // QUERY_TILE) or 1

    def tile(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    size = F.size("embedding").alias("size")
    left = rows.where("asked").select(tile(down).alias("down"), every(across).alias("across"), size, "vec_id", "embedding")
    right = rows.select(every(down).alias("down"), tile(across).alias("across"), size, "vec_id", "embedding")
    keys = ["down", "across", "size"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _nearest_in_tile(k), "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
