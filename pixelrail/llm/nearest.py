"""Nearest neighbours by cosine with a vantage-point tree per shard.

On unit vectors the largest cosine is the smallest Euclidean distance, a metric, so
the triangle inequality tells which parts of a tree can hold nothing nearer.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelrail.llm.rows import small_batches
from pixelrail.session import materialize

#: Vectors in a leaf, which are compared in one product.
LEAF = 256
#: Rows of a shard and of a block of queries, about.
SHARD_ROWS, BLOCK_ROWS = 20_000, 20_000
#: Cosines that agree to so many decimals are ties: rounding tells multiples of a vector apart.
DECIMALS = 12


def build_tree(points, members, rng):
    """A tree over the rows ``members`` of ``points``: (vantage, radius, inner, outer), or the rows of a leaf.

    Both parts of a node are equally large, also where many points lie on the sphere that
    separates them."""
    import numpy as np

    if len(members) <= LEAF:
        return members
    vantage = int(rng.choice(members))
    distance = np.linalg.norm(points[members] - points[vantage], axis=1)
    half = len(members) // 2
    order = np.argpartition(distance, half)
    inner, outer = (np.sort(members[part]) for part in (order[:half], order[half:]))
    return vantage, float(distance[order[half]]), build_tree(points, inner, rng), build_tree(points, outer, rng)


def search_tree(tree, points, queries, k: int, factor: float):
    """The ``k`` nearest rows of ``points`` for each query, as arrays of rows and distances,
    ties to the smaller row.

    A branch is left out for a query if all in it lie further than ``factor`` times
    the ``k``-th distance found so far: 1 is exact, less is faster."""
    import numpy as np

    rows = np.full((len(queries), k), -1)
    near = np.full((len(queries), k), np.inf)

    def visit(node, active) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            distance = np.sqrt(np.maximum(0, 2 - 2 * (queries[active] @ points[node].T).round(DECIMALS)))
            both = np.hstack([near[active], distance])
            best = np.argpartition(both, k - 1, axis=1)[:, :k] if both.shape[1] > k else np.broadcast_to(np.arange(k), (len(active), k))
            candidates = np.hstack([rows[active], np.broadcast_to(node, distance.shape)])
            last = np.take_along_axis(both, best, 1).max(axis=1, keepdims=True)
            tied = np.flatnonzero(((both <= last).sum(axis=1) > k) & np.isfinite(last[:, 0]))
            if len(tied):
                best = best.copy()
                best[tied] = np.lexsort((candidates[tied], both[tied]), axis=1)[:, :k]
            near[active] = np.take_along_axis(both, best, 1)
            rows[active] = np.take_along_axis(candidates, best, 1)
            return
        vantage, radius, inner, outer = node
        gap = np.linalg.norm(queries[active] - points[vantage], axis=1) - radius
        inside = gap <= 0
        visit(inner, active[inside])
        visit(outer, active[~inside])
        reach = np.abs(gap) <= factor * near[active].max(axis=1) + 2 * 10 ** (-DECIMALS / 2)
        visit(outer, active[inside & reach])
        visit(inner, active[~inside & reach])

    visit(tree, np.arange(len(queries)))
    return rows, near


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors in double precision, without null, empty or zero vectors or
    those with a null or non-finite component."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def _trees(keep: int, seed: int):
    """Index one shard: equal vectors are one point, which keeps the ``keep`` smallest
    of its ids, since a search can return no others."""

    def build(key: tuple, shard: pa.Table) -> pa.Table:
        import numpy as np

        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        out = []
        lengths = np.array([len(v) for v in shard["vector"]])
        for width in np.unique(lengths).tolist():
            of = np.flatnonzero(lengths == width)
            x = np.array(shard["vector"].take(pa.array(of)).to_pylist(), float)
            distinct, first, which = np.unique(x, axis=0, return_index=True, return_inverse=True)
            by_id = np.argsort(first)  # so that of tied points the first have the smallest ids
            distinct, which = distinct[by_id], np.argsort(by_id)[which.ravel()]
            order = np.argsort(which, kind="stable")
            starts = np.searchsorted(which[order], np.arange(len(distinct) + 1))
            owners = [np.unique(ids[of[order[a:b]]])[:keep] for a, b in zip(starts, starts[1:], strict=False)]
            scale = np.abs(distinct).max(axis=1, keepdims=True)
            unit = distinct / scale
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            tree = build_tree(unit, np.arange(len(unit)), np.random.default_rng(seed))
            out.append({"shard": key[0].as_py(), "width": width, "tree": pickle.dumps((tree, unit, distinct, owners))})
        return pa.Table.from_pylist(out, pa.schema([("shard", pa.int64()), ("width", pa.int64()), ("tree", pa.binary())]))

    return build


def _search(k: int, factor: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            for tree, ids, vectors in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                tree, unit, distinct, owners = pickle.loads(tree)
                x = np.array(vectors, float)
                scaled = x / np.abs(x).max(axis=1, keepdims=True)
                norms = np.linalg.norm(scaled, axis=1, keepdims=True)
                rows, _ = search_tree(tree, unit, scaled / norms, min(k + 1, len(unit)), factor)
                found = [], [], []
                for q, row, own in zip(ids, x, rows, strict=True):
                    own = own[own >= 0]
                    points = distinct[own]
                    a, b = points / np.abs(points).max(axis=1, keepdims=True), row / np.abs(row).max()
                    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum()))
                    near = sorted((-r, v, s) for r, s, p in zip(score.round(DECIMALS).tolist(), score.tolist(), own.tolist(), strict=True) for v in owners[p].tolist() if v != q)[:k]
                    found[0].extend([q] * len(near))
                    found[1].extend(v for _, v, _ in near)
                    found[2].extend(s for _, _, s in near)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` most
    similar other rows of ``vectors`` by cosine, ties to the smaller id.

    Vectors that are null, empty, zero or not finite take no part; vectors of different
    lengths are no neighbours. Rows that repeat an id and its vector count once. Every
    shard is indexed whole; blocks of queries then visit every shard, and only each
    shard's best ``k`` go on."""
    indexed, asked = _usable(small_batches(vectors), id_col, vector_col), _usable(queries, id_col, vector_col)
    shards = max(1, round(indexed.count() / shard_rows))
    blocks = max(1, round(asked.count() / BLOCK_ROWS))
    trees = materialize(
        indexed.groupBy(F.pmod(F.xxhash64("vec_id", F.hash("vector")), F.lit(shards)).alias("shard"))
        .applyInArrow(_trees(k + 1, seed=7), "shard long, width long, tree binary")
    )
    dealt = (
        asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.size("vector").cast("long").alias("width"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
        .select("block", "width", F.col("queries.vec_id").alias("ids"), F.col("queries.vector").alias("asked"))
    )
    visits = trees.select("width", "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")).join(dealt, ["block", "width"])
    found = visits.select("tree", "ids", "asked").mapInArrow(_search(k, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.round("score", DECIMALS).desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
