"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors a least cosine is a largest distance. A few vectors, the pivots, cut the
space into cells; each vector lives in the cell of its nearest pivot and visits those other
cells that the triangle inequality can't rule out. Then every cell is joined on its own."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.llm.components import components
from pixelrail.session import materialize

#: Vectors for each pivot, about, and the largest number of pivots, which every task holds.
CELL_ROWS, MAX_PIVOTS = 16_384, 1_024
#: Vectors of one side that are compared in one task.
BLOCK_ROWS = 8_192
#: Distances are widened by this much where they rule out a comparison, against rounding.
SLACK = 1e-7


@dataclass(frozen=True)
class Cells:
    """Two cells for each pivot: 2*p holds the vectors within half the range of pivot p,
    which are all linked with each other, and 2*p+1 the rest that is nearest to it."""

    pivots: np.ndarray
    reach: float
    low: np.ndarray | None = None  # least and largest distance of a cell's own vectors from its pivot
    high: np.ndarray | None = None
    rows: np.ndarray | None = None  # own vectors of a cell
    first: np.ndarray | None = None  # the least key of its own vectors
    visitors: np.ndarray | None = None

    def homes(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distances to all pivots, the cell of each vector, and its distance to that pivot."""
        distance = np.sqrt(np.maximum(0, 2 - 2 * unit @ self.pivots.T))
        nearest = distance.argmin(axis=1)
        own = distance[np.arange(len(unit)), nearest]
        return distance, 2 * nearest + (own > self.reach / 2 - SLACK), own

    def visits(self, distance: np.ndarray, home: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's place and a cell that it visits.

        Of two cells, the one that the other's vectors visit alternates, so that no cell
        is visited by all."""
        cell = np.arange(2 * len(self.pivots))
        d = np.repeat(distance, 2, axis=1)
        span = self.reach + SLACK
        near = (self.rows > 0) & (d >= self.low - span) & (d <= self.high + span)
        # No vector beyond the plane half-way between two pivots is closer than that plane.
        apart = np.sqrt(np.maximum(0, 2 - 2 * self.pivots @ self.pivots.T))
        between = np.repeat(apart[home // 2], 2, axis=1)
        near &= d**2 - own[:, None] ** 2 <= 2 * span * between + SLACK
        goes = np.where((home[:, None] + cell) % 2 == 0, home[:, None] > cell, home[:, None] < cell)
        return np.nonzero(near & goes)


def _units(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def _parts(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows and their unit vectors, few enough at once for their distances to all pivots."""
    size = max(64, (1 << 20) // len(cells.pivots))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            yield part, _units(part.column(1))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes; null for vectors that can't be compared."""
    for batch in batches:
        units = []
        for vector in batch.column(1):
            x = np.array(vector.as_py() or [0], float)  # a null component becomes NaN
            size = np.abs(x).max()
            usable = np.isfinite(x).all() and size > 0
            units.append((x / size / np.linalg.norm(x / size)).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _measure(cells: Cells):
    """Count and reach of each cell's own vectors in one task."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, unit in _parts(batches, cells):
            _, home, own = cells.homes(unit)
            table = pa.table({"cell": home, "key": part.column(0), "own": own})
            yield from table.group_by("cell").aggregate([("own", "count"), ("own", "min"), ("own", "max"), ("key", "min")]).rename_columns(["cell", "n", "low", "high", "first"]).to_batches()

    return measure


def _visitors(cells: Cells):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * len(cells.pivots), np.int64)
        for _, unit in _parts(batches, cells):
            total += np.bincount(cells.visits(*cells.homes(unit))[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "n"])

    return count


def _deal(cells: Cells):
    """Each vector once for every comparison that it takes part in.

    A cell's own vectors and its visitors are cut into blocks. Every block of its own
    meets every later one (not in the cells whose vectors are all linked) and every block
    of visitors; ``left`` and ``right`` number the two blocks, those of visitors below 0."""
    blocks = np.maximum(1, -(-cells.rows // BLOCK_ROWS))
    guests = -(-cells.visitors // BLOCK_ROWS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit in _parts(batches, cells):
            keys = batch.column(0).to_numpy()
            distance, home, own = cells.homes(unit)
            group = np.where(home % 2 == 0, cells.first[home], keys)
            out = []  # place, cell, left, right, whether the row is on the left
            for i, (cell, key) in enumerate(zip(home.tolist(), keys.tolist(), strict=True)):
                block = key % int(blocks[cell])
                out.append((i, cell, block, block, True))
                if cell % 2:
                    out.extend((i, cell, min(block, other), max(block, other), block < other) for other in range(int(blocks[cell])) if other != block)
                out.extend((i, cell, block, -1 - guest, True) for guest in range(int(guests[cell])))
            for i, cell in zip(*(a.tolist() for a in cells.visits(distance, home, own)), strict=True):
                guest = int(keys[i]) % int(guests[cell])
                out.extend((i, cell, block, -1 - guest, False) for block in range(int(blocks[cell])))
            place, cell, left, right, first = (np.array(c) for c in zip(*out, strict=True))
            for start in range(0, len(place), 10_000):
                some = slice(start, start + 10_000)
                at = pa.array(place[some])
                columns = [pa.array(cell[some]), pa.array(left[some]), pa.array(right[some]), pa.array(first[some]), batch.column(0).take(at), pa.array(group[place[some]]), batch.column(1).take(at)]
                yield pa.RecordBatch.from_arrays(columns, names=["cell", "left", "right", "first", "key", "group", "unit"])

    return deal


def _spread(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what ``linked`` (rows by columns) joins, one for each row and column at most."""
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    found = [], []
    while rows.any():
        start = int(rows.argmax())
        name, new = one[start], np.zeros(len(rows), bool)
        new[start] = True
        while new.any():
            rows &= ~new
            reached = linked[new].any(axis=0) & columns
            columns &= ~reached
            for ends in (one[new], two[reached]):
                found[0].append(ends)
                found[1].append(np.full(len(ends), name))
            new = linked[:, reached].any(axis=1) & rows
    return tuple(np.concatenate(f) if f else np.empty(0, np.int64) for f in found)


def _join(cosine: float, linked_cells: np.ndarray):
    """Compare two blocks of a cell: the number of links of each vector, and links that
    hold its groups together."""

    def join(key: tuple, block: pa.Table) -> pa.Table:
        cell, left, right = (k.as_py() for k in key)
        block = block.combine_chunks()
        first = block["first"].to_numpy()
        keys, group, unit = block["key"].to_numpy(), block["group"].to_numpy(), _units(block["unit"].combine_chunks())
        inside = left == right
        one = np.flatnonzero(first)
        two = one if inside else np.flatnonzero(~first)
        links = np.zeros(len(keys), np.int64)
        ends = [group[one]] if inside else [], [group[one]] if inside else []
        if inside and cell % 2 == 0:
            links[one] = linked_cells[cell] - 1
        elif len(one) and len(two):
            linked = np.empty((len(one), len(two)), bool)
            for start in range(0, len(one), 1024):
                linked[start : start + 1024] = unit[one[start : start + 1024]] @ unit[two].T >= cosine
            if inside:
                np.fill_diagonal(linked, False)
            np.add.at(links, one, linked.sum(axis=1))
            if not inside:
                np.add.at(links, two, linked.sum(axis=0))
            u, v = _spread(linked, group[one], group[two])
            ends[0].append(u), ends[1].append(v)
        some = np.flatnonzero(links) if not inside else one
        u, v = (np.concatenate(e) if e else np.empty(0, np.int64) for e in ends)
        apart = u != v
        n, m = len(some), int(apart.sum())
        return pa.table(
            {
                "key": pa.concat_arrays([pa.array(keys[some]), pa.nulls(m, pa.int64())]),
                "n_links": pa.concat_arrays([pa.array(links[some]), pa.nulls(m, pa.int64())]),
                "u": np.concatenate([group[some], u[apart]]),
                "v": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(v[apart])]),
            }
        )

    return join


def _choose_pivots(points: DataFrame, n: int, reach: float) -> np.ndarray:
    """One vector for every CELL_ROWS, MAX_PIVOTS at most, picked by a hash of their keys.

    Any choice gives the same links. Of candidates within reach of each other one is
    enough, so a dense group has one pivot, near which all are linked without comparison."""
    wanted = min(MAX_PIVOTS, 1 + n // CELL_ROWS)
    candidates = _units(points.orderBy(F.xxhash64("key")).limit(wanted).select("unit").toArrow()["unit"].combine_chunks())
    chosen: list[int] = []
    for i, unit in enumerate(candidates):
        if not chosen or (candidates[chosen] @ unit).max() < 1 - reach**2 / 2:
            chosen.append(i)
    return candidates[chosen]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row: the number of other vectors
    whose cosine with it is at least ``cosine`` (above 0), the smallest id that links lead
    to, and whether the row is the one of its group that stays.

    All links count, however many vectors are alike. Vectors that are null, empty or zero,
    hold a null or non-finite component or have another than the commonest length link with
    nothing. Rows that repeat an id are vectors of their own, of which one may stay; null
    ids come after all others. Other columns are ignored."""
    reach = math.sqrt(2 - 2 * cosine)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = materialize(rows.mapInArrow(_pack, "vec_id long, unit binary").withColumn("key", F.monotonically_increasing_id()))
    size = F.octet_length("unit")
    common = rows.where("unit is not null").groupBy(size.alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if common is None:
        return alone
    points = rows.where(size == common["bytes"]).select("key", "unit")
    cells = Cells(_choose_pivots(points, common["count"], reach), reach)
    measured = points.mapInArrow(_measure(cells), "cell long, n long, low double, high double, first long")
    measured = measured.groupBy("cell").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("first").alias("first")).collect()
    known = {r["cell"]: r for r in measured}

    def each(name: str, missing: float, kind: type) -> np.ndarray:
        return np.array([known[c][name] if c in known else missing for c in range(2 * len(cells.pivots))], kind)

    cells = replace(cells, low=each("low", np.inf, float), high=each("high", -np.inf, float), rows=each("n", 0, int), first=each("first", -1, int))
    visitors = dict(points.mapInArrow(_visitors(cells), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    cells = replace(cells, visitors=np.array([visitors[c] for c in range(len(cells.rows))]))
    dealt = points.mapInArrow(_deal(cells), "cell long, left long, right long, first boolean, key long, group long, unit binary")
    found = materialize(dealt.groupBy("cell", "left", "right").applyInArrow(_join(cosine, cells.rows), "key long, n_links long, u long, v long"))
    links = found.where("v is null").groupBy("key").agg(F.sum("n_links").alias("n_links"), F.max("u").alias("node"))
    groups = components(found.where("v is not null").select("u", "v"))
    linked = links.where("n_links > 0").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = rows.select("key", "vec_id").join(linked, "key", "left")
    # Of a group the row with the smallest id stays, of rows that repeat it the first.
    order = F.struct(F.col("vec_id").isNull(), "vec_id", "key")
    least = members.where("component is not null").groupBy("component").agg(F.min(order).alias("least"))
    return members.join(least, "component", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least.vec_id")).alias("component_id"),
        F.coalesce(F.col("key") == F.col("least.key"), F.lit(True)).alias("kept"),
    )
