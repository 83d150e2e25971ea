"""Exact nearest neighbours, found cell by cell.

The space is cut into cells of about equally many points, each cut at a median of the axis
that varies most. A query point is first compared with its own cell. The farthest of the
neighbours found there bounds how far away a nearer one can be, so it then visits only the
cells whose extent comes that close. The cuts come from a bounded sample; they decide how
many cells are visited, never the result.

Of points at the same place only the first few ids can be anybody's neighbours, so a place
that very many share does not fill its cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import store

#: Points that a cell holds, as long as there are at most ``MOST_CELLS``.
CELL_POINTS = 4096
MOST_CELLS = 1 << 14
#: Points from which the cuts are learned.
SAMPLE_POINTS = 200_000
#: Query points that are compared at once.
BLOCK = 256
#: Query points that visit one copy of a cell; a cell that more of them visit is copied.
VISITORS = 8192


def matrix(places: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long number lists as the rows of a matrix."""
    if isinstance(places, pa.ChunkedArray):
        places = places.combine_chunks()
    return places.flatten().to_numpy(zero_copy_only=False).reshape(len(places), -1) if len(places) else np.zeros((0, 0))


class Cells:
    """A tree of cuts. A leaf's number names its cell."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.axis, self.cut, self.below, self.above = [], [], [], []
        self._grow(sample, cells)
        self.axis, self.cut = np.array(self.axis), np.array(self.cut)
        self.next = np.array([self.below, self.above])

    def _grow(self, points: np.ndarray, cells: float) -> int:
        node = len(self.axis)
        for values, start in ((self.axis, -1), (self.cut, 0.0), (self.below, -1), (self.above, -1)):
            values.append(start)
        if cells > 1 and len(points) > 1 and (points != points[0]).any():
            axis = int(points.var(axis=0).argmax())
            values = points[:, axis]
            cut = np.median(values)
            if cut >= values.max():
                cut = values.mean()
            above = values > cut
            if above.any() and not above.all():
                self.axis[node], self.cut[node] = axis, cut
                self.below[node] = self._grow(points[~above], cells / 2)
                self.above[node] = self._grow(points[above], cells / 2)
        return node

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        inner = np.flatnonzero(self.axis[node] >= 0)
        while len(inner):
            at = node[inner]
            node[inner] = self.next[(points[inner, self.axis[at]] > self.cut[at]).astype(int), at]
            inner = inner[self.axis[node[inner]] >= 0]
        return node


def _squares(differences: Iterator[np.ndarray]) -> np.ndarray:
    return sum(d * d for d in differences)


def _nearest(block: np.ndarray, own: np.ndarray, radius: np.ndarray, other: np.ndarray, ids: np.ndarray, k: int):
    """Up to ``k`` rows of ``other`` within ``radius`` of each row of ``block``: both rows' numbers and their distance.

    A matrix product gives the squares of the distances up to rounding. They choose the
    candidates, with room for that error; only candidates get their exact distance.
    """
    size, others = _squares(block.T)[:, None], _squares(other.T)[None]
    error = 1e-10 * (size + others.max())
    if np.isfinite(error).all():
        square = size + others - 2 * (block @ other.T)
    else:
        square, error = _squares(block[:, a, None] - other[None, :, a] for a in range(block.shape[1])), 0.0
    square[own[:, None] == ids[None]] = np.inf
    reach = radius[:, None] ** 2
    if len(ids) > k and np.isinf(reach).any():
        reach = np.minimum(reach, np.partition(square, k - 1, axis=1)[:, k - 1:k])
    row, column = np.nonzero((square <= reach * (1 + 1e-9) + error) & np.isfinite(square))
    distance = np.sqrt(_squares(block[row, a] - other[column, a] for a in range(block.shape[1])))
    order = np.lexsort((ids[column], distance, row))
    row, column, distance = row[order], column[order], distance[order]
    kept = (np.arange(len(row)) - np.searchsorted(row, row) < k) & (distance <= radius[row])
    return row[kept], column[kept], distance[kept]


def _search(k: int, keep: list[str]):
    """For each query point that visits a cell, the ``k`` nearest points there that lie within its ``radius``."""
    def nearest(queries: pa.Table, points: pa.Table) -> pa.Table:
        place, other = matrix(queries["place"]), matrix(points["place"])
        own, ids, radius = queries["id"].to_numpy(), points["id"].to_numpy(), queries["radius"].to_numpy()
        rows, columns, distances = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        for start in range(0, len(own) if len(ids) else 0, BLOCK):
            part = slice(start, start + BLOCK)
            row, column, distance = _nearest(place[part], own[part], radius[part], other, ids, k)
            rows.append(row + start)
            columns.append(column)
            distances.append(distance)
        row, column, distance = np.concatenate(rows), np.concatenate(columns), np.concatenate(distances)
        ends = np.cumsum(np.bincount(row, minlength=len(own)))
        full = np.diff(ends, prepend=0) == k
        radius = np.where(full, distance[ends - 1] if len(distance) else np.inf, radius)
        found = pa.StructArray.from_arrays([pa.array(ids[column]), pa.array(distance), points["label"].combine_chunks().take(pa.array(column))],
                                           ["similar_id", "distance", "label"])
        return (queries.select(keep).append_column("radius", pa.array(radius))
                .append_column("found", pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), found)))
    return nearest


def nearest_neighbours(points: DataFrame, k: int, cell_points: int = CELL_POINTS) -> DataFrame:
    """For every point where ``wanted`` holds, its ``k`` nearest other points, or all if there are fewer.

    ``points`` has a unique ``id`` (long), a ``place`` (array of finite doubles, equally long
    everywhere), an int ``label`` to carry along, and ``wanted``. Returns ``id``, ``rank`` (from 1,
    by distance, ties by smaller id), ``similar_id``, ``distance`` and the neighbour's ``label``.
    """
    points = store(points.select("id", "place", "label", "wanted"), "points")
    n = points.count()
    sample = points.select("place").sample(min(1.0, SAMPLE_POINTS / max(n, 1)), seed=1).toArrow()  # about SAMPLE_POINTS rows
    width = len((points.select("place").first() or [[]])[0])
    cells = Cells(matrix(sample["place"]), min(MOST_CELLS, -(-n // cell_points)))

    @F.arrow_udf("long")
    def cell_of(places: pa.Array) -> pa.Array:
        return pa.array(cells.of(matrix(places)) if len(places) else [], pa.int64())

    same_place = Window.partitionBy("place").orderBy("id")
    candidates = store(points.withColumn("nth", F.row_number().over(same_place)).filter(F.col("nth") <= k + 1)
                       .select("id", "place", "label", cell_of("place").alias("cell")), "neighbour-cells")
    extent = candidates.groupBy("cell").agg(
        F.array(*[F.min(F.col("place")[a]) for a in range(width)]).cast("array<double>").alias("low"),
        F.array(*[F.max(F.col("place")[a]) for a in range(width)]).cast("array<double>").alias("high")).toArrow()  # at most MOST_CELLS rows
    numbers, low, high = extent["cell"].to_numpy(), matrix(extent["low"]), matrix(extent["high"])

    @F.arrow_udf("array<long>")
    def other_cells(places: pa.Array, radius: pa.Array, own: pa.Array) -> pa.Array:
        place, reach, home, visits = matrix(places), radius.to_numpy(), own.to_numpy(), []
        for start in range(0, len(place), BLOCK):
            block = place[start:start + BLOCK]
            gap = np.sqrt(_squares(np.maximum(0, np.maximum(low[None, :, a] - block[:, a, None], block[:, a, None] - high[None, :, a]))
                                   for a in range(width)))
            near = (gap <= reach[start:start + BLOCK, None] * (1 + 1e-9)) & (numbers[None] != home[start:start + BLOCK, None])
            visits += [numbers[row] for row in near]
        return pa.array(visits, pa.list_(pa.int64()))

    def search(queries: DataFrame, keep: str) -> DataFrame:
        visitors = queries.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("copies"))  # at most MOST_CELLS rows
        crowded = {r["cell"]: r["copies"] for r in visitors.filter("copies > 1").collect()}

        @F.arrow_udf("int")
        def copies(cell: pa.Array) -> pa.Array:
            return pa.array([crowded.get(c, 1) for c in cell.to_pylist()], pa.int32())

        shared = queries.withColumn("copy", F.pmod(F.xxhash64("id"), copies("cell")).cast("int"))
        copied = candidates.withColumn("copy", F.explode(F.sequence(F.lit(0), copies("cell") - 1)))
        return shared.groupBy("cell", "copy").cogroup(copied.groupBy("cell", "copy")).applyInArrow(
            _search(k, [c.split()[0] for c in keep.split(", ")]),
            f"{keep}, radius double, found array<struct<similar_id:long,distance:double,label:int>>")

    everywhere = F.lit(float("inf")).alias("radius")
    at_home = store(search(points.filter("wanted").select("id", "place", everywhere, cell_of("place").alias("cell")),
                           "id long, place array<double>, cell long"), "neighbours")
    abroad = search(at_home.select("id", "place", "radius", F.explode(other_cells("place", "radius", "cell")).alias("cell")), "id long")
    nearest_first = Window.partitionBy("id").orderBy("distance", "similar_id")
    return (at_home.select("id", F.inline("found")).unionByName(abroad.select("id", F.inline("found")))
            .withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k)
            .select("id", "rank", "similar_id", "distance", "label"))
