"""Exact similarity join of vectors by cosine, as a metric range join over pivot cells.

The angle between vectors is a metric, and a cosine of ``threshold`` or more is an angle
within a fixed range.  Each vector lives in the cell of its nearest pivot.  The triangle
inequality tells which other cells can hold a vector in range of it, and it is copied to
those that come before its own, so every pair meets in exactly one cell.  Cells are joined
independently, and large ones in blocks, so no task grows with the data or with a dense
group.  A task passes on how many links each vector has and a spanning tree of them, never
the pairs.

Where vectors have no structure at all, no angle bound separates them, and an exact join
must compare nearly all pairs; the blocks then share that work evenly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.components import connected_components
from shopsight.llm.staging import Stages

HOMES, GUESTS = 2048, 16384  # vectors in a block of a cell's own, and of copies from other cells
MOST_PIVOTS = 4096
TASK = "cell int, row_block int, column_block int, is_column boolean, rep bigint, copies bigint, vector binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: list[bytes], kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one in double precision, padded to the longest, and how many components each had."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors)) // np.dtype(kind).itemsize
    if len(set(sizes.tolist())) == 1:
        rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    else:
        rows = np.zeros((len(vectors), max(sizes, default=0)))
        for i, x in enumerate(vectors):
            rows[i, : sizes[i]] = np.frombuffer(x, kind)
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True), sizes


def angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = min(rows.shape[1], pivots.shape[1])  # components that one side lacks count as zero
    return np.arccos(np.clip(rows[:, :width] @ pivots[:, :width].T, -1, 1))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Spread pivots out: each is the sampled vector farthest from those before it."""
    chosen, nearest = [0], angles(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, angles(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def spanning_tree(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect whatever the links between ``a`` and ``b`` connect."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(label)))
            return nodes[moved], nodes[label[moved]]
        label = new


def _join_block(kind: str, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        column = table.column("is_column").to_numpy()
        reps, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        rows, sizes = unit(table.column("vector").to_pylist(), kind)
        left, right = np.flatnonzero(~column), np.flatnonzero(column)
        alone = table.column("row_block")[0] == table.column("column_block")[0]
        if alone:
            right = left
        links = np.zeros(len(rows), np.int64)
        trees = [(np.zeros(0, np.int64),) * 2]
        mixed = len(set(sizes.tolist())) > 1
        for start in range(0, len(left), 256):
            part = left[start : start + 256]
            near = rows[part] @ rows[right].T >= threshold
            if mixed:
                near &= sizes[part, None] == sizes[right]
            if alone:
                near[np.arange(len(part)), start + np.arange(len(part))] = False
            x, y = np.nonzero(near)
            if len(x):
                x, y = part[x], right[y]
                links += np.bincount(x, copies[y], len(rows)).astype(np.int64)
                if not alone:
                    links += np.bincount(y, copies[x], len(rows)).astype(np.int64)
                trees.append(spanning_tree(reps[x], reps[y]))
        linked = np.flatnonzero(links)
        a, b = (np.concatenate(x) for x in zip(*trees))
        return pa.table({
            "rep": np.concatenate((reps[linked], a)), "links": np.concatenate((links[linked], np.zeros(len(a), np.int64))),
            "partner": pa.array(np.concatenate((np.zeros(len(linked), np.int64), b)), mask=np.arange(len(linked) + len(a)) < len(linked))})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine, in double precision, is ``threshold`` or
    more.  ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks the vector of that id.  Vectors that
    are null, zero, hold null or non-finite components or have no ``vec_id`` link with
    nothing, nor do vectors of different length with each other.  Equal vectors are
    compared once and counted as often as they occur.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = vectors.sparkSession
    stages = Stages(spark, "vector-join")
    double = "double" in vectors.schema["embedding"].dataType.simpleString()
    kind, reach = ("<f8" if double else "<f4"), float(np.arccos(threshold)) + 1e-9
    given = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>" if double else "array<float>").alias("embedding"))
    sound = given.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    classes = stages.write(sound.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))

    wanted = min(MOST_PIVOTS, 1 + classes.count() // HOMES)
    sample = classes.orderBy(F.xxhash64("rep"), "rep").limit(4 * wanted).select("embedding").collect()
    pivots = choose_pivots(unit([np.array(x[0], kind).tobytes() for x in sample], kind)[0], wanted) if sample else np.zeros((1, 1))

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.array(x, kind).tobytes() for x in batch.column("embedding").to_pylist()]
            if raw:
                away = angles(unit(raw, kind)[0], pivots)
                cells = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rep"), batch.column("copies"), pa.array(raw, pa.binary()), pa.array(cells, pa.int32()), pa.array(away.min(axis=1))],
                    ["rep", "copies", "vector", "cell", "angle"])

    settled = stages.write(classes.mapInArrow(settle, "rep bigint, copies bigint, vector binary, cell int, angle double"))
    size, radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    for r in settled.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("far")).collect():  # a row for each pivot
        size[r.cell], radius[r.cell] = r.n, r.far
    own = np.maximum(1, -(-size // HOMES))
    later = np.cumsum(size[::-1])[::-1] - size
    guests = -(-later // GUESTS)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = angles(unit(batch.column("vector").to_pylist(), kind)[0], pivots)
            homes, reps = batch.column("cell").to_numpy(), batch.column("rep").to_numpy()
            bound = np.minimum(radius + reach, away.min(axis=1, keepdims=True) + 2 * reach)
            visits = (away <= bound) & (np.arange(len(pivots)) < homes[:, None])
            spread = (reps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            sent = []
            for i, home in enumerate(homes.tolist()):
                n, g = int(own[home]), int(guests[home])
                at = int(spread[i]) % n
                sent += [(i, home, at, other, False) for other in range(at, n + g)]
                sent += [(i, home, other, at, True) for other in range(at)]
                for cell in np.flatnonzero(visits[i]).tolist():
                    at = int(own[cell]) + int(spread[i]) % int(guests[cell])
                    sent += [(i, cell, other, at, True) for other in range(int(own[cell]))]
            for start in range(0, len(sent), 20_000):
                row, cell, a, b, is_column = zip(*sent[start : start + 20_000])
                rows = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(is_column), *(rows.column(x) for x in ("rep", "copies", "vector"))],
                    ["cell", "row_block", "column_block", "is_column", "rep", "copies", "vector"])

    found = stages.write(settled.mapInArrow(deal, TASK).groupBy("cell", "row_block", "column_block").applyInArrow(
        _join_block(kind, threshold), "rep bigint, links bigint, partner bigint"))
    groups = connected_components(found.where("partner is not null"), "rep", "partner")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    known = stages.write(classes.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    joined = given.withColumn("sound", F.col("vec_id").isNotNull() & usable(F.col("embedding"))).join(
        known.withColumnRenamed("embedding", "same"), F.col("sound") & (F.col("embedding") == F.col("same")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
