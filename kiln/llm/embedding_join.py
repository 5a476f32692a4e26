"""Near-duplicate vectors: lattice cells find candidates, their cosines are compared exactly.

Vectors are projected to eight dimensions at random, several times over, and
each projection is decoded to the nearest point of the E8 lattice, the densest
packing there.  Vectors that are close usually decode to the same point; to
catch those across a border, each vector also enters neighbouring cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import compare_within_groups, connected_components, join_within_groups
from kiln.llm.frames import map_columns
from kiln.llm.shingles import mix
from kiln.runtime import cut_lineage

COSINE = 0.95
TABLES = 24
#: Cell size: the distance between two vectors at the wanted cosine is this share of the lattice's unit.
SCALE = 0.75
#: Cells of each table that a vector enters: its own and the neighbours nearest to it.
PROBES = 4


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """For each row of eight numbers, four close points of E8 in doubled (whole) coordinates, nearest first.

    E8 is the whole vectors with an even sum and the same shifted by one half.
    In each of the two, the closest point and the one across its nearest border
    are taken.
    """
    points, far = [], []
    for shift in (0.0, 0.5):
        near = np.round(x - shift)
        error = x - shift - near
        step = np.where(error >= 0, 1.0, -1.0)
        # Rounding the k least certain coordinates the other way costs 1 - 2|error| each.
        order = np.argsort(-np.abs(error), axis=1)
        odd = np.mod(near.sum(1), 2) == 1
        rows = np.arange(len(x))
        for turned in (0, 1):
            p = near.copy()
            # An odd sum needs one turned coordinate, an even one none; the next choice turns one pair more.
            first, second = order[:, 0], order[:, 1]
            if turned == 0:
                p[rows[odd], first[odd]] += step[rows[odd], first[odd]]
            else:
                p[rows[odd], second[odd]] += step[rows[odd], second[odd]]
                even = ~odd
                p[rows[even], first[even]] += step[rows[even], first[even]]
                p[rows[even], second[even]] += step[rows[even], second[even]]
            p = p + shift
            points.append(np.round(2 * p).astype(np.int64))
            far.append(((x - p) ** 2).sum(1))
    best = np.argsort(np.stack(far, 1), axis=1, kind="stable")
    return np.stack(points, 1)[np.arange(len(x))[:, None], best]


def lattice_cells(unit: np.ndarray, tables: int, cosine: float, scale: float, probes: int = PROBES) -> np.ndarray:
    """64-bit keys of the ``probes`` closest cells of each unit vector in each table.

    A cell is a pair of lattice points, each of a projection of its own, which
    sets unrelated vectors apart better than one point on a finer scale.
    """
    n, size = unit.shape
    draw = np.random.default_rng(8_240)
    reach = np.sqrt(2 - 2 * cosine)
    cells = np.empty((n, tables, probes), np.uint64)
    for t in range(tables):
        key, far = np.full((n, 1), t, np.uint64), np.zeros((n, 1))
        for _ in range(2):
            # Scaled so that a projected distance is, on average, the distance itself.
            projection = draw.standard_normal((size, 8)) / np.sqrt(8)
            x = unit @ projection * (scale / reach) + draw.random(8) * 2
            points = nearest_lattice_points(x)
            own = np.zeros(points.shape[:2], np.uint64)
            for k in range(8):
                own = mix(own + points[:, :, k].astype(np.uint64) + np.uint64(1))
            key = mix(key[:, :, None] * np.uint64(3) + own[:, None, :]).reshape(n, -1)
            far = (far[:, :, None] + ((x[:, None] - points / 2) ** 2).sum(2)[:, None, :]).reshape(n, -1)
        nearest = np.argsort(far, axis=1, kind="stable")[:, :probes]
        cells[:, t] = np.take_along_axis(key, nearest, 1)
    return cells.reshape(n, -1)


def linked_roots(unit: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, the first one that links of ``cosine`` or more lead to.

    Vectors already reached are only compared with those not reached yet, so a
    group of near copies costs about one comparison each.
    """
    root = np.empty(len(unit), np.int64)
    left = np.arange(len(unit))
    while len(left):
        first, left = left[0], left[1:]
        root[first] = first
        front = [np.array([first])]
        while front and len(left):
            near = (unit[front.pop()] @ unit[left].T >= cosine).any(0)
            reached, left = left[near], left[~near]
            root[reached] = first
            front += [reached[i : i + 256] for i in range(0, len(reached), 256)]
    return root


def roots_in_cells(unit: np.ndarray, cell: np.ndarray, cosine: float) -> np.ndarray:
    """``linked_roots`` within each run of equal ``cell`` numbers, as places in ``unit``."""
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    ends = np.append(starts[1:], len(cell))
    first = np.repeat(starts, ends - starts)
    near = np.einsum("ij,ij->i", unit, unit[first]) >= cosine
    near[starts] = True
    root = np.where(near, first, np.arange(len(unit)))
    # Most cells hold two vectors or one group of near copies, which the comparison with the first one settles.
    for start, end in zip(starts, ends):
        if end - start > 2 and not near[start:end].all():
            root[start:end] = start + linked_roots(unit[start:end], cosine)
    return root


def near_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES, scale: float = SCALE) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) with cosine ``cosine`` or more.

    Returns a row for every row of ``vectors``: vec_id, n_links (other rows
    linked directly), component_id (the smallest vec_id that links lead to) and
    kept (whether that is its own).  Cosines are in double precision.  Equal
    vectors are compared once and counted as often as they occur.  A vector
    that is null, empty, zero or holds a null or non-finite number links with
    nothing, and only vectors of equal length are compared.
    """
    rows = cut_lineage(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))
    usable = F.expr("size(embedding) > 0 AND forall(embedding, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity')) AND exists(embedding, v -> v != 0)")
    distinct = (
        rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    distinct = cut_lineage(distinct)

    def cells(batch: pa.RecordBatch) -> dict:
        values = batch["embedding"].to_pylist()
        sizes = np.array([len(v) for v in values])
        keys = np.empty((len(values), tables * PROBES), np.uint64)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            keys[same] = mix(lattice_cells(_unit([values[i] for i in same]), tables, cosine, scale) + np.uint64(size))
        return {"node": batch["node"], "cells": list(keys.view(np.int64))}

    placed = cut_lineage(map_columns(distinct.select("node", "embedding"), cells, "node long, cells array<long>"))
    entries = placed.select("node", F.explode("cells").alias("group"))
    shared = entries.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("group")
    # Unrelated vectors share cells by chance, the more the larger the table: only true links may join cells up.
    together = cut_lineage(entries.join(shared, "group")).join(distinct.select("node", "embedding"), "node")

    def roots(some: list, cell: np.ndarray) -> np.ndarray:
        root = np.arange(len(some))
        sizes = np.array([len(v) for v in some])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            root[same] = same[roots_in_cells(_unit([some[i] for i in same]), cell[same], cosine)]
        return root

    classes = cut_lineage(connected_components(join_within_groups(together, "embedding", roots, block=2048)))
    members = classes.join(distinct, "node").select(F.col("root").alias("group"), "node", "copies", "embedding")

    def similar(some: list) -> np.ndarray:
        sizes = np.array([len(v) for v in some])
        linked = np.zeros((len(some), len(some)), bool)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            unit = _unit([some[i] for i in same])
            linked[np.ix_(same, same)] = unit @ unit.T >= cosine
        return linked

    found = compare_within_groups(members, "embedding", similar, block=2048)
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = distinct.join(classes, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = linked.groupBy("root").agg(F.min("least_id").alias("component_id"))
    known = linked.join(least, "root").select("embedding", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _unit(vectors: list) -> np.ndarray:
    """The vectors at length one; scaled by their largest part first, so that no square over- or underflows."""
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
