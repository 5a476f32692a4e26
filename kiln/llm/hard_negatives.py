"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels in a window below the positive.

Every block of rows keeps one list per dimension, sorted by value.  An anchor reads
each list from the end that its own sign favours, all lists at the same depth, and
scores the rows it meets in full.  A row not met yet can't score more than the sum
over the values reached, so reading stops once that sum falls below what could
still change a result.  A grid of anchor groups and row blocks deals out the work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.runtime import cut_lineage, ship_package

#: Rows of a block and anchors of a group at most, on average.  Each pair of them is a task's unit of work.
BLOCK_ROWS, GROUP_ANCHORS = 65_536, 4_096
#: Blocks at least, so that small tables are shared out too.
LEAST_BLOCKS = 16
MOST_PARTITIONS = 4_096
_LONG = float(2**63 - 1024)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, point) of the rows that take part; ``point`` holds floor(scale * x) of every component.

    Rows with a null id or label, with a null or empty vector, or with a null or
    non-finite component take no part.  Of rows that share an id, the first by
    label and vector counts.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * float(scale)).cast("double"))
    usable = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    some = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    first = some.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("point"))).alias("_row"))
    return first.select("vec_id", "_row.label", "_row.point")


class SortedLists:
    """Rows of one block with their positions sorted by each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        rising = np.argsort(self.points, axis=0, kind="stable").T
        self.lists = np.stack((rising[:, ::-1], rising))  # by sign: greatest values first, least values first
        self.dimensions = np.arange(self.points.shape[1])

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (low, high), positions and scores of its first ``most`` allowed rows: high scores first, then small ids."""
        n, side = len(self.ids), (anchor < 0).astype(int)
        lists, met, scored = self.lists[side, self.dimensions], np.zeros(n, bool), np.zeros(n, bool)
        scores = np.full(n, -np.inf)
        depth, reached = 0, max(16, n // 128)
        while depth < n:
            reached = min(reached, n)
            met[lists[:, depth:reached]] = True
            new = np.flatnonzero(met & ~scored)
            scores[new] = _inner(self.points[new], anchor)
            scored[new] = True
            depth, reached = reached, 2 * reached
            if met.all():
                break
            # No row below this depth can score more.
            threshold = float(_inner(self.points[lists[:, depth - 1], self.dimensions][None], anchor)[0])
            if all(threshold < max(low, self._last(scores, allowed & scored, low, high, most)) for low, high in windows):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero(allowed & scored & (scores >= low) & (scores <= high))
            if len(inside) > most:  # ties with the last place stay until they are ordered by id
                inside = inside[scores[inside] >= np.partition(scores[inside], -most)[-most]]
            first = inside[np.argsort(-scores[inside], kind="stable")][:most]
            found.append((first, scores[first]))
        return found

    @staticmethod
    def _last(scores: np.ndarray, usable: np.ndarray, low: float, high: float, most: int) -> float:
        """The score of the window's last place, or minus infinity while places are free."""
        inside = scores[usable & (scores >= low) & (scores <= high)]
        return np.partition(inside, -most)[-most] if len(inside) >= most else -np.inf


def _inner(points: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whole inner products: exact in double precision while they stay below 2^53, else by Python's whole numbers."""
    if np.abs(points).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor) < 2**53:
        return points @ anchor
    exact = [sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in points]
    return np.clip(np.array(exact, float), -_LONG, _LONG)


def _search_grid(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The first ``most`` rows of each block in each window of each anchor.

    ``anchors`` has vec_id, label, point and windows (an array of positive_id, low, high).
    """
    ship_package(rows.sparkSession)
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    groups = -(-anchors.count() // GROUP_ANCHORS) or 1

    def dealt(df: DataFrame, prefix: str, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        # Fresh columns, as both sides of the grid come from the same table.
        fresh = df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])
        at = F.pmod(F.xxhash64(f"{prefix}vec_id"), F.lit(n)).cast("int")
        return fresh.withColumn(own, at).withColumn(other, every).withColumn("size", F.size(f"{prefix}point"))

    def unit(key, some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        made = [(np.empty(0, np.int64),) * 4]
        if len(some) and len(block):
            lists = SortedLists(block["row_vec_id"].to_numpy(), block["row_label"].to_numpy(), np.stack(block["row_point"].to_list()))
            for anchor, label, point, wanted in zip(some["anchor_vec_id"], some["anchor_label"], some["anchor_point"], some["anchor_windows"]):
                allowed = (lists.labels == label) & (lists.ids != anchor) if same_label else lists.labels != label
                found = lists.search(np.asarray(point), allowed, [(w["low"], w["high"]) for w in wanted], most)
                for w, (places, scores) in zip(wanted, found):
                    n = len(places)
                    made.append((np.full(n, anchor), np.full(n, w["positive_id"]), lists.ids[places], scores.astype(np.int64)))
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), map(np.concatenate, zip(*made)))))

    left = dealt(anchors.select("vec_id", "label", "point", "windows"), "anchor_", "group", groups, "block", blocks)
    right = dealt(rows, "row_", "block", blocks, "group", groups)
    keys = ["group", "block", "size"]
    # Units of work are long and their rows few, so they get partitions by number and not by size.
    left, right = (side.repartition(min(2 * blocks * groups, MOST_PARTITIONS), *keys) for side in (left, right))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(unit, "anchor_id long, positive_id long, vec_id long, score long")


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lower: int = 30, upper: int = 90) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (vec_id, label, point as ``whole_vectors`` returns them).

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product; ties go to the smaller vec_id.  For each of them, the
    first ``negatives`` rows of other labels are returned whose score lies between
    ``lower`` and ``upper`` percent of the positive's:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Only vectors of equal length are compared.  A positive with a negative score
    has no such rows.  No anchors or an empty table give no rows.
    """
    rows = cut_lineage(rows.select("vec_id", "label", "point"))
    anchors = rows.where(is_anchor)
    whole = F.expr("array(named_struct('positive_id', 0L, 'low', double('-Infinity'), 'high', double('Infinity')))")
    near = _ranked(_search_grid(anchors.withColumn("windows", whole), rows, True, positives), ["anchor_id"], positives)
    near = cut_lineage(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).where("score >= 0"))
    exact = F.col("positive_score").cast("decimal(19,0)")
    low, high = F.ceil(exact * lower / 100), F.floor(exact * upper / 100)
    window = F.struct("positive_id", low.cast("double").alias("low"), high.cast("double").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))  # at most ``positives``
    found = _search_grid(anchors.join(windows, "vec_id"), rows, False, negatives)
    return _ranked(found, ["anchor_id", "positive_id"], negatives).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
