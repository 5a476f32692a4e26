"""Connected components of a link table, and exact comparison inside groups of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.runtime import cut_lineage, ship_package


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step is
    an aggregate with map-side minima and a join, so no node's neighbours are
    gathered; the number of steps grows with the logarithm of the longest chain.
    Null ends are ignored.
    """

    def toward_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = around.join(least, "a")
        if both_ways:  # larger neighbours
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:  # smaller neighbours and the node itself
            moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
        return moved.where("a != b").distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges)
    state = None
    while True:
        edges = cut_lineage(toward_minimum(toward_minimum(edges, True), False))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def join_within_groups(
    members: DataFrame, payload: str, roots: Callable[[list, np.ndarray], np.ndarray], block: int = 512
) -> DataFrame:
    """Join up the linked members of each group; return links (a, b) that connect them, at most one a member and unit.

    ``members`` has columns group, node and ``payload``, dealt as in
    ``compare_within_groups``.  ``roots`` takes the payloads of many units, one unit
    after the other, and the number of each one's unit.  It returns, for each, the
    place of a member that links lead to, the same for all connected ones of a unit.
    """
    spread = deal_blocks(members, block)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for units, number in _whole_units(frames, ["group", "i", "j"]):
            nodes = units["node"].to_numpy()
            root = nodes[roots(units[payload].tolist(), number)]
            yield pd.DataFrame({"a": nodes[root != nodes], "b": root[root != nodes]})

    return spread.mapInPandas(run, "a long, b long")


def deal_blocks(members: DataFrame, block: int) -> DataFrame:
    """The members of groups of two or more, dealt into units of work (group, i, j) of at most about two blocks each."""
    ship_package(members.sparkSession)
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (
        members.join(sizes, "group")
        .withColumn("_blocks", F.ceil(F.col("_n") / F.lit(block)).cast("int"))
        .withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("i", F.least("_own", "_other")).withColumn("j", F.greatest("_own", "_other"))
        .drop("_n", "_blocks", "_other")
        .repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
    )


def compare_within_groups(
    members: DataFrame, payload: str, similar: Callable[[list], np.ndarray], block: int = 512
) -> DataFrame:
    """Compare all members of a group exactly, in blocks; return (node, n_links, parent).

    ``members`` has columns group, node, copies and ``payload``.  A group of up
    to ``block`` members is compared in one go.  A larger one is cut into blocks
    by a hash of the node, and each pair of blocks is a unit of work of its own,
    so that no task holds more than two blocks.  ``similar`` takes the payloads
    of a unit and returns the boolean matrix of links.  Links are counted, not
    listed: each unit returns one row per linked node with its number of linked
    documents and one node that it is connected to.
    """
    spread = deal_blocks(members, block)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in _units(frames, ["group", "i", "j"]):
            if len(unit) < 2:
                continue
            linked = similar(unit[payload].tolist())
            np.fill_diagonal(linked, False)
            if unit["i"].iloc[0] != unit["j"].iloc[0]:
                own = unit["_own"].to_numpy()
                linked &= own[:, None] != own[None, :]
            nodes = unit["node"].to_numpy()
            some = linked.any(1)
            if some.any():
                yield pd.DataFrame({
                    "node": nodes[some],
                    "n_links": (linked @ unit["copies"].to_numpy().astype(np.int64))[some],
                    "parent": nodes[_roots(linked)][some],
                })

    return spread.mapInPandas(run, "node long, n_links long, parent long")


def _units(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys from sorted batches; a run may span batches."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), len(frame)]
        if rest and tuple(rest[-1][keys].iloc[-1]) != tuple(values[0]):
            yield pd.concat(rest)
            rest = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pd.concat([*rest, frame.iloc[start:end]]) if rest else frame.iloc[start:end]
            rest = []
        rest.append(frame.iloc[cuts[-2] :])
    if rest:
        yield pd.concat(rest)


def _whole_units(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of sorted batches, cut only where the keys change, with the number of each row's run of equal keys."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame])
        values = rest[keys].to_numpy()
        number = np.concatenate(([0], (values[1:] != values[:-1]).any(1).cumsum()))[: len(rest)]
        whole = np.searchsorted(number, number[-1]) if len(rest) else 0
        if whole:
            yield rest.iloc[:whole], number[:whole]
            rest = rest.iloc[whole:]
    if rest is not None and len(rest):
        yield rest, np.zeros(len(rest), np.int64)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first member of its component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            front = np.zeros(len(linked), bool)
            front[i] = True
            while front.any():
                root[front] = i
                front = linked[front].any(0) & (root < 0)
    return root
