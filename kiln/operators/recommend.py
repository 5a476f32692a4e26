"""Recommendations from what users with the same favourites like."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small
from kiln.runtime import cut_lineage, ship_package

#: Items whose neighbours are counted together in one task.
BLOCK = 256
#: Users, favourites and pairs of similar items that meet in one task.
TASK_USERS = 50_000
TASK_FAVOURITES = 4_000_000
TASK_PAIRS = 4_000_000
#: Scores that a task holds at once.
CHUNK = 1_000_000


def favourites(ratings: DataFrame, least: float = 4.0) -> DataFrame:
    """(user, item) where the mean of the user's non-null ratings of the item is at least ``least``."""
    return ratings.groupBy("user", "item").agg(F.avg("rating").alias("_mean")).where(F.col("_mean") >= least).select("user", "item")


def user_parts(liked: DataFrame) -> int:
    """Into how many parts the users are dealt, so that each part fits a task."""
    users, rows = liked.groupBy("user").count().agg(F.count(F.lit(1)), F.sum("count")).first()
    return max(1, ceil(users / TASK_USERS), ceil((rows or 0) / TASK_FAVOURITES))


def every(parts: int) -> Column:
    """One row for each of the numbers from 0 up to ``parts``, without it."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def count_pairs(people: pd.DataFrame) -> pd.DataFrame:
    """How many of these users like both items, for each item of the block (``other``) and each item liked with it."""
    sizes, own_sizes = people["items"].str.len(), people["own"].str.len()
    items, rows = np.unique(np.concatenate(people["items"].to_numpy()), return_inverse=True)
    others, columns = np.unique(np.concatenate(people["own"].to_numpy()), return_inverse=True)
    both = np.zeros((len(items), len(others)), np.int32)
    for mine, own in zip(np.split(rows, np.cumsum(sizes)[:-1]), np.split(columns, np.cumsum(own_sizes)[:-1])):
        both[mine[:, None], own] += 1
    row, column = np.nonzero(both)
    pairs = pd.DataFrame({"item": items[row], "other": others[column], "both": both[row, column].astype("int64")})
    return pairs[pairs["item"] != pairs["other"]]


def similar_items(liked: DataFrame, block: int = BLOCK) -> DataFrame:
    """(item, other, similarity) for every two items that some user likes both, in both directions.

    The similarity is the number of users who like both over the geometric mean of
    the numbers who like each.  Items are dealt into blocks, and a task counts the
    neighbours of one block over many users, so that only counts move, not every
    user's pairs; a user with very many favourites is spread over many tasks.
    """
    ship_package(liked.sparkSession)
    liked = liked.dropna()
    users = liked.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    blocks, parts = max(1, ceil(users.count() / block)), user_parts(liked)
    kind = liked.schema["item"].dataType.simpleString()
    dealt = liked.groupBy("user", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("_block")).agg(F.collect_list("item").alias("own"))
    whole = liked.groupBy("user").agg(F.collect_list("item").alias("items")).where(F.size("items") > 1)
    people = dealt.join(whole, "user").select(F.pmod(F.xxhash64("user"), F.lit(parts)).alias("_part"), "_block", "own", "items")
    counted = people.groupBy("_part", "_block").applyInPandas(count_pairs, f"item {kind}, other {kind}, both long")
    both = counted.groupBy("item", "other").agg(F.sum("both").alias("both")) if parts > 1 else counted
    users = broadcast_if_small(users)
    return (
        both.join(users.withColumnRenamed("n", "_n"), "item")
        .join(users.select(F.col("item").alias("other"), F.col("n").alias("_m")), "other")
        .select("item", "other", (F.col("both") / F.sqrt(F.col("_n").cast("double") * F.col("_m"))).alias("similarity"))
    )


def known_places(lists: pd.Series, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The list and the place in the sorted ``values`` of every element of ``lists`` that ``values`` has."""
    if not len(lists) or not len(values):
        return np.empty(0, "int64"), np.empty(0, "int64")
    elements = np.concatenate(lists.to_numpy())
    places = np.minimum(np.searchsorted(values, elements), len(values) - 1)
    known = values[places] == elements
    return np.repeat(np.arange(len(lists)), lists.str.len())[known], places[known]


def best_items(people: pd.DataFrame, similar: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best new items of each user among the items (``other``) of ``similar``."""
    similar = similar.sort_values("item")
    items, starts, sizes = np.unique(similar["item"].to_numpy(), return_index=True, return_counts=True)
    others, places = np.unique(similar["other"].to_numpy(), return_inverse=True)
    similarity, width = similar["similarity"].to_numpy(), len(others)
    dense = len(items) * width <= 4 * len(similar)
    if dense:
        table = np.zeros((len(items), width))
        table[np.repeat(np.arange(len(items)), sizes), places] = similarity
    who, rows = known_places(people["liked"], items)
    seen_by, seen = known_places(people["seen"], others)
    # Users are taken together up to a number of scores, or of similarities to add.
    work = np.full(len(people), max(width, len(items))) if dense else np.bincount(who, sizes[rows], len(people))
    groups = np.cumsum(work) // CHUNK
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(people))
    found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
    for first, end in zip(edges[:-1], edges[1:]):
        mine = slice(*np.searchsorted(who, [first, end]))
        user, row = who[mine] - first, rows[mine]
        if dense:
            likes = np.zeros((end - first, len(items)))
            likes[user, row] = 1
            cells, score = np.arange((end - first) * width), (likes @ table).ravel()
        else:
            count = sizes[row]
            near = np.repeat(starts[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
            cells, place = np.unique(np.repeat(user, count) * width + places[near], return_inverse=True)
            score = np.bincount(place, similarity[near], len(cells))
        known = slice(*np.searchsorted(seen_by, [first, end]))
        score[np.isin(cells, (seen_by[known] - first) * width + seen[known])] = 0
        # Scores compare to six decimals; of equal ones the first item is better.
        millionths = np.floor(score * 1e6 + 0.5)
        scored = np.flatnonzero(millionths)
        order = scored[np.lexsort((-millionths[scored], cells[scored] // width))]
        user = cells[order] // width
        top = np.arange(len(order)) - np.searchsorted(user, user) < most
        found.append((user[top] + first, others[cells[order[top]] % width], score[order[top]]))
    user, item, score = (np.concatenate(column) for column in zip(*found))
    return pd.DataFrame({"user": people["user"].to_numpy()[user], "item": item, "score": score})


def recommend(ratings: DataFrame, most: int = 5, least: float = 4.0) -> DataFrame:
    """Up to ``most`` items for each user who likes any: (user, rank, item, score).

    ``ratings`` has user, item and rating; repeated rows count each time, and rows
    without user or item not at all.  An item's score is the sum of its similarities
    to the user's favourites, to six decimals.  Items that the user has rated, or
    named without a rating, are left out, and so are those that score 0.  Equal
    scores are ordered by item.

    Users and similar items are dealt into parts.  A task scores one part of the
    users on one part of the items, and only its best items move on.
    """
    ship_package(ratings.sparkSession)
    ratings = ratings.dropna(subset=["user", "item"])
    liked = cut_lineage(favourites(ratings, least))
    # Numbers in the order of the items take less room than their names.
    names = cut_lineage(liked.select("item").distinct().orderBy("item").withColumn("_number", F.monotonically_increasing_id()))
    numbers = broadcast_if_small(names)
    liked = liked.join(numbers, "item").select("user", F.col("_number").alias("item"))
    similar = cut_lineage(similar_items(liked))
    parts, shares = user_parts(liked), max(1, ceil(similar.count() / TASK_PAIRS))

    seen = ratings.join(numbers, "item").select("user", F.lit(None).cast("long").alias("_liked"), F.col("_number").alias("_seen"))
    people = (
        liked.select("user", F.col("item").alias("_liked"), F.lit(None).cast("long").alias("_seen")).unionByName(seen)
        .groupBy("user").agg(F.collect_list("_liked").alias("liked"), F.collect_set("_seen").alias("seen")).where(F.size("liked") > 0)
        .withColumn("_part", F.pmod(F.xxhash64("user"), F.lit(parts))).withColumn("_share", every(shares))
    )
    pairs = similar.withColumn("_share", F.pmod(F.xxhash64("other"), F.lit(shares))).withColumn("_part", every(parts))
    kind = ratings.schema["user"].dataType.simpleString()
    best = (
        people.groupBy("_part", "_share").cogroup(pairs.groupBy("_part", "_share"))
        .applyInPandas(lambda mine, near: best_items(mine, near, most), f"user {kind}, item long, score double")
        .withColumn("score", F.round("score", 6))
    )
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.withColumnRenamed("item", "_number").join(numbers, "_number").select("user", "rank", "item", "score")
