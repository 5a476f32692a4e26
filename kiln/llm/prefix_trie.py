"""The prefix trie of conversations: what they share from their first turn on, and the tokens that sharing saves.

The trie is built as a burst trie.  Conversations lie in containers, each under the
head that they have in common.  A container that holds too much bursts: the head
grows by all the turns that its members still share, and the members move to new
containers by the turn that follows.  What remains is sorted, and one sweep over each
container turns it into nodes.  Totals of the burst heads are added up from below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.joins import broadcast_if_small
from kiln.runtime import cut_lineage, ship_package

#: Turns below a head from which its container bursts.
CONTAINER_TURNS = 65_536
#: SHA-256 of nothing: no conversation ends at the node.
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_key(role: str = "role", text: str = "text") -> Column:
    """A 128-bit name of what was said by whom."""
    said, by = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.concat_ws("\x00", F.length(by).cast("string"), by, said), 256)), 1, 16)


def distinct_sequences(turns: DataFrame) -> DataFrame:
    """(turns, words, conv_id, copies, ends) for every different sequence of turns.

    ``turns`` and ``words`` hold the names and word counts of its turns; conv_id is
    the smallest of the ``copies`` conversations that consist of it, and ``ends``
    the SHA-256 of all their ids.  A conversation is one row here, of about 20 bytes
    a turn.
    """
    ship_package(turns.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("int")
    # A null turn comes first; rows without any turn name a conversation that has none.
    said = F.when(F.col("role").isNotNull() | F.col("text").isNotNull() | F.col("turn").isNotNull(), F.struct("turn", turn_key().alias("key"), words.alias("words")))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_said"))
    whole = cut_lineage(whole.select("conv_id", F.col("_said.key").alias("turns"), F.col("_said.words").alias("words")))
    named = whole.select("conv_id", F.unhex(F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256)).alias("name"))
    sizes = named.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One digest per run of equal names; the ids pass by in order and are not kept."""
        name = least = state = None
        for frame in frames:
            done = []
            for own, conv_id in zip(frame["name"], frame["conv_id"]):
                if own == name:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    done.append((least, state.hexdigest()))
                name, least, state = own, conv_id, hashlib.sha256(b"%d" % conv_id)
            yield pd.DataFrame(done, columns=["conv_id", "ends"])
        if state:
            yield pd.DataFrame([(least, state.hexdigest())], columns=["conv_id", "ends"])

    shared = named.join(sizes.where("copies > 1").select("name"), "name", "left_semi")
    digests = shared.repartition("name").sortWithinPartitions("name", "conv_id").mapInPandas(digest, "conv_id long, ends string")
    alone = F.sha2(F.col("conv_id").cast("string"), 256)
    return (
        whole.join(sizes.select("conv_id", "copies"), "conv_id").join(digests, "conv_id", "left")
        .select("turns", "words", "conv_id", "copies", F.coalesce("ends", alone).alias("ends"))
    )


def prefix_trie(turns: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie over the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of turns that conversations begin with; the root has depth
    0 and every conversation.  Returns conv_id (the smallest that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes from here down),
    saved_tokens (words that n_convs - 1 conversations need not repeat, from here
    down) and ends_sha256 (of the ids, joined by commas, that end here).

    Turns are ordered by ``turn``, nulls first, equal ones by a digest of what they
    say.  A null role or text is empty.  A row in which turn, role and text are all
    null adds a conversation without turns.  Rows with a null conv_id are ignored,
    repeated rows are repeated turns, and an empty table gives no nodes.
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    members = distinct_sequences(turns).select("*", F.lit("").alias("head"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("parent"), F.lit(None).cast("long").alias("parent_conv_id"))
    swept, burst, most = None, [], 0  # The root always bursts: its containers are the shards.
    while True:
        members = cut_lineage(members)
        below = F.size("turns") - F.col("depth")
        sizes = members.groupBy("head", "depth", "parent", "parent_conv_id").agg(
            F.sum(below).alias("volume"), F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("least"), F.sum("copies").alias("n_convs"),
            F.min(F.struct("turns", "words", "ends")).alias("first"), F.max("turns").alias("last"),
        )
        # All members share what the first and the last in order share.
        same = F.zip_with("first.turns", "last", lambda a, b: a.eqNullSafe(b))
        shared = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size("last")).cast("int")
        heads = cut_lineage(sizes.where((F.col("members") > 1) & (F.col("volume") > most)).withColumn("shared", shared))
        few = broadcast_if_small(heads.select("head", "shared", "least"))
        rest = members.join(few.select("head"), "head", "left_anti")
        swept = rest if swept is None else swept.unionByName(rest)
        if heads.isEmpty():
            break
        burst.append(heads)
        following = F.hex(F.element_at("turns", F.col("shared") + 1))
        members = members.join(few, "head").where(F.size("turns") > F.col("shared")).select(
            "turns", "words", "conv_id", "copies", "ends", F.sha2(F.concat_ws(" ", "head", "shared", following), 256).alias("head"),
            (F.col("shared") + 1).alias("depth"), F.col("head").alias("parent"), F.col("least").alias("parent_conv_id"),
        )
        most = container_turns

    nodes = cut_lineage(sweep(swept))
    tops = nodes.where("parent IS NOT NULL").select("parent", "n_leaves", "saved_tokens")
    result = nodes.drop("parent")
    for heads in reversed(burst):
        totals = tops.groupBy("parent").agg(F.count(F.lit(1)).alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
        chain = cut_lineage(_chains(heads.join(totals.withColumnRenamed("parent", "head"), "head")))
        result = result.unionByName(chain.drop("parent"))
        tops = tops.unionByName(chain.where("parent IS NOT NULL").select("parent", "n_leaves", "saved_tokens"))
    return result


def _chains(heads: DataFrame) -> DataFrame:
    """The nodes from each burst head down to where its members part; all have the same conversations."""
    last = F.col("at") == F.col("shared")
    words = F.when(F.col("at") == 0, F.expr("slice(first.words, 1, shared)")).otherwise(F.expr("slice(first.words, at, shared - at + 1)"))
    saved = F.aggregate(words, F.lit(0).cast("long"), lambda total, n: total + n) * (F.col("n_convs") - 1)
    top = F.col("at") == F.col("depth")
    return heads.withColumn("at", F.explode(F.sequence("depth", "shared"))).select(
        F.when(top, F.col("parent")).alias("parent"), F.col("least").alias("conv_id"), F.col("at").cast("long").alias("depth"),
        F.when(top, F.col("parent_conv_id")).otherwise(F.col("least")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("_children")).otherwise(F.lit(1)).cast("long").alias("n_children"), F.col("_leaves").alias("n_leaves"),
        (F.col("_saved") + saved).alias("saved_tokens"),
        # Only the first in order can end where the others go on.
        F.when(last & (F.size("first.turns") == F.col("shared")), F.col("first.ends")).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"),
    )


def sweep(members: DataFrame) -> DataFrame:
    """The nodes of each container, from its head down; ``parent`` is set for heads below a burst one.

    The members of a container pass by in order.  A node stays open while they
    share it and is complete once one comes that does not.
    """
    ship_package(members.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, start, before = None, 0, []
        path: list[_Node] = []  # the open nodes, from the container's head down
        done: list[_Node] = []

        def close(depth: int) -> None:
            while path and path[-1].depth > depth:
                node = path.pop()
                node.n_leaves = node.n_leaves or 1
                node.saved += (node.n_convs - 1) * node.words
                if path:
                    path[-1].take(node)
                done.append(node)

        for frame in frames:
            for row in frame.itertuples(index=False):
                turns = list(row.turns)
                if row.head != head:
                    close(-1)
                    if len(done) > 10_000:
                        yield _rows(done)
                        done.clear()
                    head, start = row.head, row.depth
                else:
                    close(next((i for i, (a, b) in enumerate(zip(before, turns)) if a != b), min(len(before), len(turns))))
                for depth in range(path[-1].depth + 1 if path else start, len(turns) + 1):
                    above = path[-1] if path else _Head(row.parent, row.parent_conv_id)
                    path.append(_Node(above, depth, int(row.words[depth - 1]) if depth else 0, row.conv_id))
                path[-1].conv_id, path[-1].ends = min(path[-1].conv_id, row.conv_id), row.ends
                path[-1].n_convs += row.copies
                before = turns
        close(-1)
        yield _rows(done)

    ordered = members.repartition("head").sortWithinPartitions("head", "turns")
    return ordered.mapInPandas(run, f"parent string, {NODE}")


@dataclass
class _Head:
    """What a container's topmost node hangs from."""

    name: str | None
    conv_id: int | None


@dataclass
class _Node:
    above: _Node | _Head
    depth: int
    words: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS

    def take(self, child: _Node) -> None:
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved


def _rows(nodes: list[_Node]) -> pd.DataFrame:
    """The finished nodes; a node's smallest id is only known once its container has passed."""
    rows = [
        (n.above.name if isinstance(n.above, _Head) else None, n.conv_id, n.depth, n.above.conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved, n.ends)
        for n in nodes
    ]
    columns = ["parent", *(field.split()[0] for field in NODE.split(", "))]
    return pd.DataFrame(rows, columns=columns).astype({"parent_conv_id": "Int64"})
