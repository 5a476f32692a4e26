"""Hard negatives, toxicity scores and conversation tries on small rows made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm.hard_negatives import SortedLists, mine_hard_negatives, whole_vectors
from kiln.llm.prefix_trie import prefix_trie
from kiln.llm.toxicity import learn_toxicity, score_toxicity

VECTORS = "vec_id long, embedding array<float>, label int, point string, score long"


def plain_hard_negatives(rows, positives=5, negatives=10):
    """Every anchor against every row."""
    points = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    out = []
    for anchor in sorted(i for i in points if i % 10 == 0):
        score = {i: int(p @ points[anchor]) for i, p in points.items() if len(p) == len(points[anchor])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if i != anchor and labels[i] == labels[anchor]][:positives]:
            high = score[positive]
            some = [i for i in order if labels[i] != labels[anchor] and 30 * high <= 100 * score[i] <= 90 * high]
            out += [(anchor, positive, rank, i, high, score[i]) for rank, i in enumerate(some[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_equal_an_exhaustive_search(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 0.1, (3, 6))
    # Few different values, so that scores tie.
    rows = [(i, [float(x) for x in np.round((centres[i % 3] + draw.normal(0, 0.1, 6)) * 16) / 16], (i + (i % 7 == 0)) % 3) for i in range(400)]
    rows += [(400, [0.5, -0.5], 1), (401, [0.5, -0.25], 1), (402, [0.25, -0.25], 2), (403, [0.5, 0.0], 2)]
    odd = [(500, None, 1), (510, [0.1, None], 1), (520, [float("nan")] * 6, 1), (530, [float("inf")] * 6, 1), (540, [0.1] * 6, None), (550, [], 1), (None, [0.1] * 6, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:3]], VECTORS)
    found = mine_hard_negatives(whole_vectors(table), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_hard_negatives(rows)
    assert mine_hard_negatives(whole_vectors(table.limit(0)), F.col("vec_id") % 10 == 0).count() == 0


def test_sorted_access_stops_early_without_losing_rows():
    draw = np.random.default_rng(2)
    points = np.floor(draw.normal(0, 40, (5_000, 3)))
    lists = SortedLists(np.arange(5_000), np.zeros(5_000, int), points)
    for anchor in np.floor(draw.normal(0, 40, (20, 3))):
        scores = points @ anchor
        (places, best), = lists.search(anchor, np.ones(5_000, bool), [(-np.inf, np.inf)], 5)
        assert list(places) == sorted(range(5_000), key=lambda i: (-scores[i], i))[:5] and list(best) == [scores[i] for i in places]


def test_very_large_components_have_a_score(spark):
    rows = [(i, [3e38, 1.0], i % 2, "x", 1) for i in range(20)]
    found = mine_hard_negatives(whole_vectors(spark.createDataFrame(rows, VECTORS)), F.col("vec_id") == 0)
    assert found.count() == 0  # all scores are the greatest there is, and none lies below another


@pytest.fixture(scope="module")
def remarks(spark):
    """Made-up remarks: the toxic ones hold one of three insults, set among random words."""
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("aeioustrnl"), 5)) for _ in range(300)]
    rows = []
    for i in range(3_000):
        said = list(draw.choice(words, draw.integers(5, 60)))
        toxic = i % 8 == 0
        if toxic:
            said.insert(int(draw.integers(0, len(said))), ["dunderhead", "numbskull", "nitwit"][i % 7 % 3].upper() + "!")
        rows.append((i, " ".join(said), int(toxic)))
    return rows


def test_toxicity_is_told_in_unseen_texts(spark, remarks):
    docs = spark.createDataFrame(remarks, "doc_id long, text string, toxic int")
    seen = docs.where("doc_id % 3 > 0")
    model = learn_toxicity(seen.where("toxic = 1 AND doc_id % 5 > 0"), seen, 1 / 8)
    judged = score_toxicity(docs.where("doc_id % 3 = 0").withColumn("score", F.lit("x")), model).collect()
    truth = {i: toxic for i, _, toxic in remarks}
    assert len(judged) == 1_000 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in judged)
    assert np.mean([r.predicted for r in judged if truth[r.doc_id]]) > 0.95
    assert np.mean([r.predicted for r in judged if not truth[r.doc_id]]) < 0.01


def test_toxicity_of_odd_texts(spark, remarks):
    docs = spark.createDataFrame(remarks[:800], "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.where("toxic = 1"), docs, 1 / 8)
    long_text = " ".join(text for _, text, toxic in remarks if not toxic)
    odd = [(1, None), (None, ""), (2, " \n"), (3, "İ" * 50), (4, long_text), (4, long_text), (5, long_text + " you nitwit, numbskull and dunderhead")]
    scores = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.predicted for r in scores] == [0, 0, 0, 0, 0, 0, 1]
    nothing = docs.limit(0)
    assert score_toxicity(nothing, model).count() == 0
    assert {r.score for r in score_toxicity(docs, learn_toxicity(nothing, docs, 1 / 8)).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, learn_toxicity(nothing, nothing, 0.0)).collect()} == {0.0}


def plain_trie(talks):
    """A set of members for every prefix of ``talks`` (conv_id to a tuple of (role, text))."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[talks[conv_id][:depth]].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    rows, leaves, saved = [], {}, {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        leaves[p], saved[p] = sum(leaves[c] for c in children[p]) or 1, own + sum(saved[c] for c in children[p])
        ends = ",".join(str(c) for c in members[p] if talks[c] == p)
        rows.append((members[p][0], len(p), members[p[:-1]][0] if p else -1, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("container_turns", [3, 40, 65_536])
def test_trie_equals_a_plain_one(spark, container_turns):
    """Made-up talks with long shared beginnings, copies, and one that ends where others go on."""
    draw = np.random.default_rng(4)
    start = tuple(("user", f"opening line {i}") for i in range(30))
    talks = {i: tuple(("ab"[int(x)], "yes no"[: int(x) * 4]) for x in draw.integers(0, 2, draw.integers(0, 6))) for i in range(60)}
    talks |= {100 + i: start + talks[i] for i in range(40)} | {200 + i: start for i in range(20)} | {300: start[:12], 301: ()}
    rows = [(c, t, role or None, text or None, "x") for c, said in talks.items() for t, (role, text) in enumerate(said)]
    rows += [(c, None, None, None, "x") for c in talks] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    found = [tuple(-1 if v is None else v for v in r) for r in prefix_trie(table, container_turns).collect()]
    assert sorted(found) == plain_trie(talks)


def test_tries_of_few_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    alone = prefix_trie(spark.createDataFrame([(7, None, "user", "b"), (7, 0, "user", "a")], schema)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in alone) == [(7, d, 1, 1, 0) for d in range(3)]
