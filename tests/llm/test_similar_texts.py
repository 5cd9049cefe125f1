import random
import re

import pytest
from pyspark.sql import functions as F

from brigade.functions.components import connect
from brigade.llm.similar_texts import common_shingles, Likeness, keep_one_of_each, similar_texts
from tests.llm.conftest import ODD


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n:n + width]) for n in range(max(1, len(words) - width + 1))} if words else set()


def expected(texts, like):
    """Lowest id of each text's group, by comparing all pairs."""
    sets, group = [shingles(t, like.width) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= like.percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {n + 1: g + 1 for n, g in enumerate(group)}, {n + 1: len(s) for n, s in enumerate(sets)}


def edited(text, changes, seed):
    own, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[own.randrange(len(words))] = f"new{own.random()}"
    return " ".join(words)


@pytest.mark.parametrize("like, parts", [(Likeness(3, 90), {}), (Likeness(5, 80), {"part_rows": 5, "part_shingles": 500})])
def test_groups_equal_those_of_all_pairs(documents, prose, like, parts):
    bases = [prose(n, n) for n in (4, 9, 25, 60, 140, 300)]
    texts = ODD + bases + [edited(b, k, 10 * k + n) for n, b in enumerate(bases) for k in (0, 1, 1, 2, 3, 5, 8)]
    rows = similar_texts(documents(texts), like, **parts).collect()
    groups, sizes = expected(texts, like)
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == sizes


def test_one_of_each_group_stays(documents, prose):
    text = prose(80, 1)
    docs = documents([text, text, text.upper(), prose(80, 2), None, "", text], [7, 3, 5, 9, 1, 2, 3]).withColumn("key", F.lit(1))
    kept = keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 9]
    assert kept.columns == docs.columns


def test_empty_table(documents):
    assert similar_texts(documents([])).count() == keep_one_of_each(documents([])).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, 101), (101, 102), (7, 7)]
    rows = connect(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in rows} == {n: 0 for n in range(41)} | {100: 100, 101: 100, 102: 100}
    assert len(rows) == 44


def test_common_shingles_are_counted_over_all_texts(spark):
    # made-up texts: one phrase stands in 200 of 12,000, twenty others in 108 each, just below one in a hundred
    phrases = [0] * 200 + [k for k in range(1, 21) for _ in range(108)]
    texts = [(i, f"phrase{phrases[i]} one two a{i} b{i}" if i < len(phrases) else f"a{i} b{i} c{i} d{i}") for i in range(12_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert len(common_shingles(docs, 3)) == 1
