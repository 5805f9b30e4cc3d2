"""The n-gram join against brute force over all pairs."""

import random
from collections import defaultdict

import numpy as np

from casewatch.llm import jaccard_join
from casewatch.llm.components import components
from casewatch.llm.jaccard_join import fewest_matches, join_similar, one_of_each


def grams(text):
    ws = (text or "").split()
    return {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def plain(rows):
    sets, links, root = [grams(t) for _, t in rows], [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    first = defaultdict(list)
    for r, (doc_id, _) in zip(root, rows):
        first[r].append(doc_id)
    return sorted((rows[i][0], min((x for x in first[root[i]] if x is not None), default=None), links[i]) for i in range(len(rows)) if rows[i][0] is not None)


def corpus():
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
            words = copy
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one  two"), (905, "x y " * 9000), (905, "x y " * 9000)]


def test_classes_and_links_equal_brute_force(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 0) for r in rows] + [(None, None, 1)], "doc_id long, text string, node int")
    got = join_similar(docs)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got.where("doc_id is not null").collect()) == plain(rows)
    assert got.count() == len(rows) + 1
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in join_similar(docs).where("doc_id is not null").collect()) == plain(rows)
    assert join_similar(docs.limit(0)).collect() == []


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(3)
    for n, needed in fewest_matches(0.8, 1e-6):
        assert (rng.binomial(n, 0.8, 100_000) >= needed).mean() > 0.9999 and needed > 0.4 * n


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), **dict.fromkeys((98, 99, 100), 98)}


def test_one_text_of_each_class_stays(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, copy int")
    first = {c for _, c, _ in plain(rows)}
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == sorted(first)


def test_texts_of_any_white_space_stay(spark):
    blank = [(i, chr(i)) for i in range(1, 0x3001) if chr(i).isspace()]
    docs = spark.createDataFrame(blank + [(0, "a\u3000b"), (99999, "a b")], "doc_id long, text string")
    assert sorted(r.doc_id for r in one_of_each(docs).collect()) == [0, *(i for i, _ in blank)]
