"""The similarity join against a brute-force comparison of all pairs.

All texts are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from eventflow.llm import jaccard_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for _ in rows:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and label[i] > label[j] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i], changed = label[j], True
        if not changed:
            break
    return {(i, len(s), label[i]) for i, s in sets}


def made_up_rows(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one"),
            (7, "a b c d e"), (8, "A b c\x0bd e"), (9, "é b c d e")]
    passage = rng.choices(vocabulary, k=30)
    while len(rows) < n:
        words = rng.choices(vocabulary, k=rng.choice([4, 8, 30, 90, 200]))
        if rng.random() < 0.3:
            words += passage
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 3, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) + 1, " ".join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("options", [{}, {"short_list": 1, "frequent": 5},
                                     {"short_list": 2, "group_shingles": 300}])
def test_groups_match_brute_force(spark, options):
    rows = made_up_rows(len(options), 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in jaccard_join.similar_documents(docs, **options).collect()]
    assert len(got) == len(rows)
    assert set(got) == brute_force(rows)


def test_ids_of_32_bits_lose_no_link(spark):
    rows = made_up_rows(7, 80)
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    assert {tuple(r) for r in jaccard_join.similar_documents(docs).collect()} == brute_force(rows)


def test_search_finds_exactly_the_similar_sets():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 60, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:k], rng.integers(0, 1 << 60, 400 - k, dtype=np.uint64)]))
            for k in rng.integers(250, 401, 60)]
    reached = {i: i for i in range(60)}
    for a, b in jaccard_join.group_links(sets, jaccard_join.Fraction(3, 4)):
        reached[a] = b
    similar = {i: {j for j in range(60)
                   if 4 * len(np.intersect1d(sets[i], sets[j])) >= 3 * len(np.union1d(sets[i], sets[j]))}
               for i in range(60)}
    for i in range(60):
        group, todo = {i}, [i]
        while todo:
            new = similar[todo.pop()] - group
            group |= new
            todo += new
        assert group == {j for j in reached if reached[j] == reached[i]}


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = spark.createDataFrame(
        [(3, "a b c d e f", 1, None), (2, "A B c d e f", 2, "x"), (5, None, 3, "x"), (9, None, 4, "y")],
        "doc_id long, text string, node long, component string")
    kept = jaccard_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 9]


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    rows = [(None, "p q r s t u", "alone"), (7, "a b c d e f", "first"), (7, "a b c d e f", "first"),
            (None, "A b c d e f", "copy"), (7, "k l m n o p", "same id"), (None, "v w x y z", "twice"),
            (None, "v w x y z", "twice"), (None, None, "no text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string").repartition(3)
    kept = jaccard_join.without_near_copies(docs)
    assert sorted(r.mark for r in kept.collect()) == ["alone", "first", "no text", "same id", "twice"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(docs).collect() == []


def test_passages_that_many_unlike_documents_share_make_no_candidates(spark, monkeypatch):
    # Each passage is in 12 documents, but a task sees it at most twice.
    passages = [[f"p{k}w{i}" for i in range(30)] for k in range(2)]
    rows = [(i, " ".join(passages[i % 2] + [f"d{i}w{j}" for j in range(40)])) for i in range(24)]
    written = {}

    def saved(df, name, keep=jaccard_join.saved):
        table = keep(df, name)
        written[name] = table.count()
        return table

    monkeypatch.setattr(jaccard_join, "saved", saved)
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "doc_id long, text string")
    got = jaccard_join.similar_documents(docs, short_list=4).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i) for i in range(24)}
    assert written["candidate_pairs"] == 0


def test_unlike_documents_in_long_lists_stay_apart(spark, monkeypatch):
    # With one counter for all shingles the join can't tell which are rare, so the shared passage makes long lists.
    passage = [f"p{i}" for i in range(30)]
    texts = [passage + [f"d{i}w{j}" for j in range(40)] for i in range(24)]
    texts += [texts[0][:-1] + [f"copy{i}"] for i in range(14)]
    groups = []

    def saved(df, name, keep=jaccard_join.saved):
        table = keep(df, name)
        groups.extend(table.collect() if name == "candidate_groups" else [])
        return table

    monkeypatch.setattr(jaccard_join, "saved", saved)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for most in (4_000_000, 300):
        groups.clear()
        got = jaccard_join.similar_documents(docs, frequent=1, short_list=4, group_shingles=most).collect()
        assert {(r.doc_id, r.component_id) for r in got} == {(i, i if i < 24 else 0) for i in range(38)}
        assert sorted(r.doc_id for r in groups) == [0, *range(24, 38)]
