"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from eventflow.llm import spelling


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(found: list[str | None]) -> set:
    n = {w: k for w, k in Counter(w for w in found if w and len(w) >= 5).items() if k >= 3}
    near = {w: sorted((x for x in n if _near(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _found(spark, words: list[str | None]) -> set:
    return {tuple(r) for r in spelling.variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
            .select("word", "form", "root", "n", "n_near", "form_n").collect()}


def test_equals_brute_force(spark):
    # Made-up words over few letters, so that many are near and ties occur.
    rng = random.Random(5)
    words = ["".join(rng.choice("aabé") for _ in range(rng.randint(3, 9))) for _ in range(6_000)]
    assert _found(spark, words) == _expected(words)


def test_forms_are_followed_to_the_last(spark):
    words = ["letters"] * 48 + ["leters"] * 24 + ["leter"] * 12 + ["ler"] * 50 + ["letér"] * 6 + [None] * 5 + [""] * 5
    found = {r[0]: r[2] for r in _found(spark, words)}
    assert found == {"letters": "letters", "leters": "letters", "leter": "letters", "letér": "letters"}
    assert _found(spark, words) == _expected(words)


def test_empty_tables_and_words_without_partner(spark):
    assert _found(spark, []) == set()
    assert _found(spark, ["lonely"] * 3) == {("lonely", None, "lonely", 3, 0, None)}


def test_words_keep_accented_capitals(spark):
    docs = spark.createDataFrame([(1, "Ärger ÉTÉ McDon's x9yĀz"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words(docs).collect()] == ["Ärger", "ÉtÉ", "mcdon", "s", "x", "y", "z"]
