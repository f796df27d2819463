"""Quality rules: counts against plain Python, and verdicts on texts of known kinds."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from eventflow.llm import text_rules

# Made up for the test: a small vocabulary with a few very common words.
COMMON = ["the", "of", "and", "to", "in"]
RARE = [f"{a}{b}{c}ing" for a in "bdfg" for b in "aeiou" for c in "klmn"]


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(COMMON if i % 2 else RARE) for i in range(n)]
    return " ".join(w.capitalize() + "," if i % 12 == 0 else w for i, w in enumerate(words))


def _expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


ODD = [None, "", " \n\t ", "one", "a b a b a b", "x\nx\n x\nx \n\n\n", "é|é é|é é|é\r\né|é", "same line\nsame line\r\nsame line",
       "# * $ % & | < >", "日本 語 日本 語 日本 語", "w " * 60, "a\x0bb\x0cc\x00d e"]


def test_counts_equal_plain_python(spark):
    rows = [(i, text, None) for i, text in enumerate(ODD)] + [(None, ODD[4], "en"), (3, "one", "en")]
    found = text_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    key = repr
    assert sorted(((r.doc_id, *[r[n] for n in names]) for r in found), key=key) \
        == sorted(((i, *_expected(text)) for i, text, _ in rows), key=key)
    assert not any(r.kept for r in found if r.base_failed)


def test_prose_stays_and_other_text_goes(spark):
    good = [(i, _prose(i, 120 + i), "en") for i in range(60)]
    shouted = " ".join(w + "!!" for w in _prose(3, 150).upper().split())
    soup = " ".join(w + "###" for w in _prose(4, 150).split())
    listed = " ".join(RARE[i * i % 80] + RARE[i * 7 % 80] for i in range(150))
    bad = [(100, shouted, "en"), (101, soup, None), (102, listed, "en")]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in text_rules.judged(docs).filter("kept").collect()}
    assert kept == {i for i, _, _ in good}


def test_extra_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, _prose(1, 80), "en", 5, "x")],
                                 "doc_id int, text string, lang string, n_words int, kept string")
    assert text_rules.judged(docs).select("doc_id", "n_words").collect() == [(1, 80)]
    assert text_rules.judged(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["word " * 2_000_000, "x" * 5_000_000])
def test_very_long_texts(spark, text):
    docs = spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")
    found = text_rules.judged(docs).first()
    assert found.n_words == len(text.split()) and found.word_chars == len(text.replace(" ", ""))
