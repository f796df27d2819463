"""Corpus operations against brute-force versions, round trips and held-out accuracy.

All texts, pages and chat turns are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from eventflow.llm import (chat, decontaminate, fingerprints, html_text, language, mixing, quality, sharding,
                           url_rules)

DOCS = "doc_id long, text string, lang string, source string"


def invented(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, rng.choice([1, 10, 60])), rng.choice(["en", None]),
             rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    rows += [(400, None, None, None), (401, "", "en", "a"), (402, " \n", "en", "d"), (402, " \n", "en", "d"),
             (403, "x " * 3000, "en", "b")]
    return spark.createDataFrame(rows, DOCS).repartition(5)


# Benchmark passages

def passages_by_hand(docs, items, length):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            phrase = split(item)
            size = min(length, len(phrase))
            windows = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.mark.parametrize("pass_bytes", [1 << 20, 150])
def test_passages_match_brute_force(spark, pass_bytes):
    rng = random.Random(pass_bytes)
    items = [(i, " ".join(rng.choices(["ab", "c", "de", "É9", "f"], k=k))) for i, k in enumerate([1, 3, 4, 5, 9, 30])]
    items += [(10, None), (11, "--"), (12, items[4][1])]
    texts = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(["Ab", "c", "de", "É9", "f", "g"], k=rng.choice([2, 40, 90]))))
             for i in range(40)]
    texts += [(90, None), (91, ""), (92, "x, " + items[5][1].upper().replace("É", "É") + "!")]
    found = decontaminate.find_passages(spark.createDataFrame(texts, "doc_id long, text string").repartition(2),
                                        spark.createDataFrame(items, "item_id long, text string"), 4, pass_bytes)
    wanted = passages_by_hand(texts, items, 4)
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, sum(r.ends) - sum(r.starts), r["items"]) == wanted[r.doc_id][:3], r.doc_id


@pytest.mark.parametrize("pass_bytes", [1 << 20, 4])
def test_passages_of_rows_without_or_with_repeated_ids(spark, pass_bytes):
    docs = spark.createDataFrame([(None, "a b x"), (None, "c d"), (1, "a b c d"), (1, "y"), (1, "y")],
                                 "doc_id long, text string").repartition(2)
    items = spark.createDataFrame([(1, "a b"), (2, "c d"), (3, "e f"), (4, "g h")], "item_id long, text string")
    found = decontaminate.find_passages(docs, items, 2, pass_bytes).collect()
    assert sorted((r.doc_id or 0, r.n_words, r["items"]) for r in found) == \
        [(0, 2, ["2"]), (0, 3, ["1"]), (1, 1, []), (1, 1, []), (1, 4, ["1", "2"])]


def test_words_near_each_other():
    hashes = np.array([1, 2, 3, 1, 9, 9, 2, 3, 1], np.uint64)
    index = decontaminate.PositionalIndex(hashes, np.array([0, 6, 9]))
    assert sorted(index.near(np.array([2, 3, 1], np.uint64), 2).tolist()) == [1, 6]
    assert index.near(np.array([2, 7], np.uint64), 2).tolist() == []


def test_contaminated_documents_go(spark, docs):
    items = spark.createDataFrame([(1, docs.filter("doc_id = 7").first().text)], "item_id long, text string")
    kept = decontaminate.without_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.filter("doc_id = 7").count() == 0
    assert kept.count() > 300


def test_contaminated_rows_go_without_or_with_repeated_ids(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(None, passage), (None, "clean a"), (5, passage), (5, "clean b"), (5, "clean b")]
    kept = decontaminate.without_contaminated(spark.createDataFrame(rows, "doc_id long, text string").repartition(2),
                                              spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == ["clean a", "clean b", "clean b"]


# Mixing

def test_targets_are_shared_out_by_weight_up_to_the_cap(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 2000, None: 40, "e": 0}
    got = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0).collect()}
    names = sorted([s for s in sizes if s]) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        part = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if part[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]
    for s, v in (full | part).items():
        assert math.isclose(got[s], v, abs_tol=1e-6), s


def test_mix_comes_near_its_targets_and_repeats_whole_rows(spark, docs):
    taken = mixing.repetitions(docs)
    rows = taken.collect()
    assert len(rows) == docs.count() and all(r.copies <= 2 for r in rows)
    assert sorted(rows) == sorted(mixing.repetitions(docs.repartition(3)).collect())
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.copies for r in rows)
    assert mixing.mixed(docs.limit(0)).count() == 0


# Shards

@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_have_equal_bytes_and_gapless_slots(docs, shards):
    small = docs.filter("doc_id < 403")
    rows = sharding.sharded(small, shards, slot_rows=7).collect()
    assert len(rows) == small.count()
    sizes, slots = Counter(), {}
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 8
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 3 * max(r.size for r in rows)


def test_shards_of_an_empty_table(docs):
    assert sharding.sharded(docs.limit(0), 4).count() == 0


# Fingerprints

def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(900)]
    rows = []
    for i, cut in enumerate([0, 100, 300, 450, 900]):
        other = base[cut:] + [f"v{rng.randrange(10 ** 6)}" for _ in range(cut)]
        a, b = ({tuple(x[k:k + 5]) for k in range(896)} for x in (base, other))
        rows.append((i, " ".join(base), " ".join(other), len(a & b) / len(a | b)))
    rows += [(10, "a b", "A  b", 1.0), (11, None, "", 1.0), (12, "", "a", 0.0), (13, "a b", "a c", 0.0)]
    df = spark.createDataFrame(rows, "id long, a string, b string, similarity double") \
        .withColumn("fa", fingerprints.fingerprint(F.col("a"))).withColumn("fb", fingerprints.fingerprint(F.col("b")))
    for r in df.withColumn("near", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect():
        assert abs(r.near - r.similarity) < 0.15, r.id
        assert len(r.fa) == (256 if (r.a or "").strip() else 0)


# Languages and quality

def test_languages_of_held_out_texts_and_rejection(spark):
    rng = random.Random(9)
    alphabets = {"xx": "abcdefg", "yy": "hijklmn", "zz": "éèopqrs"}
    rows = [(i, invented(rng, 40, alphabets[lang]), lang) for i in range(300) for lang in [rng.choice(list(alphabets))]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(df.filter("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "", "xx"), (902, "12 !?", "xx")], df.schema)
    got = {r.doc_id: r for r in language.identified(df.union(odd), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" and not got[i].accepted and got[i].score == 0 for i in (900, 901, 902))
    assert sum(not got[i].accepted for i, _, _ in rows) <= 3
    assert language.with_known_language(df.union(odd), model).filter("doc_id >= 900").count() == 0
    good = next(t for i, t, _ in rows if got[i].accepted)
    unclear = spark.createDataFrame([(None, "12 !?", "bad"), (None, good, "good"), (1, None, "bad"), (1, good, "good"),
                                     (1, good, "good")], df.schema)
    assert [r.lang for r in language.with_known_language(unclear, model).collect()] == ["good"] * 3


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = [(i, invented(rng, 50).capitalize() + ".", 1) for i in range(0, 200, 2)]
    bad = [(i, invented(rng, 50).upper().replace(" ", "!! "), 0) for i in range(1, 200, 2)]
    df = spark.createDataFrame([*good, *bad, (500, None, None), (501, "", 0)], "doc_id long, text string, quality int")
    model = quality.fit(df.select("doc_id", "text"), df.filter("doc_id < 100").select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in quality.scored(df, model).collect()}
    assert all(got[i] >= 0.7 for i, _, _ in good) and all(got[i] < 0.7 for i, _, _ in bad)
    assert 0 <= got[500] == got[501] <= 1


# Pages

def judged_by_hand(url, rules):
    m = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[2]), m[3]) if m else ("", "")
    fit = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules_match_brute_force(spark):
    rules = [("org", "/", "block"), ("a.org", "/x/", "allow"), ("b.a.org", "/", "block"), ("a.org", "/x/y", "block"),
             ("com", "/de/", "block"), ("z-a.org", "/", "allow")]
    hosts = ["org", "A.org", "b.a.org", "c.b.A.ORG", "za.org", "z-a.org", "q.com", "com", "net", "", "org.", ".org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/x/", "/x/y?u=/x/", "/de/1#a", "?/x/", "/de"]]
    urls += [None, "", "org/x", "a://b://c.org/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)] * 2, "page_id long, url string, open string")
    got = url_rules.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judged_by_hand(r.url, rules), r.url
        assert r.open == "kept"


@pytest.mark.parametrize("page, wanted", [
    ("<html><head><title>T</title><p>One<p>Two", "One Two"),
    ("<head><meta charset=utf-8><title>T</title>\n One <b>two</b>", "One two"),
    ("<head><title>T</title><style>x</style></head><body><p>One", "One"),
    ("<head><title>T <p> U</title><link rel=x><h1>One</h1>", "One"),
    ("<div>One<select><option>x<option>y</div><p>Two", "One Two"),
    ("<p>One<select><option>x<option>y<p>Two<select><option>z</select>", "One Two"),
    ("<div><object><div>x</div>y</object>One</div>Two", "One Two"),
    ("<div><canvas>x</div>One<canvas>y<p>Two", "One Two"),
    ("<div><math><mi>x</div>One<svg/> two<svg><title>x</title><text>y</svg> three", "One two three"),
    ("<object><object>x</object>y</object>One<div><svg><path></div>Two", "One Two")])
def test_silent_elements_left_open_hide_no_text(page, wanted):
    parts = sorted(part for e in html_text.parse(page) for part in e.parts)
    assert " ".join(text for _, text in parts) == wanted


def test_article_text_of_unseen_layouts():
    model = html_text.train(pages=500)
    page = """<body><div class="cookie-notice">We use cookies.</div><header><h1>Daily</h1></header>
    <div id=menu><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>
    <article><h1>Title &amp; more</h1><p>First  <i>sen</i>tence, here.<br>Second.<p>Third one, longer than the others.
    <div class="ad-slot">Buy now</div><p>Last &lt;b&gt; one.</article>
    <div class="comments"><p>I like this, really.</p></div><footer>&copy; us</footer><script>"<p>no</p>"</script>"""
    assert html_text.main_texts([page, "", "<nav><a>x</a></nav>"], model)[0] == \
        "Title & more First sentence, here. Second. Third one, longer than the others. Last <b> one."
    assert html_text.main_texts([""], model) == [""]
    rng = random.Random(77)
    right = total = 0
    for _ in range(100):
        made, answers = html_text.example_page(rng)
        elements = html_text.parse(made)
        kept = html_text.decode(model.probability(html_text.features(elements)), np.array([e.parent for e in elements]))
        assert len(elements) == len(answers)
        for e, k, a in zip(elements, kept, answers, strict=True):
            size = sum(len(t) for _, t in e.parts)
            right, total = right + size * (k == a), total + size
    assert right / total > 0.93


# Chat

MARKS = st.lists(st.sampled_from(["\\", "### ", "###", "User: ", " </turn>\n", "</turn>", "Assistant:", "=x: ", "\n", " ", "a"]),
                 max_size=12).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(["user", "assistant", "system", "", "User", "tool: x\n"]), MARKS | st.text(max_size=20), MARKS)
def test_turns_read_back_from_joined_text(role, text, other):
    turns = [(role, text), ("assistant", other)]
    joined, at, found = "".join(chat.render(*t)[0] for t in turns), 0, []
    while at < len(joined):
        r, t, at = chat.read_turn(joined, at)
        found.append((r, t))
    assert found == turns


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b </turn> x"), (1, 0, "user", "a"), (2, None, None, None), (1, 2, "assistant", "### User: c")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.formatted(df)).collect()}
    digest = hashlib.sha256
    assert got[1].turns_sha256 == digest(b"user\na\nassistant\nb </turn> x\nassistant\n### User: c\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (22, digest(b"b </turn> x### User: c").hexdigest())
    assert got[2].n_turns == 1 and got[2].turns_sha256 == digest(b"\n\n").hexdigest()
    assert chat.read_back(chat.formatted(df.limit(0))).collect() == []


def test_rare_languages_are_learned_beside_a_text_with_many_copies(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, 40, "abcde"), "common", None) for i in range(60)]
    rows += [(i, rows[0][1], "common", None) for i in range(100, 1_100)]
    rows += [(i, invented(rng, 40, "vwxyz"), "rare", None) for i in range(2_000, 2_012)]
    df = spark.createDataFrame(rows, DOCS)
    model = language.fit(df, per_language=50)
    assert model.languages == ["common", "rare"]
    found = {r.doc_id: r.lang_pred for r in language.identified(df, model).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows)


def test_long_texts_are_scored_like_their_parts():
    data = np.frombuffer(("Ähnlich ÉTÉ word. " * 30_000).encode(), np.uint8)
    offsets = np.array([0, 7, 7, 300_001, len(data)])
    table = np.random.default_rng(1).normal(size=(language.BUCKETS, 3))
    whole = language.subwords(data, offsets)
    sums = np.stack([(table[whole[0, a:b]] + table[whole[1, a:b]]).sum(axis=0) for a, b in zip(offsets[:-1], offsets[1:])])
    totals, lettered = language._scores(data, offsets, table)
    assert np.allclose(totals, sums) and lettered.tolist() == [True, False, True, True]
