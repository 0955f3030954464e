"""Operators across documents against brute force; all rows are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snaplog.llm import chat, contamination, mixing, similarity, urls
from snaplog.operators.graph import connected_components

SCHEMA = "doc_id long, text string, source string, component long, size string"


def _docs(spark, texts, sources=("b", "a", None, "é")):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], 7, "x") for i, t in enumerate(texts)], SCHEMA)


def _prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _shingles(text):
    terms = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(terms[i : i + 5]) for i in range(len(terms) - 4)}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = [None, "", "  ", "two words", "two words", "Two words"]
    for size in (20, 60, 200):
        base = _prose(rng, size).split()
        out += [" ".join(base)] * 3
        for edits in (1, 1, 2, 3, 5, 9):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(size)] = "changed"
            out.append(" ".join(near))
    return out + [_prose(rng, rng.randrange(5, 90)) for _ in range(60)]


def test_similar_documents(spark, texts, monkeypatch):
    linked, n = defaultdict(set), len(texts)
    for i, j in itertools.combinations(range(n), 2):
        a, b = _shingles(texts[i]), _shingles(texts[j])
        if (texts[i] == texts[j] and (texts[i] or "").strip()) or (a and b and len(a & b) >= 0.8 * len(a | b)):
            linked[i].add(j)
            linked[j].add(i)
    least = list(range(n))
    for _ in range(n):
        least = [min([least[i], *(least[j] for j in linked[i])]) for i in range(n)]
    docs = _docs(spark, texts)
    expected = {i: (least[i], len(linked[i])) for i in range(n)}
    assert {r.doc_id: (r.class_id, r.n_links) for r in similarity.similar_documents(docs).collect()} == expected
    monkeypatch.setattr(similarity, "TILE", 3)  # groups over three members are compared in parts
    assert {r.doc_id: (r.class_id, r.n_links) for r in similarity.similar_documents(docs).collect()} == expected
    kept = similarity.without_copies(docs.union(docs.where("doc_id = 6")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in range(n) if least[i] == i)
    assert similarity.similar_documents(docs.limit(0)).count() == 0


def test_shared_counts():
    sets = [np.array(sorted(random.Random(i).sample(range(30), 12))) for i in range(9)]
    assert (similarity.shared_counts(sets) == [[len(set(a) & set(b)) if i != j else len(set(a) & set(b)) for j, b in enumerate(sets)] for i, a in enumerate(sets)])[
        ~np.eye(9, dtype=bool)].all()


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_leaks(spark):
    rng = random.Random(2)
    tests = [_prose(rng, n) for n in (8, 20, 70)] + ["too short", None, ""]
    items = spark.createDataFrame([(i, t, "x") for i, t in enumerate(tests)] + [(9, tests[0], "x")], "item_id long, text string, doc_id string")
    texts = [_prose(rng, 3000) + " " + tests[1].upper().replace(" ", ", ") + "! " + _prose(rng, 50), tests[0], " ".join(tests[2].split()[:40]), _prose(rng, 50), None, ""]
    docs = _docs(spark, texts)
    found = contamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(0, 1, 1.0), (1, 0, 1.0), (1, 9, 1.0)]
    assert sorted(r.doc_id for r in contamination.without_leaks(docs, items).collect()) == [2, 3, 4, 5]
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0 == contamination.find_leaks(docs.limit(0), items).count()
    assert contamination.without_leaks(docs, items.limit(0)).count() == len(texts)


def test_short_and_unspaced_items(spark, monkeypatch):
    """Items shorter than a shingle, and one without spaces, by either join."""
    tests = ["Quite short, really", "no more", "北京是中国的首都", "a b c d"]
    items = spark.createDataFrame(list(enumerate(tests)), "item_id long, text string")
    docs = _docs(spark, ["It was quite SHORT really.", "quite really short no more", "我们知道北京是中国的首都，对吗", "x a b c d e f", "a b c e d"])
    for limit in (contamination.BROADCAST_TEXTS, 0):
        monkeypatch.setattr(contamination, "BROADCAST_TEXTS", limit)
        found = contamination.find_leaks(docs, items).collect()
        assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(0, 0, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_leaks_near_the_threshold_by_brute_force(spark):
    """Documents that have a growing part of an item: all of 0.8 or more are found, and none below."""
    rng = random.Random(12)
    items, docs = [_prose(rng, 60) for _ in range(12)], []
    for item in items:
        words = item.split()
        docs += [_prose(rng, 30) + " " + " ".join(words[:n]) + " " + _prose(rng, 30) for n in range(40, 61)]
    runs = lambda text: {tuple(t) for w in [re.findall(r"\w+", text.lower())] for t in zip(*[w[k:] for k in range(5)], strict=False)}
    own = [runs(i) for i in items]
    expected = {(d, i) for d, text in enumerate(docs) for has in [runs(text)] for i, r in enumerate(own) if len(r & has) >= 0.8 * len(r)}
    found = contamination.find_leaks(_docs(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 100


def test_highest_quotients(spark):
    rng = random.Random(4)
    for seats in (0, 1, 7, 100, 1000):
        votes = [rng.choice([0.0, rng.random(), 50 * rng.random()]) for _ in range(12)]
        held = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))
            held[best] += 1
        parts = spark.createDataFrame([(0, i, v, seats) for i, v in enumerate(votes)], "g int, part int, votes double, seats long")
        got = {r.part: r.out for r in mixing.highest_quotients(parts, ["g"], "part", "votes", "seats", "out").collect()}
        assert got == dict(enumerate(held))


def test_mix(spark, texts):
    rng = random.Random(6)
    many = texts + [_prose(rng, rng.randrange(50, 900)) for _ in range(120)]
    docs = _docs(spark, many)
    rows = mixing.mix_sources(docs).collect()
    size = [len((t or "").split()) for t in many]
    per = defaultdict(int)
    for i, s in enumerate(size):
        per[("b", "a", None, "é")[i % 4]] += s
    left, target, weight = set(per), {}, {"a": 5, "b": 2, "é": 1, None: 5}
    while True:  # share by weight, fix sources above their limit, and share the rest again
        level = (sum(per.values()) - sum(target.values())) / sum(weight[s] for s in left)
        above = [s for s in left if level * weight[s] > 3 * per[s]]
        if not above:
            break
        target |= {s: 3 * per[s] for s in above}
        left -= set(above)
    target |= {s: level * weight[s] for s in left}
    taken = defaultdict(int)
    for r in rows:
        assert r["size"] == size[r.doc_id] and r.source_size == per[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert len(rows) == len(many)
    assert all(taken[s] == pytest.approx(target[s], abs=40) for s in per)
    again = mixing.mix_sources(docs.orderBy(F.desc("doc_id"))).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}
    written = mixing.written_out(mixing.mix_sources(docs)).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in written} == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_urls(spark):
    listed = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.org", "", "block"), ("a.org", "", "allow"), (None, "/", "block")]
    cases = ["http://WWW.Example.NET/en/1?q", "https://example.net/en/xyz#t", "http://b.net", "http://b.net/", "http://x.a.org", "http://ba.org/", "no address", None, "http://c.com/http://b.net/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id int, url string, host string")
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("example.net/en/x", "block"), 2: (None, "allow"), 3: ("net/", "block"), 4: ("a.org", "block"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_a_very_long_host(spark):
    pages = spark.createDataFrame([(0, "http://" + "a." * 500_000 + "net/x"), (1, "http://" + "a" * 1_000_000 + "/x")], "page_id int, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("b.c.net", "/", "allow")], "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).select("page_id", "verdict").collect()} == {0: "block", 1: "allow"}


def _cost(roles):
    """The cheapest repair by trying every role for every turn."""
    best = float("inf")
    for choice in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, before = 0, 0
        for role, new in zip(roles, choice, strict=True):
            cost, before = cost + chat._costs(role)[before][new], new
        best = min(best, cost)
    return best


def test_chats(spark):
    rng, rows, roles = random.Random(8), [], {}
    for conv in range(40):
        roles[conv] = [rng.choice(["system", "user", "assistant", "user", "assistant", None, "bot"]) for _ in range(rng.randrange(1, 7))]
        rows += [(conv, t, r, f"c{conv}t{t}") for t, r in enumerate(roles[conv])]
    turns = spark.createDataFrame([*rows, *rows[:5], (None, None, None, None)], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r.chat for r in chat.format_chats(turns).collect()}
    parts = defaultdict(list)
    for r in chat.format_chats(turns, stretch=2).collect():
        parts[r.conv_id].append((r.stretch is None, r.stretch, r.chat))
    for conv, text in whole.items():
        joined = "".join(p[2] for p in sorted(parts[conv], key=lambda p: p[:2]))
        for chat_text in (text, joined):  # as one piece and in stretches of two turns; equally cheap repairs may differ
            assert re.fullmatch(r"(system )?(user assistant )*(user )?", "".join(f"{r} " for r in re.findall(r"<\|(\w+)\|>", chat_text)))
            if conv is not None:
                assert re.findall(r"c\d+t\d+", chat_text) == [f"c{conv}t{t}" for t in range(len(roles[conv]))]
        if conv is not None:
            steps = [chat._costs(r) for r in roles[conv]]
            found = chat.cheapest(steps)
            assert sum(s[a][b] for s, a, b in zip(steps, [0, *found], found, strict=False)) == _cost(roles[conv])
            halves = chat.combined([chat.combined(steps[:2]), chat.combined(steps[2:])])
            assert halves[0].min() == _cost(roles[conv])


def test_stretches_are_bounded_without_usable_turn_numbers(spark):
    # Made-up turns: no conversation, no turn number, and one number for all.
    rows = [(None, i % 3, "user", f"n{i:03}") for i in range(50)] + [(1, None, "user", f"m{i:03}") for i in range(50)] + [(2, 7, None, f"s{i:03}") for i in range(50)]
    turns = spark.createDataFrame(rows + rows[:60], "conv_id long, turn long, role string, text string")
    got = defaultdict(list)
    for r in sorted(chat.format_chats(turns, stretch=8).collect(), key=lambda r: r.stretch):
        assert r.n_turns <= 8
        got[r.conv_id].append(r)
    for conv, parts in got.items():
        assert [r.stretch for r in parts] == list(range(7))
        texts = [t for _, t in sorted((n or 0, t) for c, n, _, t in rows if c == conv)]
        assert re.findall(r"[nms]\d{3}", "".join(r.chat for r in parts)) == texts
    assert set(got) == {None, 1, 2}


def test_tied_turns_keep_their_order_in_long_conversations(spark):
    """A made-up conversation whose turns share one number and a long beginning, just below and above the limit."""
    rows = [(1, 0, "user", "same words at the start of every single turn " + str(i)) for i in range(9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = ["".join(r.chat for r in chat.format_chats(turns, stretch=n).orderBy("stretch").collect()) for n in (9, 8)]
    assert chats[0] == chats[1]


def test_the_pipeline_drops_what_is_predicted_as_bad(spark, monkeypatch):
    class Fixed:
        def score(self, text):
            return text.cast("double")

    monkeypatch.setattr(corpus_pipeline.queries, "quality_model", lambda spark, root: Fixed())
    docs = spark.createDataFrame([("0.4",), ("0.6",), ("0.7",), ("0.9",)], "text string")
    assert {r["text"] for r in corpus_pipeline.good_quality(spark, docs, "").collect()} == {"0.7", "0.9"}


def test_the_pipeline_s_mix_has_whole_documents(spark):
    rng = random.Random(9)
    texts = [_prose(rng, rng.randrange(50, 400)) for _ in range(200)]
    docs = _docs(spark, texts, ("a", "b", "c")).withColumn("n_chars", F.length("text"))
    assert any(0 < r.part < r["size"] for r in mixing.mix_sources(docs).collect())
    taken, target = defaultdict(int), {}
    for r in corpus_pipeline.mixed(spark, docs, "").collect():
        assert r["text"] == texts[r.doc_id]
        taken[r.source] += r["size"]
        target[r.source] = r.target
    assert all(taken[s] == pytest.approx(target[s], rel=0.1) for s in target)


def test_a_document_too_long_for_its_target_is_cut(spark):
    docs = _docs(spark, [_prose(random.Random(i), 1000) for i in range(2)], ("a", "b")).withColumn("n_chars", F.length("text"))
    rows = corpus_pipeline.mixed(spark, docs, "").collect()
    cut = [r for r in rows if r["text"] and len(r["text"].split()) < r["size"]]
    assert cut and all(r.n_chars == len(r["text"]) for r in rows)
