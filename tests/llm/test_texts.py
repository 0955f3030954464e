"""Operators on single texts against plain restatements; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snaplog.llm import quality, rules
from snaplog.llm.compression import example_bytes
from snaplog.llm.html import extract
from snaplog.llm.languages import LanguageModel
from snaplog.llm.quality import QualityModel
from snaplog.llm.tokens import token_count

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t", "a", "a b c a b c", "x\n\nx\nx ", "é ü ö #&% | <b>", "one two three " * 40, "the end\r\nthe end"]


def _texts(n=60):
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", "is", "a", "word", "line\n", "$$$", "x|y", "Über", "naïve\n", "text."]
    return ODD + [" ".join(rng.choices(vocabulary, k=rng.randint(1, 300))) for _ in range(n)]


def _counts(text):
    words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    for r in rules.apply_rules(docs).collect():
        n = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert r.kept == (not r.base_failed and not r.failed_rules)
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_prose_passes_the_rules(spark):
    subjects, verbs, places = "dogs cats birds children sailors".split(), "watch follow greet ignore".split(), "harbour forest market station".split()
    prose = " ".join(f"The {s} {v} the boats in the {p}." for s in subjects for v in verbs for p in places[:1])
    symbols = " ".join(f"w{i}%%%" for i in range(80))
    docs = spark.createDataFrame([(1, prose), (2, symbols)], "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.failed_rules) for r in rules.apply_rules(docs).collect() if r.doc_id == 2}[2] == (False, ["symbols", "stop_words"])
    assert rules.apply_rules(docs, max_repeat_percent=100).where("kept").select("doc_id").collect()[0][0] == 1


def test_function_words_matter_in_listed_languages_only(spark):
    text = " ".join(f"gatto{i} cane{i * 7} finestra{i * 3}" for i in range(40))
    docs = spark.createDataFrame([("en", text), ("it", text), (None, text)], "lang string, text string")
    assert {r.lang: r.failed_rules for r in rules.apply_rules(docs, lang="lang").collect()} == {"en": ["stop_words"], "it": [], None: ["stop_words"]}


def test_token_counts_are_the_library_s(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = _texts(20) + ["a<|endoftext|>  b<|endoftext|>", "don't we'll  \n\n x", "日本語 text 한국어 🙂", "\x1c\x85 a", "՘a ࢏"]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x370, 0xD7FF), 32, 32])) for _ in range(60)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in docs.select("i", token_count(F.col("text"), path).alias("n")).collect():
        assert r.n == len(library.encode(texts[r.i] or "", add_special_tokens=False)), texts[r.i]


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><a href=/>Home</a> <a href=/x>More of this</a></nav><div class="cookie-notice">We use cookies in the page and on it.</div>
<article><h1>A &amp; B</h1><p>The cat sat on the mat
 and looked at the  dog in the garden of the house.<p>Short.<br>Line<ul><li>One</ul></article>
<section id="comments"><p>The first comment is on the article and it is as long as the text of the article.</section>
<footer>&copy; Site</footer>"""


def test_page_text():
    assert extract(PAGE) == "A & B\nThe cat sat on the mat and looked at the dog in the garden of the house.\nShort. Line\nOne"
    assert extract(None) == extract("") == extract("<nav>x</nav>") == ""


@pytest.mark.parametrize("wrapper", [
    '<div class="has-sidebar">', '<div class="no-sidebar">', '<div class="content-sidebar-wrap">', '<form action="/">', '<form><div id="banner-page"><div class="has-sidebar">'])
@pytest.mark.parametrize("element", ["article", 'article class="post comments-open"', "main", 'main class="has-sidebar"', "div", 'article><div class="share-wrap"'])
def test_wrappers_with_telling_names_keep_the_text(wrapper, element):
    text = "The cat sat on the mat and looked at the dog in the garden of the house."
    comment = "<p>The first comment is on the cat and on the dog of the house.</p>"
    page = f"""<body>{wrapper}<nav><a href=/>Home</a></nav><{element}><p>{text}</p><p>{text}</p></{element.split()[0].split(">")[0]}>
        <div class="sidebar"><p>This is a note on the side and it is not of the text.</p></div>
        <section id="comments"><article class="comment-body">{comment}</article></section>"""
    assert extract(page) == f"{text}\n{text}"


def test_comments_are_no_article():
    text = "<p>The cat sat on the mat and looked at the dog in the garden of the house.</p>"
    comments = '<div id="comments">' + '<article class="comment-body"><p>It is the best of all the cats that I saw in the town.</p></article>' * 3 + "</div>"
    assert extract(f'<div class="has-sidebar"><article>{text}</article>{comments}</div>').count("\n") == 0
    assert extract(f"<div>{text * 3}</div>{comments}").count("\n") == 2
    assert extract('<div class="has-sidebar"><article><p>Short news.</p></article></div>') == "Short news."
    assert extract(f'<div class="ad">{text}</div><article><p>Short news.</p></article>') == extract("<article><p>Short news.</p></article>")


ENGLISH = "The cat sat on the mat and looked at the dog in the garden of the house."
ITALIAN = "Il gatto siede sul tappeto e guarda il cane che dorme vicino alla finestra della cucina mentre fuori piove."
CHINESE = "北京今天天气晴朗，市民纷纷走出家门，到公园里散步、锻炼身体，享受难得的好天气。"


@pytest.mark.parametrize("text", [ITALIAN, CHINESE])
def test_languages_without_function_words_keep_their_text(text):
    assert extract(f"<nav><a href=/>Home</a></nav><div><a href=/>Home</a></div><div>{text}</div><div>{text}</div>") == f"{text}\n{text}"


def test_links_in_an_article_and_implied_ends():
    link = "<p><a href=x>The report of the committee</a> is out."
    assert extract(f"<article><p>{ENGLISH}{link}<p>{ENGLISH}</article>").split("\n")[1] == "The report of the committee is out."
    assert extract(f"<p class=ad>Buy shoes now<p>{ENGLISH}<p>{ENGLISH}") == f"{ENGLISH}\n{ENGLISH}"
    assert extract(f"<html><head><title>T<title></title><body><ul><li class=ad>Buy<li>{ENGLISH}</ul>") == ENGLISH
    assert extract(f"<table><tr><td class=ad>Buy<table><tr><td>now</table><td>{ENGLISH}</table>") == ENGLISH


@pytest.mark.parametrize("broken", ["<a ", "<!--", '<a x="', "<li><div>", "</p ", "<", "<script>", "<a = ", "&"])
def test_broken_pages_take_linear_time(broken):
    start = time.process_time()
    extract(f"<p>{ENGLISH}</p>" + broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 10


def test_short_blocks_follow_their_neighbours():
    long = "<p>It was the best of days in the town and all of the people were out on the streets.</p>"
    links = "<p><a href=/>one link</a> <a href=/>two links</a></p>"
    assert extract(f"<body>{links}<p>Ad</p>{links}{long}<h2>Title</h2>{long}") .count("\n") == 2
    assert "Ad" not in extract(f"<body>{links}<p>Ad</p>{links}{long}<h2>Title</h2>{long}")


def _sentences(words, seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words.split(), k=rng.randint(8, 60))) for _ in range(n)]


def test_languages(spark):
    english, german = "the house and garden with this there other weather never", "das haus und der garten mit diesem wetter niemals andere nicht"
    rows = [(i, t, "en") for i, t in enumerate(_sentences(english, 1, 80))] + [(100 + i, t, "de") for i, t in enumerate(_sentences(german, 2, 80))]
    rows += [(500, None, "en"), (501, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel.learn(docs)
    held = _sentences(english, 3, 30) + _sentences(german, 4, 30) + [None, "", "12 %", "½ ② 10²"]
    got = spark.createDataFrame(list(enumerate(held)), "i int, text string").select("i", model.predict(F.col("text")).alias("p")).orderBy("i").collect()
    assert [r.p.lang for r in got] == ["en"] * 30 + ["de"] * 30 + ["und"] * 4
    assert all(0 <= r.p.score <= 1 for r in got)
    assert LanguageModel.learn(docs.limit(0)).contents == {}


def test_quality(spark):
    good, bad = _sentences("a quiet morning by the river where the boats lie still", 1, 120), _sentences("BUY!! $$$ CLICK>> FREE%%% WIN### NOW***", 2, 120)
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)] + [(999, 1), (3, None)], "doc_id long, label int")
    model = QualityModel.learn(docs, labels)
    held = _sentences("a quiet morning by the river where the boats lie still", 3, 30) + _sentences("BUY!! $$$ CLICK>> FREE%%% WIN### NOW***", 4, 30)
    got = spark.createDataFrame([*enumerate(held), (60, None), (61, "")], "i int, text string").select("i", model.score(F.col("text")).alias("s")).orderBy("i").collect()
    assert sum((r.s >= 0.5) == (r.i < 30) for r in got[:60]) >= 57
    assert all(0 <= r.s <= 1 for r in got)
    assert 0 <= QualityModel.learn(docs, labels.limit(0)).intercept <= 0.01


def test_calibration_uses_other_texts_than_the_dictionaries(spark, monkeypatch):
    samples = []

    def sampled(*args):
        samples.append(quality.labelled_sample.sample(*args))
        return samples[-1]

    sampled.sample = quality.labelled_sample
    monkeypatch.setattr(quality, "labelled_sample", sampled)
    docs = spark.createDataFrame(list(enumerate(_sentences("a quiet morning by the river", 1, 120))), "doc_id long, text string")
    QualityModel.learn(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")))
    learnt, calibrated = ({r["text"] for r in s.collect()} for s in samples)
    assert learnt and calibrated and not learnt & calibrated


def test_examples_come_from_anywhere_in_a_text(spark):
    sample = spark.createDataFrame([(1, i, "a" * 500 + "b" * 500) for i in range(40)] + [(0, 1, "short")], "label int, hash long, text string")
    examples = example_bytes(sample, 100)
    passages = examples[1].decode().split("\n")
    assert {len(p) for p in passages} == {100} and {p[0] for p in passages} == {"a", "b"}
    assert examples[0] == b"short"
