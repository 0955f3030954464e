"""The jobs over a folder of tables, with nulls, empty texts and repeated rows. All rows are made up."""

from __future__ import annotations

import os
import random
from zlib import crc32

import pytest

import corpus_pipeline
from snaplog.llm import queries

WORDS = "the house of a garden and this other weather was never in that old street with many people who talk about books".split()
GERMAN = "das haus und der garten mit diesem wetter war niemals in einer alten straße von leuten die über bücher reden".split()
ODD = [None, "", " \n", "½ 12 %"]


def sentence(rng, words, n):
    return " ".join(rng.choices(words, k=n)).capitalize() + f" {rng.randrange(10**6)}."


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    docs = []
    for i in range(240):
        words = GERMAN if i % 3 == 0 else WORDS
        good = i % 4 != 1
        text = "\n".join(sentence(rng, words, 12) for _ in range(12)) if good else " ".join(f"{rng.choice('xyz')}{rng.randrange(99)}$$" for _ in range(90))
        docs.append((i, text, "de" if i % 3 == 0 else "en", f"s{i % 4}", len(text), i))
    docs += [(240 + i, t, None, None, None, 0) for i, t in enumerate(ODD)]
    docs += [docs[0], docs[0], (300, docs[2][1], "en", "s1", 5, 1)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, score long"),
        "labels": ([(i, int(i % 4 != 1), 0) for i in range(240)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, docs[6][1].split("\n")[3]), (2, None)], "item_id long, text string"),
        "pages": ([(i, u, h) for i, (u, h) in enumerate([
            ("http://a.b.net/x", "<p>" + sentence(rng, WORDS, 20)), ("http://example.net/en/1", None), ("http://www.example.com/de/", ""), ("http://x.org/fr/", "<nav>x</nav>"), (None, "&")])],
            "page_id long, url string, html string"),
        "conversations": ([(1, 0, "user", "Hello."), (1, 1, None, "Hi."), (1, 1, None, "Hi."), (None, None, None, None)], "conv_id long, turn long, role string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_folds_and_scores(spark, root):
    scores = queries.quality_scores(spark, root).collect()
    assert len(scores) == 247
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scores)
    held_out = [r for r in scores if r.held_out and r.doc_id < 240]
    assert sum(r.predicted == (r.doc_id % 4 != 1) for r in held_out) > 0.9 * len(held_out)
    languages = queries.document_languages(spark, root).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in languages)
    assert {r.lang_pred for r in languages if 240 <= r.doc_id < 244} == {"und"}
    prose = [r for r in languages if r.held_out and r.doc_id < 240 and r.doc_id % 4 != 1]
    assert all(r.lang_pred == ("de" if r.doc_id % 3 == 0 else "en") for r in prose)


def test_one_row_for_each_row(spark, root):
    for query, n in ((queries.quality_rules, 247), (queries.source_mix, 247), (queries.similar_documents, 247), (queries.page_texts, 5)):
        assert query(spark, root).count() == n
    classes = {r.doc_id: r.class_id for r in queries.similar_documents(spark, root).collect()}
    assert classes[300] == 2 and classes[0] == 0
    assert [(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, root).collect()] == [(6, 1)]
    assert {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, root).collect()} == {
        0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("example.com/de/", "block"), 3: ("org/fr/", "allow"), 4: (None, "allow")}
    assert {r.conv_id: r.n_turns for r in queries.formatted_chats(spark, root).collect()} == {1: 2, None: 1}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_limit(spark, root):
    rows = queries.token_counts(spark, root).collect()
    assert len(rows) == 247 and all(r.over_limit == (r.n_tokens > 512) for r in rows)


def test_the_whole_pipeline(spark, root):
    columns = spark.read.parquet(f"{root}/documents.parquet").columns
    kept = corpus_pipeline.run(spark, root)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns[: len(columns)] == columns
    good = {i for i in range(240) if i % 4 != 1} - {6}
    assert set(ids) - good == set()
    # The mix takes all of the source with the largest weight, and less of the others.
    assert {i for i in good if i % 4 == 0} - set(ids) == set()
