"""Jobs over a folder of document, page and conversation tables, each ``(spark, data_root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import chat, contamination, html, mixing, rules, similarity, tokens, urls
from .languages import LanguageModel
from .quality import QualityModel

#: Addresses to keep out and their exceptions: host, path, verdict.
LISTED_URLS = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Rows in one batch for a Python function; texts can be long.
BATCH_ROWS = 1000
#: Score from which a document counts as good.
LEAST_QUALITY = 0.7
#: Token limit of a training sequence.
TOKEN_LIMIT = 512


def read_texts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table whose texts go to Python functions, in batches that stay small with long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return read_table(spark, root, name)


def _fold(doc_id: str, folds: int):
    return F.crc32(F.col(doc_id).cast("string")) % folds


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they have."""
    return contamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "passes", "part")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts over each document and the verdict of the quality rules."""
    return rules.apply_rules(read_table(spark, root, "documents"), lang="lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which listed entry."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in LISTED_URLS])
    listed = spark.range(1).select(F.inline(rows))
    return urls.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), listed).select("page_id", "host", "path", "rule", "verdict")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    counted = tokens.token_count(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_texts(spark, root, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), counted.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return read_texts(spark, root, "pages").select("page_id", "url", html.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def quality_model(spark: SparkSession, root: str) -> QualityModel:
    """Learnt from the labelled documents outside the fold that is held out for tests."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).where(_fold("doc_id", 4) != 2)
    return QualityModel.learn(read_texts(spark, root, "documents"), labels)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labelled ones."""
    docs, held_out = read_texts(spark, root, "documents"), _fold("doc_id", 4) == 2
    model = quality_model(spark, root)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from four fifths of those that name theirs."""
    docs, held_out = read_texts(spark, root, "documents"), _fold("doc_id", 5) == 0
    model = LanguageModel.learn(docs.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.predict(F.col("text")).alias("_p")).select(
        "doc_id", "held_out", F.col("_p.lang").alias("lang_pred"), F.col("_p.score").alias("score"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents it is linked to."""
    return similarity.similar_documents(read_texts(spark, root, "documents"))


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation with legal turns, as text to train on."""
    return chat.format_chats(read_table(spark, root, "conversations"))
