"""From collected documents to a training mix, in stages that each keep whole documents.

Each stage takes ``(spark, docs, data_root)`` and returns what it keeps. ``run`` writes
the result of every stage to the cluster's shared folder and reads it for the next one,
so that a lost executor costs one stage at most. Documents with a null or empty text are
rejected by the quality rules at the latest; repeated rows are near copies like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm import contamination, mixing, queries, rules, similarity
from snaplog.session import job_dir
from snaplog.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return docs.where(queries.quality_model(spark, root).score(F.col("text")) >= queries.LEAST_QUALITY)


def within_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that satisfy the quality rules."""
    return rules.apply_rules(docs.withColumn("_row", F.struct(*docs.columns)), lang="lang").where("kept").select("_row.*")


def different(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return similarity.without_copies(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_leaks(docs, read_table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: a row for each time that a document is taken."""
    return mixing.written_out(mixing.whole_documents(mixing.mix_sources(docs)))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near copies", different),
    ("benchmark decontamination", uncontaminated),
    ("source mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
