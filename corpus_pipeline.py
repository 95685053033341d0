"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, root) and returns the documents for the next
one; the last returns token ids.  ``run`` applies them to the ``documents``
table under ``root`` and writes what each returns to the shared checkpoint
folder, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import bpe, decontaminate, line_dedup, near_dedup, quality
from starloom.session import work_dir
from starloom.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs, quality.default_model())


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that repeat others."""
    return line_dedup.drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' columns and their packed token ids."""
    return bpe.tokenize(docs, bpe.default_vocabulary())


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("decontamination", drop_leaks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, root, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
