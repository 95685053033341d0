"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A change says how many documents and tokens a key gains or loses: an insert
counts up, a delete counts down, a revised count does both.  Changes are summed
up by key and kept as one folder per batch, so committing a batch again after a
failure replaces it, and totals are the sum of all batches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import encode

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def token_counts(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of every document; null text has no tokens."""
    count = (F.octet_length(encode(F.col("text"), vocabulary)) / 4).cast("long")
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), count.alias("n_tokens"))


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Counts as changes: ``sign`` is 1 for documents that came, -1 for those that went."""
    return counts.select(*KEYS, F.lit(sign).cast("long").alias("n_documents"), (sign * F.col("n_tokens")).alias("n_tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` by those ``after``."""
    return signed(before, -1).unionByName(signed(after, 1))


def _summed(changes: DataFrame) -> DataFrame:
    def total(c: str) -> Column:
        return F.sum(c).alias(c)

    return changes.groupBy(*KEYS).agg(total("n_documents"), total("n_tokens"))


def commit_batch(changes: DataFrame, ledger: str, batch: str) -> None:
    """Add the changes of a batch to the ledger folder; the same batch again replaces itself."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch):
        raise ValueError("a batch name has letters, digits, hyphens and underscores only")
    _summed(changes).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{ledger}/batch={batch}")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """(source, lang, tokenizer, n_documents, n_tokens) over all batches; keys that are back at nothing go."""
    batches = spark.read.schema(TOTALS).option("recursiveFileLookup", "true").parquet(ledger)
    return _summed(batches).filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
