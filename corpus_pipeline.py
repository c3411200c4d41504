"""Turn a table of documents into training tokens, in five stages.

Each stage takes (spark, docs, root) and returns a table; ``run`` writes it as
Parquet and reads it back for the next stage. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmetrics.llm import bpe, mixing, personal_data, quality_rules, similar_texts
from watchmetrics.llm.queries import vocabulary
from watchmetrics.llm.tables import stored, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are short, repetitive or split oddly by a public vocabulary."""
    return quality_rules.good_texts(docs, vocabulary("piece_bpe_32k.model").read_bytes())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similar_texts.one_of_each_group(spark, docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace addresses, numbers and secrets in the texts by their kinds."""
    return personal_data.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Read small sources up to twice, so that large ones dominate less; no document is lost.

    The rows lie in the order of the mix: pass by pass, each with its blocks shuffled.
    """
    counted = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), F.col("doc_id").alias("id"),
                          mixing.word_count(F.col("text")).alias("tokens"))
    mixed = mixing.mix(counted, "of", "tokens", "id", max_repeats=2.0)
    order = ["mix_pass", "mix_place", "id"]  # with the id, a large block may span partitions
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers, and their number."""
    ids = bpe.encode(F.col("text"), vocabulary("byte_bpe_50k.json").read_text())
    return docs.select("doc_id", "lang", "source", ids.alias("tokens")).withColumn(
        "n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``; the result is the stored last stage."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
