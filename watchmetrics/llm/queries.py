"""Ready-to-run queries over a folder of text tables: each reads whole tables and returns its full result.

Vocabulary files of public tokenizers are read from ``tokenizer_dir``, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmetrics.llm import (bpe, languages, licenses, mixing, nearest_vectors, personal_data, quality_rules, repeated_lines,
                              similar_texts, site_quality, token_alignment, toxicity, whitening)
from watchmetrics.llm.tables import stored, table


def vocabulary(name: str, tokenizer_dir: str | None = None) -> Path:
    """The path of a tokenizer's vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the CRC of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of byte-pair tokens, and digests of the ids and of the text decoded from them."""
    text = vocabulary("byte_bpe_50k.json", tokenizer_dir).read_text()
    return table(spark, root, "documents").select(
        "doc_id", bpe.round_trip(F.col("text"), text).alias("r")).select("doc_id", "r.*")


def text_quality_rules(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: counts of words, symbols and repetition, tokenizer fertility, and whether it is kept."""
    model = vocabulary("piece_bpe_32k.model", tokenizer_dir).read_bytes()
    measured = stored(table(spark, root, "documents").select(
        "doc_id", "lang", "source", quality_rules.text_measures(F.col("text"), model).alias("m")), "text-measures")
    bands = quality_rules.fertility_bands(measured, "m", "lang", "source")
    return quality_rules.judge(measured, bands, "m", "lang").select(
        "doc_id", *[F.col(f"m.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "m.chars_per_token", "m.byte_share", "m.entropy")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its set of 4-word shingles and its component among documents that overlap by 85 %."""
    return similar_texts.near_duplicate_components(spark, table(spark, root, "documents"), words=4, percent=85)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of addresses and numbers found by pattern, and all spans of personal data."""
    found = stored(personal_data.find_spans(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "spans"), "personal-spans")
    base = F.filter("spans", lambda s: s["kind_order"] < len(personal_data.PATTERNS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return personal_data.decide(found, personal_data.train(found)).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.PATTERNS],
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def language_of_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out from learning, its language by n-gram profiles, and a score."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    profiles = languages.learn_profiles(docs.filter(~held_out), "text", "lang")
    return docs.select("doc_id", held_out.alias("held_out"), languages.identify(F.col("text"), profiles).alias("r")).select(
        "doc_id", "held_out", "r.*")


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out from training, its toxicity, and the sentences that cause it."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.train(toxicity.training_sample(docs, labels.filter(~held_out), "text", "toxic", "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("r"))
    return scored.select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.sentences")


def site_quality_of_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability that it is good, from its text, its source and its source's section in its language."""
    docs = table(spark, root, "documents").select("doc_id", "source", "lang", site_quality.text_bands(F.col("text")).alias("bands"))
    labels = table(spark, root, "labels").select("doc_id", "quality")
    banded = stored(docs.join(labels, "doc_id", "left"), "text-bands")
    return site_quality.site_posteriors(banded, "bands", "quality", "source", "lang").select(
        "doc_id", "text_odds", "site_rate", "section_rate", "probability", (F.col("probability") >= 0.5).alias("kept"))


def license_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licences whose complete text or notice it holds, and whether it is nothing else."""
    docs = table(spark, root, "documents")
    found = licenses.scan(docs, licenses.common_licenses(spark))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce(F.array_join("licenses", ","), F.lit("")).alias("licenses"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every reading of a document in a mix that reads small sources up to twice: pass, block and place."""
    docs = stored(table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("n_tokens")), "source-tokens")
    return mixing.mix(docs, "source", "n_tokens", "doc_id", max_repeats=2.0)


def nearest_vectors_of_sample(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings")
    return nearest_vectors.search(vectors, vectors.filter("vec_id % 20 = 0"), "vec_id", "embedding", 20)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's first 16 whitened coordinates, with the share of the variance that each explains."""
    return whitening.whiten(table(spark, root, "embeddings"), "vec_id", "embedding", components=16)


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the groups in which a byte-level and a sentencepiece tokenizer cut it alike, and how well their ids translate."""
    ranks, model = (vocabulary(name, tokenizer_dir).read_bytes() for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.align_documents(table(spark, root, "documents").select("doc_id", "text"), ranks, model)


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many it loses because three or more documents have them, and a digest of the rest."""
    kept = repeated_lines.without_repeated_lines(table(spark, root, "documents").select("doc_id", "text"), min_chars=20, min_documents=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
