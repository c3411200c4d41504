"""Quality rules on words, repetition and tokenizer fertility.

Two kinds of rules decide whether a text is kept. The base rules reject texts
with too few words or with too many words inside repeated passages. The
fertility rules compare how a public vocabulary splits the text (characters per
token, share of byte-fallback tokens, entropy of the tokens) with texts of the
same language and a similar length: a text far outside the middle half of its
group is rejected. Each source has one vote on where that middle half lies, so a
source full of alike junk does not move it.

Defined cases: a null or empty text has no words, all measures 0, and fails the
base rules. Texts of an unknown language form one group. Repeated rows are
judged alike and all returned. Other columns of the input never matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmetrics.llm.tables import stored
from watchmetrics.sources.storage import stage

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
#: Distinct words whose tokens a task remembers; beyond it the memory starts anew.
CACHED_WORDS = 100_000
#: How many half interquartile ranges a measure may lie below and above its group's median.
BELOW, ABOVE = 4.0, 9.0
#: Sources are dealt to so many votes; a vote needs so many texts, and a group so many votes.
VOTES, VOTE_TEXTS, GROUP_VOTES = 256, 3, 3
#: Texts of a group that is judged by all its texts together, where a language has too few sources to vote.
GROUP_TEXTS = 20
#: Doublings of length that bands are given for.
LENGTHS = 40
#: Least half interquartile ranges, so that a group of equal texts does not reject its neighbours.
LEAST_SPREAD = {"entropy": 0.05, "chars_per_token": 0.02, "byte_share": 0.01}

MEASURES = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("n_tokens", pa.int64()), ("byte_share", pa.float64()),
    ("chars_per_token", pa.float64()), ("entropy", pa.float64()),
])
MEASURES_DDL = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
                "n_tokens:long,byte_share:double,chars_per_token:double,entropy:double>")

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = codes[:n] * _MULTIPLIERS[0]
    for k in range(1, window):
        runs += codes[k:k + n] * _MULTIPLIERS[k]
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window:] -= repeated
    return int((np.cumsum(edges)[:-1] > 0).sum())


class WordPieces(dict):
    """The token ids of a word as packed 16-bit integers, remembered per word."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.model.encode(word.decode()), np.uint16).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


def measure(text: str | None, pieces: WordPieces) -> tuple:
    """The measures of one whole text, in the order of ``MEASURES``."""
    if not text:
        return (0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0)
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    ids = np.frombuffer(b"".join(map(pieces.__getitem__, words)), np.uint16)
    counts = np.bincount(ids, minlength=len(pieces.is_byte))
    share = counts[counts > 0] / max(len(ids), 1)
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(ids), float(counts[pieces.is_byte].sum() / max(len(ids), 1)), chars / max(len(ids), 1),
            float(-(share * np.log2(share)).sum()) + 0.0)


def text_measures(text: Column, model: bytes) -> Column:
    """The measures of every text as one struct column; ``model`` is a sentencepiece model's content."""

    @F.arrow_udf(MEASURES_DDL)
    def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = WordPieces(model)
        for batch in batches:
            rows = []
            for value in batch:
                rows.append(measure(value.as_py(), pieces))
                if len(pieces) > CACHED_WORDS:
                    pieces.clear()
            columns = zip(*rows) if rows else [[] for _ in MEASURES]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MEASURES)],
                                             fields=list(MEASURES))

    return measures.asNondeterministic()(text)  # else a filter on the measures would compute them again


def base_failed(m: Column) -> Column:
    """Whether a text has too few words or too many in repeated runs."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def fertility_bands(measured: DataFrame, measures: str, language: str, source: str) -> DataFrame:
    """Accepted ranges per language and doubling of length, from all texts that pass the base rules.

    One row per group, with a low and a high bound for each of the three measures.
    The quartiles of a group are the medians of its sources' quartiles. A length with
    too few sources takes the band of the nearest length of its language that has
    enough; a language without any such length, that of all its texts of a length.
    Bounds widen smoothly for groups of few texts.
    """
    m = F.col(measures)
    votes = (measured.filter(~base_failed(m))
             .select(F.coalesce(F.col(language), F.lit("und")).alias("band_language"), F.floor(F.log2(m["n_words"])).alias("of_length"),
                     F.explode(F.array(F.pmod(F.xxhash64(source), F.lit(VOTES)), F.lit(-1).cast("long"))).alias("vote"),
                     *[m[c].alias(c) for c in LEAST_SPREAD])
             .groupBy("band_language", "of_length", "vote")
             .agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in LEAST_SPREAD]))
    together = F.col("vote") < 0
    groups = (votes.filter(together | (F.col("n") >= VOTE_TEXTS)).groupBy("band_language", "of_length", together.alias("together"))
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("votes"),
                   *[F.array(*[F.median(F.col(c)[k]) for k in range(3)]).alias(c) for c in LEAST_SPREAD])
              .filter(F.col("together") | (F.col("votes") >= GROUP_VOTES)))
    away = F.col("band_length") - F.col("of_length")
    preferred = F.struct("together", F.col("together") & (F.col("n") < GROUP_TEXTS), F.abs(away), "of_length")
    nearest = (groups.withColumn("band_length", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LENGTHS).cast("long"))))
               .groupBy("band_language", "band_length").agg(F.min_by(F.struct("of_length", "n", *LEAST_SPREAD), preferred).alias("g"))
               .select("band_language", "band_length", "g.*"))
    slack = 1 + 3 / F.sqrt("n")
    bounds = []
    for c, least in LEAST_SPREAD.items():
        spread = F.greatest((F.col(c)[2] - F.col(c)[0]) / 2, F.lit(least)) * slack
        # Twice the text has at most one bit more entropy.
        shorter, longer = (F.greatest(-away, F.lit(0)), F.greatest(away, F.lit(0))) if c == "entropy" else (F.lit(0), F.lit(0))
        bounds += [(F.col(c)[1] - BELOW * spread - shorter).alias(f"{c}_low"), (F.col(c)[1] + ABOVE * spread + longer).alias(f"{c}_high")]
    return nearest.select("band_language", "band_length", *bounds)


def judge(measured: DataFrame, bands: DataFrame, measures: str, language: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to texts whose measures are in the struct column ``measures``.

    ``bands`` has one row per language and doubling of length, at most about 40 per
    language, and goes to every task.
    """
    m = F.col(measures)
    within = [m[c].between(F.col(f"{c}_low"), F.col(f"{c}_high")) for c in LEAST_SPREAD]
    inside = within[0] & within[1] & within[2]
    return (measured.join(F.broadcast(bands), (F.coalesce(F.col(language), F.lit("und")) == F.col("band_language"))
                          & (F.floor(F.log2(m["n_words"])) == F.col("band_length")), "left")
            .withColumns({"base_failed": base_failed(m), "kept": ~base_failed(m) & F.coalesce(inside, F.lit(False))})
            .drop(*bands.columns))


def good_texts(docs: DataFrame, model: bytes, text_col: str = "text", language_col: str = "lang",
               source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns.

    Texts are measured once: those that pass the base rules are stored beside their
    measures, since measuring them again for the verdict takes far longer than reading.
    """
    measured = docs.select(F.struct("*").alias("row"), F.col(language_col).alias("language"), F.col(source_col).alias("of"),
                           text_measures(F.col(text_col), model).alias("measures"))
    measured = stored(measured.filter(~base_failed(F.col("measures"))), "measured-texts")
    bands = stage(fertility_bands(measured, "measures", "language", "of"))
    return judge(measured, bands, "measures", "language").filter("kept").select("row.*")
