"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters, most frequent
first; a mark stands for the edge of a word. A text gets the language whose
profile is nearest to its own: the sum, over the text's n-grams, of how many
places each lies from its place in the language's profile. An n-gram that the
profile lacks counts as the full length of a profile.

Defined cases: a null text or one without a letter is ``und`` with score 0. Equal
distances go to the language that sorts first. Texts without a language teach
nothing. Without any profile every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams of a profile.
PLACES = 400
UNKNOWN = "und"
#: Characters that are counted together while learning.
BLOCK = 1_000_000


@cache
def letters() -> np.ndarray:
    """For every code point, itself if it is a letter and 0 otherwise."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams within words, from one to three characters, edges included."""
    codes = letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.concatenate([codes[codes > 0], pairs[pairs > 0], triples[(codes[1:-1] > 0)]])


def counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and their summed counts."""
    if counts is None:
        return np.unique(codes, return_counts=True)
    distinct, at = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def learn_profiles(docs: DataFrame, text_col: str, language_col: str) -> dict[str, np.ndarray]:
    """The profile of every language, from the n-gram counts of all rows with a language.

    Each task sends one count per language and n-gram; the driver gets PLACES rows per language.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def settle(language: str) -> None:
            new = counted(ngrams(" ".join(waiting.pop(language))))
            old = known.get(language)
            known[language] = counted(*map(np.concatenate, zip(old, new))) if old else new

        for batch in batches:
            for text, language in zip(batch.column(0), batch.column(1).to_pylist()):
                block = waiting.setdefault(language, [])
                block.append(text.as_py())
                if sum(map(len, block[-50:])) > BLOCK or len(block) >= 300:
                    settle(language)
        for language in list(waiting):
            settle(language)
        for language, (codes, n) in known.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes), pa.array(n)],
                                             ["language", "code", "n"])

    known = docs.select(F.col(text_col), F.col(language_col)).dropna()
    totals = (known.mapInArrow(counts, "language string, code long, n long")
              .groupBy("language", "code").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "code"))
    profiles: dict[str, list] = {}
    for r in totals.withColumn("place", place).filter(F.col("place") <= PLACES).orderBy("language", "place").collect():
        profiles.setdefault(r["language"], []).append(r["code"])
    return {language: np.array(codes) for language, codes in profiles.items()}


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The nearest language of every text, and a score: 1 for equal profiles, 0 for no common n-gram."""
    fields = [pa.field("lang_pred", pa.string()), pa.field("score", pa.float64())]
    names = sorted(profiles)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        every = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        places = np.full((len(names), len(every)), -1)
        for i, name in enumerate(names):
            places[i, np.searchsorted(every, profiles[name])] = np.arange(len(profiles[name]))

        def one(text: str | None) -> tuple[str, float]:
            codes, n = counted(ngrams(text or ""))
            if not len(codes) or not names:
                return UNKNOWN, 0.0
            top = codes[np.lexsort((codes, -n))[:PLACES]]
            at = np.minimum(np.searchsorted(every, top), len(every) - 1)
            theirs = np.where(every[at] == top, places[:, at], -1)
            away = np.where(theirs < 0, PLACES, np.abs(theirs - np.arange(len(top)))).sum(1)
            best = int(away.argmin())
            return names[best], float(1 - away[best] / (PLACES * len(top)))

        for batch in batches:
            rows = [one(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(fields)], fields=fields)

    return nearest(text)
