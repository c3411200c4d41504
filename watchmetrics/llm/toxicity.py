"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A sentence's score is a logistic model of the words in it. A document is toxic if
at least one sentence is, so its score joins those of its sentences by noisy-or.
Training sees labels of documents only; the gradient finds the sentences that
explain them. Afterwards the sentences with a score of a half or more can be
pointed out.

Defined cases: a null or empty text has no sentence and scores 0. Repeated rows
get equal scores. A table without labelled texts of both kinds gives the model
that knows no word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Letters of a stem, which related words share.
STEM = 5
#: Labelled documents of each kind that are used for training.
SAMPLE = 2_000
#: A word must occur in so many training documents.
LEAST_DOCS = 5
#: Squared gradient that a weight starts with: words in few documents move slowly.
START = 1e-3


def sentences(text: str) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-cased words of every sentence, with the stems of longer words."""
    found = []
    for m in SENTENCE.finditer(text):
        words = set(WORD.findall(m[0].lower()))
        found.append((m.start(), m.end(), words | {w[:STEM] + "-" for w in words if len(w) > STEM}))
    return found


def training_sample(docs: DataFrame, labels: DataFrame, text_col: str, label_col: str, id_col: str,
                    size: int = SAMPLE) -> list[tuple[str, int]]:
    """At most ``size`` documents of each label, picked by a hash of their id.

    The picked ids go to every task, so that no text is shuffled.
    """
    picked = [labels.filter(F.col(label_col) == label).select(id_col, label_col).orderBy(F.xxhash64(id_col), id_col).limit(size)
              for label in (0, 1)]
    rows = docs.select(id_col, text_col).dropna().join(F.broadcast(picked[0].unionAll(picked[1])), id_col).collect()
    return [(r[text_col], r[label_col]) for r in sorted(rows, key=lambda r: (r[id_col], r[text_col]))]


def train(sample: list[tuple[str, int]], turns: int = 300, rate: float = 1.0, penalty: float = 2e-4) -> tuple[float, dict[str, float]]:
    """Bias and word weights of the sentence model, by gradient ascent on the documents' likelihood.

    The penalty on absolute weights leaves most words at zero, so that harmless
    words beside a single insult do not outweigh it.
    """
    docs = [[words for _, _, words in sentences(text)] for text, _ in sample]
    seen = Counter(w for d in docs for w in set().union(*d))
    code = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= LEAST_DOCS))}
    label = np.array([y for _, y in sample], float)
    if not code or label.min() == label.max():
        return -10.0, {}
    doc_of = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    found = [[code[w] for w in words if w in code] for d in docs for words in d]
    sentence = np.repeat(np.arange(len(found)), [len(f) for f in found])
    word = np.fromiter((w for f in found for w in f), np.int64, len(sentence))
    weights, bias, squares, bias_square = np.zeros(len(code)), -4.0, np.full(len(code), START), 1e-8
    # The rarer label counts more, but by the root of its rarity, since false alarms fall on many clean texts.
    balance = np.sqrt(np.where(label == 1, len(label) / (2 * label.sum()), len(label) / (2 * (1 - label).sum())))
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, weights[word], len(found)), -30, 30)))
        none = np.exp(np.bincount(doc_of, np.log1p(-p + 1e-12), len(docs)))
        pull = balance * np.where(label == 1, none / np.maximum(1 - none, 1e-6), -1.0)
        gradient = pull[doc_of] * p / len(docs)
        step = np.bincount(word, gradient[sentence], len(code))
        squares += step ** 2
        weights += rate * step / np.sqrt(squares)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty / np.sqrt(squares), 0.0)
        bias_square += gradient.sum() ** 2
        bias += rate * gradient.sum() / np.sqrt(bias_square)
    return float(bias), {w: float(weights[i]) for w, i in code.items() if abs(weights[i]) > 0.01}


def score(text: Column, model: tuple[float, dict[str, float]]) -> Column:
    """Every text's score and its offending sentences as start:end in code points, joined by commas."""
    fields = [pa.field("score", pa.float64()), pa.field("sentences", pa.string())]
    bias, weights = model

    @F.arrow_udf("struct<score:double,sentences:string>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def one(text: str) -> tuple[float, str]:
            none, found = 0.0, []
            for start, end, words in sentences(text):
                odds = bias + sum(weights[w] for w in words & weights.keys())
                none -= np.logaddexp(0.0, odds)
                if odds >= 0:
                    found.append(f"{start}:{end}")
            return float(-np.expm1(none)), ",".join(found)

        for batch in batches:
            rows = [one(t.as_py() or "") for t in batch]
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(fields)], fields=fields)

    return scored(text)
