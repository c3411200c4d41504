"""Mix sources to target weights: temperature, then passes over blocks in shuffled order.

A source's weight is its share of all tokens to the power of an exponent between
0 (all sources equal) and 1 (as they are), or beyond 1 to favour large sources. Bisection finds the exponent that
meets a target entropy of the weights, or that repeats no source more often than
a limit while the source with the largest share is read once. The weights become
whole passes over a source and one pass over a part of it: documents lie in
blocks of a bounded size, each pass shuffles the blocks, and the last pass ends
where the source's budget ends.

Defined cases: null texts have no tokens and are read in whole passes only; a null
source is a source of its own; repeated rows count each. An empty table stays
empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a block.
BLOCK_TOKENS = 1_000_000
#: The largest exponent.
MOST = 64.0


def word_count(text: Column) -> Column:
    """Runs of characters without white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def weights(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Normalised weights of sources at an exponent; sources without tokens weigh nothing."""
    largest = max(tokens.values(), default=0)
    raised = {s: (n / largest) ** exponent if n else 0.0 for s, n in tokens.items()}
    total = sum(raised.values()) or 1.0
    return {s: w / total for s, w in raised.items()}


def entropy(of: dict[str | None, float]) -> float:
    return -sum(w * math.log2(w) for w in of.values() if w)


def repeats(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Passes over each source when the source that is read least is read once."""
    rates = {s: w / tokens[s] for s, w in weights(tokens, exponent).items() if w}
    least = min(rates.values(), default=1.0)
    return {s: rates.get(s, least) / least for s in tokens}


def bisect(low: float, high: float, too_low: Callable[[float], bool]) -> float:
    """The least value up to ``high`` that is not too low."""
    if not too_low(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_low(middle) else (low, middle)
    return high


def find_exponent(tokens: dict[str | None, int], target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The least exponent within both limits; entropy falls as it rises, and repeats fall as it rises to 1.

    An entropy below that of the sources as they are needs an exponent beyond 1, where
    large sources repeat. There the limit on repeats comes first. An entropy that even the
    largest sources exceed (they may be equal) gets the exponent MOST.
    """
    if target_entropy is None and max_repeats is None:
        return 1.0
    flat = lambda exponent: target_entropy is not None and entropy(weights(tokens, exponent)) > target_entropy
    repeated = lambda exponent: max_repeats is not None and max(repeats(tokens, exponent).values(), default=1.0) > max_repeats
    if not flat(1.0):
        return bisect(0.0, 1.0, lambda exponent: flat(exponent) or repeated(exponent))
    wanted = bisect(1.0, MOST, flat)
    return -bisect(-wanted, -1.0, lambda exponent: repeated(-exponent))


def mix(docs: DataFrame, source_col: str, tokens_col: str, id_col: str, target_entropy: float | None = None,
        max_repeats: float | None = 2.0, block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """Every reading of a document: its columns with ``mix_pass`` from 0, ``mix_block`` and ``mix_place``.

    Sorted by pass and place, the rows are the mixed corpus. ``docs`` is read three times
    and should be a stored table; the driver gets one row per source.
    """
    source = F.col(source_col)
    sizes = {r[0]: r[1] or 0 for r in docs.groupBy(source).agg(F.sum(tokens_col)).collect()}
    times = repeats(sizes, find_exponent(sizes, target_entropy, max_repeats))
    spark = docs.sparkSession
    plan = F.broadcast(spark.createDataFrame(
        [(s, times[s], 1 + sizes[s] // block_tokens) for s in sizes], "mix_source string, mix_times double, mix_blocks long"))
    same = source.cast("string").eqNullSafe(F.col("mix_source"))
    dealt = (docs.join(plan, same).withColumn("mix_block", F.pmod(F.xxhash64(F.lit(seed), id_col), "mix_blocks")))
    # Blocks of the part pass in shuffled order, each with the tokens before it.
    shuffled = Window.partitionBy("mix_source").orderBy(F.xxhash64(F.lit(seed + 1), "mix_block"), "mix_block")
    total = F.sum("tokens").over(Window.partitionBy("mix_source"))
    blocks = (dealt.groupBy("mix_source", "mix_block", "mix_times").agg(F.sum(tokens_col).alias("tokens"))
              .withColumns({"before": F.sum("tokens").over(shuffled) - F.col("tokens"),
                            "budget": (F.col("mix_times") - F.floor("mix_times")) * total})
              .select("mix_source", "mix_block", F.least(F.greatest(F.coalesce(
                  (F.col("budget") - F.col("before")) / F.col("tokens"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("mix_part")))
    # One row per source and block: small enough for every task, so that the documents stay where they are.
    blocks = F.broadcast(blocks.withColumnsRenamed({"mix_source": "b_source", "mix_block": "b_block"}))
    chance = F.pmod(F.xxhash64(F.lit(seed + 2), id_col), F.lit(1 << 20)) / F.lit(float(1 << 20))
    passes = F.floor("mix_times") + (chance < F.coalesce("mix_part", F.lit(0.0))).cast("long")
    read = (dealt.join(blocks, F.col("mix_source").eqNullSafe(F.col("b_source")) & (F.col("mix_block") == F.col("b_block")), "left")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), passes - 1))))
    return (read.withColumn("mix_place", F.xxhash64(F.lit(seed), "mix_pass", "mix_source", "mix_block"))
            .drop("mix_source", "mix_times", "mix_blocks", "mix_part", "b_source", "b_block"))
