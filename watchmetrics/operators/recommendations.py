"""Recommend movies to every viewer, from which users started which movies.

The model factorises the table of users and started movies (alternating least
squares on implicit feedback). Scores are computed for blocks of users against
blocks of movies, and each pair of blocks keeps only its best movies per user, so
the full table of scores never exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.operators.audiences import started_movies
from watchmetrics.operators.ordering import number_rows
from watchmetrics.sources.storage import stage

RANK, TURNS, PENALTY, CONFIDENCE = 8, 6, 0.1, 2.0
#: Users and movies of a block.
BLOCK_USERS, BLOCK_MOVIES = 1024, 16_384
SCORED = "user int, movie int, score double"


def numbered(pairs: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of a column with numbers from 0."""
    values = number_rows(pairs.select(column).distinct(), [], [column], number)
    return stage(values.select(column, F.col(number).cast("int").alias(number)))


def factor_blocks(factors: DataFrame, size: int) -> DataFrame:
    """Rows (id, features, seen) in blocks: packed ids and factors, and what each row has seen."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, size):
                ids, features, seen = batch.slice(k, size).columns
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids.to_numpy().astype(np.int32).tobytes()], "factors": [features.flatten().to_numpy().astype(np.float64).tobytes()],
                    "seen": [seen.to_pylist()]}, pa.schema([("ids", pa.binary()), ("factors", pa.binary()), ("seen", pa.list_(pa.list_(pa.int32())))]))

    return stage(factors.select("id", "features", "seen").mapInArrow(pack, "ids binary, factors binary, seen array<array<int>>"))


def best_unseen(users: DataFrame, movies: DataFrame, known: DataFrame, top_n: int) -> DataFrame:
    """Per user, the ``top_n`` movies with the greatest product of factors that the user has not started; ties by number.

    ``users`` and ``movies`` have ``id`` and ``features``; ``known`` the started (user, movie).
    """
    seen = known.groupBy(F.col("user").alias("id")).agg(F.collect_set("movie").alias("seen"))
    none = F.expr("cast(array() as array<int>)")
    user_blocks = factor_blocks(users.join(seen, "id", "left").withColumn("seen", F.coalesce("seen", none)), BLOCK_USERS)
    movie_blocks = factor_blocks(movies.withColumn("seen", none), BLOCK_MOVIES).select(
        F.col("ids").alias("movie_ids"), F.col("factors").alias("movie_factors"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, factors, started, movie_ids, movie_factors in zip(*[c.to_pylist() for c in batch.columns]):
                ids, movie_ids = np.frombuffer(ids, np.int32), np.frombuffer(movie_ids, np.int32)
                order = np.argsort(movie_ids)
                items = np.frombuffer(movie_factors, np.float64).reshape(len(movie_ids), -1)[order]
                movie_ids = movie_ids[order]
                scores = np.frombuffer(factors, np.float64).reshape(len(ids), -1) @ items.T
                for row, own in zip(scores, started):
                    at = np.minimum(np.searchsorted(movie_ids, own), len(movie_ids) - 1).astype(int)
                    row[at[movie_ids[at] == own]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
                found = np.take_along_axis(scores, top, 1)
                keep = found > -np.inf
                yield pa.RecordBatch.from_pydict({
                    "user": np.repeat(ids, keep.sum(1)), "movie": movie_ids[top[keep]], "score": found[keep]})

    place = Window.partitionBy("user").orderBy(F.desc("score"), "movie")
    return user_blocks.crossJoin(movie_blocks).mapInArrow(score, SCORED) \
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top_n)


def learned_factors(known: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Factors of users and of movies, learned from all started (user, movie)."""
    model = ALS(rank=RANK, maxIter=TURNS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, userCol="user", itemCol="movie",
                ratingCol="started", seed=seed).fit(known.withColumn("started", F.lit(1.0)))
    return model.userFactors, model.itemFactors


def recommend_movies(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Per user who started a movie: the ``top_n`` other movies with the highest learned scores."""
    pairs = stage(started_movies(events))
    users, movies = numbered(pairs, "user_id", "user"), numbered(pairs, "movie_id", "movie")
    known = stage(pairs.join(users, "user_id").join(movies, "movie_id").select("user", "movie"))
    if known.isEmpty():
        return pairs.select("user_id", F.lit(1).alias("rank"), "movie_id", F.lit(0.0).alias("score"))
    return best_unseen(*learned_factors(known), known, top_n).join(users, "user").join(movies, "movie") \
        .select("user_id", "rank", "movie_id", "score")


def recommendation_quality(events: DataFrame, top_n: int = 10) -> DataFrame:
    """How often the movie that a user started last is recommended when it is held out.

    One row: the users with two or more movies, and the share of them with a hit, for the
    learned scores and for the most started movies that the user has not started.
    """
    first = events.where(F.col("event_type") == "VIEW_STARTED").groupBy("user_id", "movie_id").agg(F.min("event_ts").alias("first"))
    users, movies = numbered(first, "user_id", "user"), numbered(first, "movie_id", "movie")
    starts = stage(first.join(users, "user_id").join(movies, "movie_id").select("user", "movie", "movie_id", "first"))
    held = stage(starts.groupBy("user").agg(F.max(F.struct("first", "movie_id", "movie")).alias("last"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("user", "last.movie"))
    known = stage(starts.select("user", "movie").join(held, ["user", "movie"], "left_anti"))
    rates = {"learned_rate": F.lit(None).cast("double"), "most_started_rate": F.lit(None).cast("double")}
    n = held.count()
    if n:
        most = known.groupBy(F.col("movie").alias("id")).agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
        popular = known.select(F.col("user").alias("id")).distinct().withColumn("features", F.array(F.lit(1.0))), most
        for name, factors in zip(rates, (learned_factors(known), popular)):
            hits = best_unseen(*factors, known, top_n).join(held, ["user", "movie"], "left_semi").count()
            rates[name] = F.lit(hits / n)
    return events.sparkSession.range(1).select(F.lit(n).cast("long").alias("users"), *[c.alias(k) for k, c in rates.items()])
