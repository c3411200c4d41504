"""Alert state kept per rule and label set while rule evaluations stream in."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from watchmetrics.operators.alerts import RULES, Rule, rule_hold_seconds, rule_holds
from watchmetrics.schemas import ALERT_LABELS
from watchmetrics.functions.time import utc_date
from watchmetrics.sources.storage import overwrite_partitions, path_exists, stage
from watchmetrics.streaming.events import run_to_end

# Times cross into Python and back as epoch microseconds, which no session time zone shifts.
EPISODE_SCHEMA = ("cluster string, alertname string, severity string, job string, instance string, "
                  "consumergroup string, topic string, active_us long, fired_us long, resolved_us long, "
                  "withdrawn boolean, version long")
# The alert after the last instant and before it, so that more rows of that instant can revise it.
STATE_SCHEMA = ("active_us long, fired_us long, before_active_us long, before_fired_us long, "
                "last_us long, last_holds boolean, version long")


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one label set's new evaluations into its state (inactive, pending or
    firing) and emit every episode whose state changed.

    An instant holds only if all its rows do. Rows of the last instant may still
    arrive in a later batch: if one of them does not hold, the instant is undone,
    which ends the episode there or withdraws one that began there.
    """
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames)
    per_instant = rows.groupby("eval_us", sort=True).agg(holds=("holds", "min"), hold_us=("hold_us", "first"))
    now = before = (None, None)
    last_us, last_holds, version = None, False, 0
    if state.exists:
        *alert, last_us, last_holds, version = state.get
        now, before = tuple(alert[:2]), tuple(alert[2:])
    changed = {}
    for us, holds, hold_us in zip(per_instant.index.tolist(), per_instant["holds"].tolist(), per_instant["hold_us"].tolist()):
        if last_us is not None and us <= last_us:
            if us < last_us or holds or not last_holds:
                continue
            if before[0] is None:
                changed[us] = (None, None, True, version + 1)
            now = before
        version += 1
        before = now
        active, fired = now
        if holds:
            active = us if active is None else active
            fired = us if fired is None and us - active >= hold_us else fired
            now = (active, fired)
            if now != before:
                changed[active] = (fired, None, False, version)
        elif active is not None:
            changed[active] = (fired, us, False, version)
            now = (None, None)
        last_us, last_holds = us, bool(holds)
    state.update((*now, *before, last_us, last_holds, version))
    if changed:
        yield pd.DataFrame([(*key, active, *rest) for active, rest in changed.items()],
                           columns=[c.split()[0] for c in EPISODE_SCHEMA.split(", ")], dtype=object)


def _merge_episodes(batch: DataFrame, table: str) -> None:
    """Upsert emitted episode versions by (label set, active_at), newest version
    winning. Withdrawn episodes stay as marks that outlast a replay. Episodes are stored by the UTC day they became active, so a batch
    rewrites only the days of the episodes it changed."""
    spark = batch.sparkSession
    times = [F.timestamp_micros(f"{c}_us").alias(f"{c}_at") for c in ("active", "fired", "resolved")]
    rows = stage(batch.select(*ALERT_LABELS, *times, "withdrawn", "version")) \
        .withColumn("_part", utc_date(F.col("active_at")))
    keys = [*ALERT_LABELS, "active_at"]
    if path_exists(spark, table):
        days = [r[0] for r in rows.select("_part").distinct().collect()]
        old = spark.read.parquet(table).where(F.col("_part").isin(days))
        rows = old.unionByName(rows)
    others = ["fired_at", "resolved_at", "withdrawn"]
    best = rows.groupBy(*keys, "_part").agg(F.max(F.struct("version", *others)).alias("_b"))
    out = best.select(*keys, "_part", *[F.col(f"_b.{c}").alias(c) for c in [*others, "version"]])
    overwrite_partitions(stage(out), table, "_part")


def alert_stream(evals: DataFrame, table: str, checkpoint: str, rules: Sequence[Rule] = RULES,
                 run: bool = True):
    """Keep inactive, pending or firing state per label set while evaluations stream
    in, and keep the emitted episodes in ``table``.

    Each micro-batch's evaluations are grouped by label set and folded in time
    order into the state (``applyInPandasWithState``), which the checkpoint
    carries across batches and restarts. Every change of an episode is emitted
    with a growing version and upserted by (label set, active_at), so a replayed
    batch rewrites the same versions. Evaluations must arrive in time order from
    batch to batch; rows of one instant may be split between two.
    """
    e = evals.where(F.col("alertname").isin([r.name for r in rules])).select(
        *ALERT_LABELS, F.unix_micros("eval_ts").alias("eval_us"),
        rule_holds(F.col("value"), F.col("alertname"), rules).alias("holds"),
        (rule_hold_seconds(F.col("alertname"), rules) * F.lit(1_000_000)).alias("hold_us"))
    states = e.groupBy(*ALERT_LABELS).applyInPandasWithState(
        _advance, EPISODE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = states.writeStream.option("checkpointLocation", checkpoint).outputMode("append") \
        .foreachBatch(lambda df, _id: _merge_episodes(df, table))
    if run:
        run_to_end(writer)
        return read_episodes(evals.sparkSession, table)
    return writer


def read_episodes(spark, table: str) -> DataFrame:
    """The stored episodes that were not withdrawn."""
    if not path_exists(spark, table):
        times = ", ".join(f"{c}_at timestamp" for c in ("active", "fired", "resolved"))
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ALERT_LABELS) + ", " + times)
    return spark.read.parquet(table).where(~F.col("withdrawn")) \
        .select(*ALERT_LABELS, "active_at", "fired_at", "resolved_at")
