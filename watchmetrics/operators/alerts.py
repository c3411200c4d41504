"""Alert rules over evaluations: episodes (pending, firing, resolved), grouping
for notification, and inhibition of warnings by firing criticals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.schemas import ALERT_LABELS


@dataclass(frozen=True)
class Rule:
    """An alert rule: the evaluated value compared with a threshold, held for
    ``hold_s`` seconds before the alert fires."""
    name: str
    op: str
    threshold: float
    hold_s: int
    severity: str


# The services' six alert rules: condition on the evaluated value, hold time, severity.
RULES = (
    Rule("HighErrorRate", ">", 0.05, 300, "warning"),
    Rule("HighLatencyP95", ">", 1.0, 300, "warning"),
    Rule("ServiceDown", "==", 0.0, 60, "critical"),
    Rule("KafkaConsumerLag", ">", 1000.0, 300, "warning"),
    Rule("SLO_AvailabilityBreach", "<", 0.95, 120, "critical"),
    Rule("SLO_LatencyBreach", ">", 1.0, 120, "critical"),
)


def rule_holds(value: Column, alertname: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether the rule named by ``alertname`` holds for ``value``; a null value
    or an unknown rule never holds."""
    out = F.lit(False)
    for r in rules:
        cmp = {">": value > r.threshold, "<": value < r.threshold, "==": value == r.threshold,
               ">=": value >= r.threshold, "<=": value <= r.threshold}[r.op]
        out = F.when(alertname == r.name, F.coalesce(cmp, F.lit(False))).otherwise(out)
    return out


def rule_hold_seconds(alertname: Column, rules: Sequence[Rule] = RULES) -> Column:
    out = F.lit(None).cast("long")
    for r in rules:
        out = F.when(alertname == r.name, F.lit(r.hold_s)).otherwise(out)
    return out


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where null equals null (label columns are often null)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def evaluations(evals: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per label set and evaluation time with ``holds``: true only when
    every row at that time holds."""
    e = evals.where(F.col("alertname").isin([r.name for r in rules]))
    e = e.withColumn("_h", rule_holds(F.col("value"), F.col("alertname"), rules))
    return e.groupBy(*ALERT_LABELS, "eval_ts").agg(F.min(F.col("_h").cast("int")).alias("_h")) \
        .withColumn("holds", F.col("_h") == 1).drop("_h")


def alert_episodes(evals: DataFrame, rules: Sequence[Rule] = RULES, chunk_s: int = 86_400) -> DataFrame:
    """Maximal runs of holding evaluations per label set: active_at (first
    evaluation of the run), fired_at (first evaluation at least the hold after
    it, or null) and resolved_at (the evaluation that ended the run, null while
    it lasts).

    A gaps-and-islands scan done in two levels, so that no label set's whole
    history lands in one task: evaluations are ordered inside chunks of
    ``chunk_s`` seconds per label set, and each chunk learns from a small table
    of per-chunk summaries (one row per label set and chunk) what precedes and
    follows it: whether the evaluation before it held, when the run it
    continues started, and the time of the evaluation after it. Episodes are
    then one aggregate per (label set, active_at), combined map-side.
    """
    labels = list(ALERT_LABELS)
    ev = evaluations(evals, rules).withColumn(
        "_chunk", F.floor(F.unix_seconds("eval_ts") / F.lit(chunk_s)).cast("long"))
    local = Window.partitionBy(*labels, "_chunk").orderBy("eval_ts")
    ev = ev.withColumn("_prev_local", F.lag("holds").over(local)) \
        .withColumn("_next_local", F.lead("eval_ts").over(local))

    # One row per label set and chunk; starts inside a chunk are known except
    # for its first evaluation, whose predecessor lies in the chunk before.
    known_start = F.col("holds") & (F.col("_prev_local") == F.lit(False))
    summary = ev.groupBy(*labels, "_chunk").agg(
        F.min(F.struct("eval_ts", "holds")).alias("_first"),
        F.max(F.struct("eval_ts", "holds")).alias("_last"),
        F.max(F.when(known_start, F.col("eval_ts"))).alias("_known_start"),
    )
    chunks = Window.partitionBy(*labels).orderBy("_chunk")
    summary = summary.select(
        *labels, "_chunk",
        F.col("_first")["eval_ts"].alias("_chunk_first"),
        F.col("_last")["eval_ts"].alias("_chunk_last"),
        F.lag(F.col("_last")["holds"]).over(chunks).alias("_carry_hold"),
        F.lead(F.col("_first")["eval_ts"]).over(chunks).alias("_carry_next"),
        F.col("_first")["holds"].alias("_first_holds"),
        "_known_start",
    )
    first_starts = F.col("_first_holds") & F.coalesce(~F.col("_carry_hold"), F.lit(True))
    summary = summary.withColumn(
        "_chunk_start", F.greatest(F.col("_known_start"), F.when(first_starts, F.col("_chunk_first"))))
    summary = summary.withColumn(
        "_start_before", F.max("_chunk_start").over(chunks.rowsBetween(Window.unboundedPreceding, -1)))

    j = join_null_safe(ev, summary.drop("_known_start", "_first_holds", "_chunk_start"), [*labels, "_chunk"])
    is_first = F.col("eval_ts") == F.col("_chunk_first")
    prev_hold = F.when(is_first, F.col("_carry_hold")).otherwise(F.col("_prev_local"))
    j = j.withColumn("_is_start", F.col("holds") & F.coalesce(~prev_hold, F.lit(True)))
    # The latest run start at or before each evaluation: in its chunk, else carried in.
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("active_at", F.coalesce(
        F.max(F.when(F.col("_is_start"), F.col("eval_ts"))).over(running), F.col("_start_before")))
    j = j.withColumn("_next", F.when(F.col("eval_ts") == F.col("_chunk_last"), F.col("_carry_next"))
                     .otherwise(F.col("_next_local")))
    held = j.where("holds")
    hold = rule_hold_seconds(F.col("alertname"), rules)
    fires = F.unix_micros("eval_ts") >= F.unix_micros("active_at") + hold * F.lit(1_000_000)
    return held.groupBy(*labels, "active_at").agg(
        F.min(F.when(fires, F.col("eval_ts"))).alias("fired_at"),
        F.max(F.struct("eval_ts", "_next")).alias("_end"),
    ).select(*labels, "active_at", "fired_at", F.col("_end._next").alias("resolved_at"))


def group_alerts(episodes: DataFrame) -> DataFrame:
    """Fired episodes grouped by (alertname, job, severity) across clusters."""
    fired = episodes.where(F.col("fired_at").isNotNull())
    return fired.groupBy("alertname", "job", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("cluster").alias("clusters"),
        F.min("fired_at").alias("first_fired_at"),
        F.when(F.count_if(F.col("resolved_at").isNull()) > 0, F.lit(None))
        .otherwise(F.max("resolved_at")).alias("last_resolved_at"),
    )


def inhibit_alerts(episodes: DataFrame, equal: Sequence[str] = ("alertname", "job")) -> DataFrame:
    """Fired warning episodes, each marked ``inhibited`` when a firing critical
    episode with equal ``equal`` labels (nulls equal) covers its firing time.

    A critical covers time t when it fired at or before t and was not resolved
    by t. Rather than pairing every warning with every critical of the same
    labels, the critical firings and resolutions and the warning firings form
    one time-ordered stream per label value, and a running count of active
    criticals answers each warning.
    """
    equal = list(equal)
    fired = episodes.where(F.col("fired_at").isNotNull())
    warn = fired.where(F.col("severity") == "warning")
    crit = fired.where(F.col("severity") == "critical")
    # Event order at equal times: a critical starting at t covers t, one
    # resolving at t does not, so both apply before a warning firing at t.
    starts = crit.select(*equal, F.col("fired_at").alias("_t"), F.lit(0).alias("_o"), F.lit(1).alias("_d"),
                         F.lit(None).cast("struct<cluster:string,alertname:string,job:string,instance:string,"
                                          "consumergroup:string,topic:string,active_at:timestamp>").alias("_w"))
    ends = crit.where(F.col("resolved_at").isNotNull()).select(
        *equal, F.col("resolved_at").alias("_t"), F.lit(0).alias("_o"), F.lit(-1).alias("_d"),
        F.lit(None).cast(starts.schema["_w"].dataType).alias("_w"))
    key = F.struct("cluster", "alertname", "job", "instance", "consumergroup", "topic", "active_at")
    queries = warn.select(*equal, F.col("fired_at").alias("_t"), F.lit(1).alias("_o"), F.lit(0).alias("_d"),
                          key.alias("_w"))
    stream = starts.unionByName(ends).unionByName(queries)
    w = Window.partitionBy(*equal).orderBy("_t", "_o").rowsBetween(Window.unboundedPreceding, 0)
    answered = stream.withColumn("_active", F.sum("_d").over(w)).where(F.col("_w").isNotNull())
    marks = answered.select(F.col("_w.*"), (F.col("_active") > 0).alias("inhibited"))
    keys = ["cluster", "alertname", "job", "instance", "consumergroup", "topic", "active_at"]
    cond = [warn[k].eqNullSafe(marks[k]) for k in keys]
    joined = warn.alias("w").join(marks.alias("m"), cond, "left")
    return joined.select(*[F.col(f"w.{k}") for k in ["cluster", "alertname", "job", "instance", "consumergroup",
                                                      "topic", "active_at", "fired_at"]],
                         F.coalesce(F.col("m.inhibited"), F.lit(False)).alias("inhibited"))


# Reference SQL (DuckDB) over views named like the tables.
ALERT_EPISODES_SQL = """
WITH r(alertname, op, threshold, hold_s) AS (VALUES
  ('HighErrorRate', '>', 0.05, 300), ('HighLatencyP95', '>', 1.0, 300), ('ServiceDown', '==', 0.0, 60),
  ('KafkaConsumerLag', '>', 1000.0, 300), ('SLO_AvailabilityBreach', '<', 0.95, 120),
  ('SLO_LatencyBreach', '>', 1.0, 120)),
e AS (
  SELECT a.cluster, a.alertname, a.severity, a.job, a.instance, a.consumergroup, a.topic, a.eval_ts, r.hold_s,
         bool_and(coalesce(CASE r.op WHEN '>' THEN a.value > r.threshold WHEN '<' THEN a.value < r.threshold
                                     ELSE a.value = r.threshold END, false)) AS h
  FROM alert_evals a JOIN r USING (alertname) GROUP BY ALL),
s AS (
  SELECT *, lead(eval_ts) OVER w AS nxt,
         sum(CASE WHEN NOT h THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM e WINDOW w AS (PARTITION BY cluster, alertname, severity, job, instance, consumergroup, topic ORDER BY eval_ts)),
g AS (
  SELECT cluster, alertname, severity, job, instance, consumergroup, topic, grp, any_value(hold_s) AS hold_s,
         min(eval_ts) AS active_at, (max(struct_pack(t := eval_ts, n := nxt))).n AS resolved_at, list(eval_ts) AS tss
  FROM s WHERE h GROUP BY cluster, alertname, severity, job, instance, consumergroup, topic, grp)
SELECT cluster, alertname, severity, job, instance, consumergroup, topic, active_at,
       list_min(list_filter(tss, lambda x: x >= active_at + to_seconds(hold_s))) AS fired_at, resolved_at
FROM g
"""
