"""Jobs over saved learning states: cleaning, moments, folding, resume, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.checks import is_positive_finite
from ..functions.gamma import mean_log
from ..operators.masks import weighted_mean_sum, with_link_states
from ..operators.states import carry_forward, checkpoint_index, fold_versions
from ..sources import tables
from ..sources.sinks import fresh_dir, read_back, write_partitioned
from ..sources.states import STATE_KEY, clean_states, latest_states
from .common import indexed_links, observations
from .timeutil import day_bounds

DEFAULT_RUN = "sliding_3h_80d"


def load_saved_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean state per (run, kind, step, iteration, link)."""
    return clean_states(tables.saved_states(spark, base_dir)).select(
        *STATE_KEY, "k", "theta", "written_at", "rewritten")


def state_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, variance, sd and E[ln X] of every saved state row."""
    st = tables.saved_states(spark, base_dir)
    ok = is_positive_finite("k") & is_positive_finite("theta")
    k, th = F.col("k"), F.col("theta")
    return st.select(
        *STATE_KEY, "written_at", ok.alias("usable"),
        F.when(ok, k * th).alias("mean"),
        F.when(ok, k * th * th).alias("variance"),
        F.when(ok, F.sqrt(k * th * th)).alias("sd"),
        F.when(ok, mean_log(k, th)).alias("mean_log"),
        F.when(ok, k * (th * F.lit(2.0))).alias("scaled_mean_2"))


def run_states(spark: SparkSession, base_dir: str, run_name: str | None = None) -> DataFrame:
    st = clean_states(tables.saved_states(spark, base_dir))
    return st if run_name is None else st.filter(F.col("run_name") == run_name)


def carry_forward_states(spark: SparkSession, base_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """The first iteration's changed states merged over the run's prior."""
    st = run_states(spark, base_dir, run_name)
    old = st.filter(F.col("kind") == "prior")
    part = st.filter(F.col("kind") == "partial")
    first = part.groupBy().agg(F.min("step_time").alias("_t"))
    new = part.filter(F.col("iter") == 0).join(F.broadcast(first), F.col("step_time") == F.col("_t"))
    return carry_forward(old.select("node_id", "k", "theta"), new.select("node_id", "k", "theta"))


def _versions(st: DataFrame, points: DataFrame, order_cols) -> DataFrame:
    """Prior rows hold from checkpoint 0; partial rows from their checkpoint."""
    prior = st.filter(F.col("kind") == "prior").select(
        "run_name", "node_id", "k", "theta", F.lit(0).alias("idx"), F.lit(-1).alias("prio"),
        F.lit(None).cast("timestamp_ntz").alias("last_update"))
    part = (st.filter(F.col("kind") == "partial").join(points, ["run_name"] + list(order_cols))
            .select("run_name", "node_id", "k", "theta", "idx", F.col("iter").alias("prio"),
                    F.col("step_time").alias("last_update")))
    return prior.unionByName(part)


def full_states_by_step(st: DataFrame) -> DataFrame:
    """Full state of every node after each step that has partial rows."""
    points = checkpoint_index(st.filter(F.col("kind") == "partial"), ["run_name"], ["step_time"])
    folded = fold_versions(_versions(st, points, ["step_time"]), points, ["run_name"])
    return folded.select("run_name", "step_time", "node_id", "k", "theta", "last_update")


def full_state_reconstruction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete per-link state of each run after every saved step."""
    return full_states_by_step(run_states(spark, base_dir))


def latest_full_state(st: DataFrame) -> DataFrame:
    """(node, k, theta) after the last saved step of a run: each link's last
    update, else its prior."""
    order = F.struct(F.col("kind") == "partial", "step_time", "iter")
    last = st.filter(F.col("kind").isin("prior", "partial")).groupBy(F.col("node_id").alias("node")).agg(
        F.max_by(F.struct("k", "theta"), order).alias("_s"))
    return last.select("node", "_s.k", "_s.theta")


def full_states_by_iteration(st: DataFrame) -> DataFrame:
    part = st.filter(F.col("kind") == "partial")
    points = checkpoint_index(part, ["run_name"], ["step_time", "iter"])
    changed = part.groupBy("run_name", "step_time", "iter").agg(F.count(F.lit(1)).alias("n_changed"))
    points = points.join(changed, ["run_name", "step_time", "iter"])
    folded = fold_versions(_versions(st, points.select("run_name", "step_time", "iter", "idx"),
                                     ["step_time", "iter"]), points, ["run_name"])
    return folded.select("run_name", "step_time", "iter", "node_id", "k", "theta", "n_changed")


EXPORT_SCHEMA = T.StructType([
    T.StructField("node_id", T.LongType()), T.StructField("k", T.DoubleType()),
    T.StructField("theta", T.DoubleType()), T.StructField("n_changed", T.LongType()),
    T.StructField("run_name", T.StringType()), T.StructField("step_time", T.TimestampNTZType()),
    T.StructField("iter", T.IntegerType()),
])


def export_full_states(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full state after every saved (step, iteration) of each run,
    partitioned by run, step and iteration and sorted by link; a rerun
    replaces the partitions it writes.  Returns the table as written."""
    out_dir = out_dir or fresh_dir(spark, "export_full_states")
    full = full_states_by_iteration(run_states(spark, base_dir))
    write_partitioned(full, out_dir, ["run_name", "step_time", "iter"], ["node_id"])
    return read_back(spark, out_dir, EXPORT_SCHEMA).select(
        "run_name", "step_time", "iter", "node_id", "k", "theta", "n_changed")


def resume_em_run(spark: SparkSession, base_dir: str, run_name: str = DEFAULT_RUN,
                  iterations: int = 5) -> DataFrame:
    """Per step of a stopped run: the first missing iteration ``start_iter``
    and the state after the leading saved iterations, to restart from."""
    raw = tables.saved_states(spark, base_dir).filter(F.col("run_name") == run_name)
    part_raw = raw.filter(F.col("kind") == "partial")
    saved = part_raw.select("step_time", "iter").distinct()
    missing = F.array_except(F.sequence(F.lit(0), F.lit(iterations - 1)), F.col("_its"))
    first_missing = (saved.groupBy("step_time").agg(F.collect_set("iter").alias("_its"))
                     .select("step_time", F.coalesce(F.array_min(missing), F.lit(iterations)).alias("start_iter")))
    keyed = latest_states(raw, ["run_name", "kind", "step_time", "iter", "node_id"])
    good = keyed.filter((F.col("k") > 0) & ~F.isnan("theta"))
    prior = good.filter(F.col("kind") == "prior")
    lead = (good.filter(F.col("kind") == "partial").join(first_missing, "step_time")
            .filter(F.col("iter") < F.col("start_iter"))
            .join(prior.select("node_id"), "node_id", "left_semi"))
    st = prior.unionByName(lead.drop("start_iter"))
    points = checkpoint_index(first_missing.withColumn("run_name", F.lit(run_name)), ["run_name"], ["step_time"])
    folded = fold_versions(_versions(st, points, ["step_time"]), points, ["run_name"])
    return (folded.join(first_missing, "step_time")
            .select("step_time", "node_id", "k", "theta", F.col("start_iter").cast("int")))


def state_convergence_check(spark: SparkSession, base_dir: str, eps: float = 0.01) -> DataFrame:
    """Per run, step and iteration r >= 1: how many links still moved by more
    than ``eps`` relative since iteration r - 1."""
    part = run_states(spark, base_dir).filter(F.col("kind") == "partial")
    its = part.select("run_name", "step_time", "iter").distinct()
    pairs = its.join(its.select("run_name", "step_time", (F.col("iter") + 1).alias("iter")),
                     ["run_name", "step_time", "iter"])
    cur = part.select("run_name", "step_time", "iter", "node_id", "k", "theta")
    prev = part.select("run_name", "step_time", (F.col("iter") + 1).alias("iter"), "node_id",
                       F.col("k").alias("pk"), F.col("theta").alias("pt"))
    both = cur.join(prev, ["run_name", "step_time", "iter", "node_id"])
    rel_k = F.abs(F.col("k") - F.col("pk")) / F.abs(F.col("pk"))
    close = ((F.abs(F.col("k") - F.col("pk")) <= F.lit(eps) * F.abs(F.col("pk")))
             & (F.abs(F.col("theta") - F.col("pt")) <= F.lit(eps) * F.abs(F.col("pt"))))
    agg = both.groupBy("run_name", "step_time", "iter").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(F.when(~close, 1).otherwise(0)).cast("bigint").alias("n_changed"),
        F.max(rel_k).alias("max_rel_k"))
    return (pairs.join(agg, ["run_name", "step_time", "iter"], "left")
            .select("run_name", "step_time", "iter",
                    F.coalesce("n_common", F.lit(0)).cast("bigint").alias("n_common"),
                    F.coalesce("n_changed", F.lit(0)).cast("bigint").alias("n_changed"),
                    "max_rel_k"))


def prior_state_table(spark: SparkSession, base_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """(node, k, theta) of a run's prior rows."""
    return (run_states(spark, base_dir, run_name).filter(F.col("kind") == "prior")
            .select(F.col("node_id").alias("node"), "k", "theta"))


def observation_link_states(spark: SparkSession, base_dir: str, day: str = "2030-03-25",
                            run_name: str = DEFAULT_RUN) -> DataFrame:
    """Each observation of a day with the run's prior state of every link in
    its mask, in mask order; masks with a link lacking a state are flagged."""
    lo, hi = day_bounds(day)
    obs = observations(spark, base_dir).filter((F.col("time") >= lo) & (F.col("time") < hi))
    j = with_link_states(obs, prior_state_table(spark, base_dir, run_name))
    return j.select("time", "nodes", "weights", "total", "ks", "thetas",
                    F.when(~F.col("missing"), weighted_mean_sum()).alias("mean_sum"),
                    F.when(F.col("missing"), F.lit("missing_state")).alias("error"))


def link_travel_time_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical learned travel time of each link per hour of day.

    The mean runs over all steps of a run in that hour; a link that a step did
    not update counts with the state it carries.
    """
    profile = (full_state_reconstruction(spark, base_dir)
               .groupBy("run_name", "node_id", F.hour("step_time").alias("hour"))
               .agg(F.avg(F.col("k") * F.col("theta")).alias("mean_s"), F.count(F.lit(1)).alias("n_steps")))
    links = indexed_links(spark, base_dir).select(F.col("node").alias("node_id"), "link_id")
    return profile.join(links, "node_id", "left").select("run_name", "node_id", "link_id", "hour", "mean_s", "n_steps")
