"""Exactly-once incremental processing of an observation stream.

Each micro-batch of new files is handled in ``foreachBatch``:

1. rows are checked (``sources.observations``) and keyed by a hash of their
   raw content; a row already filed by an earlier micro-batch, or repeated in
   this one, is dropped, so the filed rows are the distinct input rows in any
   arrival order or batch split;
2. valid rows go to ``observations/batch_id=N``, the others to
   ``quarantine/batch_id=N``, both by date: equal rows have equal dates, so a
   micro-batch is compared with what was filed for its own dates only;
3. every registered *accumulator* turns the micro-batch's new valid rows into
   additive contributions (sums keyed by, e.g., stream batch and link) and
   writes ``<name>/v=N`` = previous version + contributions, and derived
   tables (such as the learned state table) are rebuilt from them;  a *ledger*
   writes the contributions alone, to ``<name>/batch_id=N``, and is summed when
   read, so the work of a micro-batch does not depend on what came before;
4. a commit row for N is written last.

Everything written for micro-batch N lives in folders named by N and is
overwritten when N is replayed, and the previous version is looked up among
committed batches < N, so a replay after a failure, or a restart from the
streaming checkpoint, leaves the same final tables.  Version tables hold
small aggregates (stream batches x links), not raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import tables
from ..sources.tables import read_if_any
from ..sources.observations import OBSERVATION_COLUMNS, filled_weights, observation_error

ROW_KEY = "row_key"
COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
FILED_SCHEMA = T.StructType(list(tables.SLICE_OBSERVATIONS.fields) + [T.StructField(ROW_KEY, T.StringType())])


@dataclass
class Accumulator:
    """Additive per-key sums built from new valid observation rows."""
    name: str
    keys: list
    contributions: Callable[[DataFrame], DataFrame]


class Ledger(Accumulator):
    """Sums whose contributions stay apart; see :func:`ledger_sums`."""


def row_key(cols=OBSERVATION_COLUMNS):
    """A 256-bit hash of a row's raw content: equal rows get equal keys."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), exact), 256)


def last_commit_before(spark: SparkSession, out_dir: str, batch_id: int):
    commits = read_if_any(spark, f"{out_dir}/_commits")
    if commits is None:
        return None
    return commits.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]


def _merge(spark: SparkSession, out_dir: str, acc: Accumulator, contrib: DataFrame, batch_id: int,
           prev_id) -> None:
    parts = [contrib]
    if prev_id is not None:
        prev = read_if_any(spark, f"{out_dir}/{acc.name}/v={prev_id}")
        if prev is not None:
            parts.append(prev.select(*contrib.columns))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    sums = [c for c in contrib.columns if c not in acc.keys]
    merged = merged.groupBy(*acc.keys).agg(*[F.sum(c).alias(c) for c in sums])
    merged.write.mode("overwrite").parquet(f"{out_dir}/{acc.name}/v={batch_id}")


def file_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, n_links: int,
                     accumulators=(), derived=()) -> None:
    """Process one micro-batch of raw observation rows (see module doc)."""
    keyed = batch.withColumn(ROW_KEY, row_key()).dropDuplicates([ROW_KEY])
    dates = [r[0] for r in batch.select("date").distinct().collect()]
    same_dates = F.col("date").isin([d for d in dates if d is not None]) | (F.col("date").isNull() & F.lit(None in dates))
    new = keyed
    for sub in ("observations", "quarantine"):
        d = read_if_any(spark, f"{out_dir}/{sub}")
        if d is not None:
            new = new.join(d.filter((F.col("batch_id") < batch_id) & same_dates).select(ROW_KEY), ROW_KEY, "left_anti")
    checked = new.withColumn("error", observation_error(n_links)).withColumn("weights", filled_weights())
    good = checked.filter(F.col("error").isNull()).drop("error")
    bad = checked.filter(F.col("error").isNotNull())
    for rows, name in ((good, "observations"), (bad, "quarantine")):
        # Rebalancing splits a date that is large and joins dates that are small.
        (rows.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date")
         .parquet(f"{out_dir}/{name}/batch_id={batch_id}"))
    prev_id = last_commit_before(spark, out_dir, batch_id)
    if accumulators:
        filed = spark.read.schema(FILED_SCHEMA).parquet(f"{out_dir}/observations/batch_id={batch_id}")
        for acc in accumulators:
            if isinstance(acc, Ledger):
                acc.contributions(filed).write.mode("overwrite").parquet(f"{out_dir}/{acc.name}/batch_id={batch_id}")
                continue
            _merge(spark, out_dir, acc, acc.contributions(filed), batch_id, prev_id)
    for name, build in derived:
        build(spark, out_dir, batch_id).write.mode("overwrite").parquet(f"{out_dir}/{name}/v={batch_id}")
    spark.createDataFrame([(int(batch_id),)], COMMIT_SCHEMA).write.mode("overwrite").parquet(
        f"{out_dir}/_commits/b={batch_id}")


def run_observation_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           n_links: int, accumulators=(), derived=(),
                           max_files_per_trigger: int | None = None) -> None:
    """Run the observation stream over all files available now, then stop.

    Rerunning with the same ``checkpoint_dir`` resumes after the last
    committed micro-batch."""
    stream = tables.read_stream(spark, source_dir, "slice_observations", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        file_micro_batch(spark, batch, batch_id, out_dir, n_links, accumulators, derived)

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def filed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All filed and quarantined rows, with ``error``."""
    schema_good = T.StructType(list(FILED_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    good = spark.read.schema(schema_good).parquet(f"{out_dir}/observations").withColumn(
        "error", F.lit(None).cast("string"))
    cols = OBSERVATION_COLUMNS + ["error"]
    out = good.select(*cols)
    bad = read_if_any(spark, f"{out_dir}/quarantine")
    if bad is not None:
        out = out.unionByName(bad.select(*cols))
    return out


def latest_version(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The accumulator table of the last committed micro-batch."""
    last = last_commit_before(spark, out_dir, 1 << 62)
    if last is None:
        raise RuntimeError(f"no committed micro-batch under {out_dir}")
    return spark.read.parquet(f"{out_dir}/{name}/v={last}")


def ledger_sums(spark: SparkSession, out_dir: str, ledger: Ledger) -> DataFrame:
    """A ledger's sums over all committed micro-batches.

    Filters on its keys reach the scan, so the latest rows are cheap to get."""
    last = last_commit_before(spark, out_dir, 1 << 62)
    if last is None:
        raise RuntimeError(f"no committed micro-batch under {out_dir}")
    parts = spark.read.parquet(f"{out_dir}/{ledger.name}").filter(F.col("batch_id") <= last).drop("batch_id")
    return parts.groupBy(*ledger.keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in ledger.keys])
