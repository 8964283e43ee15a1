"""Streams against their batch forms, with repeats, split deliveries and a restart."""

import os
import shutil
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linktime.plans.common import observations
from linktime.plans.paths import PREPARED_COLUMNS, PREPARED_SCHEMA, convert_paths
from linktime.plans.windows import STREAM_FIRST_BATCH
from linktime.sources import tables
from linktime.streaming import recent, slowdowns
from linktime.streaming.incremental import  row_key
from linktime.streaming.paths import run_path_stream, stream_path_conversion

from .compare import assert_same_rows

COLS = ["feed", "nid", "net_type", "date", "slice", "time", "nodes", "weights", "total", "error"]


@pytest.fixture()
def split_source(sf01):
    """sf0.01 observations delivered as three overlapping files."""
    d = tempfile.mkdtemp(prefix="stream-src-")
    shutil.copy(f"{sf01}/road_links.parquet", d)
    t = pq.read_table(f"{sf01}/slice_observations.parquet")
    n = t.num_rows
    parts = [t.slice(0, n // 2), t.slice(n // 3, n // 2), t.slice(2 * n // 3, n - 2 * n // 3)]
    for i, p in enumerate(parts):
        pq.write_table(p, f"{d}/slice_observations-{i:03d}.parquet")
    return d, t


def test_rows_a_microsecond_apart_differ(spark):
    rows = spark.sql("SELECT timestamp_ntz'2030-03-04 08:00:00.000001' AS time UNION ALL SELECT timestamp_ntz'2030-03-04 08:00:00.000002'")
    assert rows.select(row_key(["time"])).distinct().count() == 2


def test_late_path_files_lose_nothing(spark, sf001):
    src, out = tempfile.mkdtemp(prefix="paths-src-"), tempfile.mkdtemp(prefix="paths-out-")
    shutil.copy(f"{sf001}/road_links.parquet", src)
    t = pq.read_table(f"{sf001}/raw_paths.parquet").sort_by([("received_at", "descending")])
    third = t.num_rows // 3 + 1
    for i in range(3):
        # Files overlap, so some paths are delivered twice.
        pq.write_table(t.slice(max(i * third - 20, 0), third + 20), f"{src}/raw_paths-{i}.parquet")
        os.utime(f"{src}/raw_paths-{i}.parquet", (1_900_000_000 + i, 1_900_000_000 + i))
    for _ in range(2):
        run_path_stream(spark, src, out, f"{out}/_checkpoint", max_files_per_trigger=1)
    got = spark.read.schema(PREPARED_SCHEMA).parquet(f"{out}/observations").select(*PREPARED_COLUMNS)
    whole = convert_paths(spark, sf001, tables.raw_paths(spark, sf001).dropDuplicates(["path_id"]))
    want = whole.filter("reason IS NULL").select(*PREPARED_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_recent_times_do_not_depend_on_arrival(spark, sf001, tmp_path):
    t = pq.read_table(f"{sf001}/slice_observations.parquet")
    half = t.num_rows // 2
    # The same rows in time order, and in reverse with repeats and a stop in between.
    parts = {"a": [t.slice(0, half), t.slice(half)], "b": [t.slice(half - 100), t.slice(0, half), t.slice(half - 30, 60)]}
    found = []
    for name, files in parts.items():
        src = tmp_path / name
        src.mkdir()
        shutil.copy(f"{sf001}/road_links.parquet", src)
        for i, rows in enumerate(files):
            pq.write_table(rows, src / f"slice_observations-{i}.parquet")
            if name == "b":
                recent.stream_recent_link_times(spark, str(src), f"{src}-out")
        got = recent.stream_recent_link_times(spark, str(src), f"{src}-out", max_files_per_trigger=1)
        found.append([tuple(r) for r in got.collect()])
    assert found[0]
    assert_same_rows(*found)


def test_callers_weigh_recent_times(spark):
    rows = spark.sql("""SELECT timestamp_ntz'2030-03-04 00:09:00' AS time, array(5L) AS nodes, array(0.5D) AS weights, 10D AS total
                        UNION ALL SELECT timestamp_ntz'2030-03-04 00:10:00', array(5L), array(1D), 50D
                        UNION ALL SELECT timestamp_ntz'2030-03-04 00:10:00', array(5L, 5L), array(1D, 1D), 50D""")
    ledger = recent.recent_times((1.0, 0.5), lambda w: w * F.when(F.col("total") > 20, 3.0).otherwise(1.0))
    got = {r.out_batch: (r.n_obs, r.weight, r.weighted_s) for r in ledger.contributions(rows).collect()}
    assert got == {0: (1, 1.0, 20.0), 1: (2, 3.5, 160.0), 2: (1, 1.5, 75.0)}


def test_slowdowns_ignore_order_and_restarts(spark, sf001, tmp_path):
    t = pq.read_table(f"{sf001}/slice_observations.parquet")
    half = t.num_rows // 2
    found = []
    for name, files in {"a": [t], "b": [t.slice(half), t.slice(0, half + 20)]}.items():
        src = tmp_path / name
        src.mkdir()
        shutil.copy(f"{sf001}/road_links.parquet", src)
        for i, rows in enumerate(files):
            pq.write_table(rows, src / f"slice_observations-{i}.parquet")
            got = slowdowns.stream_slowdown_alerts(spark, str(src), f"{src}-out")
        late = spark.read.parquet(f"{src}-out/late_observations")
        found.append([[tuple(r) for r in got.collect()], late.count()])
    assert found[0][0]
    assert_same_rows(found[0][0], found[1][0])
    batch = observations(spark, sf001).filter(slowdowns.is_late(slowdowns.LATE_AFTER_S)).count()
    assert found[0][1] == found[1][1] == batch


@pytest.fixture(scope="module")
def layouts(sf001, tmp_path_factory):
    """The same rows with each table as one file, and as a folder of two."""
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    for name in ("road_links", "raw_paths", "slice_observations"):
        t = pq.read_table(f"{sf001}/{name}.parquet")
        if name == "slice_observations":
            # Made up for the test: the first 100 observations fall into the stream's first window.
            times = t["time"].to_pylist()
            times[:100] = [datetime.fromisoformat(STREAM_FIRST_BATCH)] * 100
            t = t.set_column(t.schema.get_field_index("time"), "time", pa.array(times, t.schema.field("time").type))
        pq.write_table(t, files / f"{name}.parquet")
        (folders / f"{name}.parquet").mkdir()
        for i, part in enumerate([t.slice(0, t.num_rows // 2), t.slice(t.num_rows // 2)]):
            pq.write_table(part, folders / f"{name}.parquet" / f"part-{i}.parquet")
    return str(files), str(folders)


@pytest.mark.parametrize("job", [
    stream_path_conversion,
    recent.stream_recent_link_times,
    slowdowns.stream_slowdown_alerts,
])
def test_streams_read_tables_in_folders(spark, layouts, job):
    want, got = ([tuple(r) for r in job(spark, src).collect()] for src in layouts)
    assert got
    assert_same_rows(got, want, rel=1e-9)
