"""Stream jobs over a landing folder that fills in two steps, with a restart
in between, give the same result as the reference SQL over the whole log."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry.operators import kmeans as km
from basketry.operators import mining
from basketry.operators import similarity as sim
from basketry.plans.regions import positional_seed_table
from basketry.sources import sightings as sg
from basketry.sources import store
from basketry.sources.store import Snapshots
from basketry.streaming import sightings as streams
from conftest import data_root
from helpers import spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def log_parts(tmp_path_factory):
    """The sf0.001 sighting log cut into four files, in stored order."""
    source = f"{data_root()}/sf0.001/plant_sightings.parquet"
    table = pq.read_table(source)
    folder = tmp_path_factory.mktemp("log-parts")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = str(folder / f"sightings-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def run_in_two_steps(spark, job, log_parts, scratch, **kwargs):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    data_dir = f"{data_root()}/sf0.001"
    land(log_parts[:2], landing)
    job(spark, data_dir, out_path=out, source=landing, max_files_per_trigger=1, **kwargs)
    land(log_parts[2:], landing)
    result = job(spark, data_dir, out_path=out, source=landing, max_files_per_trigger=1, **kwargs)
    return result, out


def test_sketches_estimate_plants_of_regions_alone_and_together(spark, log_parts, scratch):
    got, out = run_in_two_steps(spark, streams.stream_region_plant_counts_sketch, log_parts, scratch)
    seen = {}
    for r in sg.valid(spark.read.parquet(*log_parts)).filter("status = 'present'").select("region", "plant").distinct().collect():
        seen.setdefault(r.region, set()).add(r.plant)
    close = lambda estimate, exact: abs(estimate - exact) <= max(1, exact / 10)
    found = {r.region: r.plants for r in got.collect()}
    assert found.keys() == seen.keys() and all(close(found[r], len(seen[r])) for r in seen)
    some = sorted(seen)[:5]
    sketches = Snapshots(spark, f"{out}/tables").read("sketches", streams.SKETCH_SCHEMA)
    assert close(streams.plants_together(sketches, some).first().plants, len(set().union(*[seen[r] for r in some])))


def test_a_batch_leaves_other_parts_alone(spark, scratch):
    part = F.col("x") % 4
    snap = Snapshots(spark, f"{scratch}/snap")
    snap.stage_parts("t", spark.createDataFrame([(i, 0) for i in range(8)], "x int, y int"), part, [0, 1, 2, 3])
    snap.commit(0)
    before = dict(snap.tables["t"])
    snap.stage_parts("t", spark.createDataFrame([(1, 9)], "x int, y int"), part, [1])
    snap.commit(1)
    assert {p for p in before if before[p] != snap.tables["t"][p]} == {"1"}
    assert not os.path.exists(f"{scratch}/snap/{before['1']}")
    assert sorted(map(tuple, Snapshots(spark, f"{scratch}/snap").read("t", "x int, y int").collect())) == [
        (0, 0), (1, 9), (2, 0), (3, 0), (4, 0), (6, 0), (7, 0)
    ]


def test_rules_and_classes_equal_a_full_run(spark, log_parts, scratch):
    """What the stream keeps current after each batch equals mining and clustering all baskets at once."""
    data_dir = f"{data_root()}/sf0.001"
    staged, out = run_in_two_steps(spark, streams.stream_rule_refresh, log_parts, f"{scratch}/rules")
    baskets = streams.current_baskets(Snapshots(spark, f"{out}/tables"))
    assert spark_rows(staged) == spark_rows(mining.mine(baskets, 0.1).rules(0.3)) and staged.count()

    staged, _ = run_in_two_steps(spark, streams.stream_cluster_refresh, log_parts, f"{scratch}/classes", k=5)
    codes = spark.read.parquet(f"{data_dir}/region_codes.parquet")
    pairs = baskets.select("plant", F.explode("items").alias("region")).join(codes.withColumnRenamed("code", "region"), "region", "left_semi")
    space = km.GramSpace(sim.gram(pairs, [r.code for r in codes.orderBy("pos").collect()]))
    result = km.fit(space, positional_seed_table(spark, codes, codes.count(), [(0, 5, 123)]))
    assert spark_rows(staged) == spark_rows(km.class_table(result.assignment).select("class_id", "members", "text"))


def test_a_batch_writes_only_what_it_changes(spark, scratch):
    """Invented sightings: the second batch changes one plant, repeats one and brings an outdated report."""
    day = lambda d: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=d)
    row = lambda i, plant, region, status, d: (i, plant, region, status, day(d), day(d), "s", None)
    first = [row(i, f"plant {i}", "aaa", "present", 5) for i in range(50)]
    second = [row(90, "Plant 3 ", "BBB", "present", 6), first[7], row(91, "plant 9", "aaa", "absent", 1)]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, sg.SIGHTING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        got = streams.sighting_stream_baskets(spark, scratch, f"{scratch}/out", f"{scratch}/log")
    stored = Snapshots(spark, f"{scratch}/out/tables")
    changed = stored.read("baskets", f"{streams.CHANGE_SCHEMA}, _batch int").where("_batch = 1").collect()
    assert [tuple(r)[:3] for r in changed] == [("plant 3", ["aaa"], ["aaa", "bbb"])]
    assert got.count() == 50


def test_odd_and_repeated_sightings_count_as_before(spark, scratch, monkeypatch):
    """Invented sightings: a batch without a valid one, then gaps and copies within and across batches."""
    day = lambda d: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=d)
    row = lambda i, plant, region, status, d, source="s": (i, plant, region, status, None if d is None else day(d), day(20), source, "long note")
    useless = [row(1, None, "aaa", "present", 1), row(2, " ", "aaa", "present", 1), row(3, "p", "n/a", "present", 1), row(4, "p", "aaa", "present", None)]
    some = [row(5, " P", "AAA", "present", 1), row(6, "p", "aaa ", "present", 1, "t"), row(7, "q", "aaa", "absent", 2), row(8, "q", "aaa", "present", 1)]
    batches = [useless, [*some, some[0], useless[0]], [some[1], row(9, "p", "aaa", "present", 30), some[2], useless[3]]]
    given, add = [], streams.add_evidence
    monkeypatch.setattr(streams, "add_evidence", lambda snap, new: (given.append(new._jdf.queryExecution().optimizedPlan().toString()), add(snap, new)))
    read_again, stage = [], Snapshots.stage_parts
    monkeypatch.setattr(Snapshots, "stage_parts", lambda self, name, df, *rest: (read_again.extend(df.inputFiles() if name == "daily" else []), stage(self, name, df, *rest))[1])
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, sg.SIGHTING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        evidence = streams.stream_presence_evidence(spark, scratch, f"{scratch}/evidence", f"{scratch}/log")
        daily = streams.stream_region_daily_counts(spark, scratch, f"{scratch}/daily", f"{scratch}/log")
        assert i or (evidence.isEmpty() and daily.isEmpty())
    assert sorted(map(tuple, evidence.collect())) == [
        ("p", "aaa", "present", 3, 0, ["s", "t"], day(1), day(30)), ("q", "aaa", "absent", 1, 1, ["s"], day(1), day(1))
    ]
    assert sorted(map(tuple, daily.collect())) == [("aaa", day(1).date(), 3, 2), ("aaa", day(31).date() - datetime.timedelta(days=1), 1, 1)]
    assert not read_again  # days are totalled from the counts at hand, not from those just stored
    # Rows that are all new are held once, not copied from one cache to another, and without their notes.
    assert "InMemoryTableScan" not in given[0] and not any("note" in plan for plan in given)


def test_sightings_are_dealt_out_once_by_plant(spark, scratch):
    """Invented sightings: one plant is reported all the time, others have ties, copies and gaps."""
    day = lambda d: datetime.datetime(2024, 1, 1) + datetime.timedelta(days=d)
    often = [("often", f"r{i % 7}", day(i % 50), i, ("present", "absent")[i % 2]) for i in range(400)]
    rare = [(f"é {i % 30}", f"r{i % 3}", day(i % 4), i % 45 or None, (None, "present", "absent")[i % 3]) for i in range(200)]
    log = spark.createDataFrame(often + rare + often[:9], "plant string, region string, observed_at timestamp, sighting_id bigint, status string")
    want = sg.deciding(log).groupBy("plant").agg(F.array_sort(F.collect_list(F.struct("region", "observed_at", "sighting_id", "status"))).alias("sighted"))
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    for most in (11, 1000):
        spark.conf.set(rows, most)
        try:
            assert sorted(sg.deciding_by_plant(log).collect()) == sorted(want.collect())
        finally:
            spark.conf.set(rows, before)
    first = streams.basket_changes(Snapshots(spark, scratch), log.selectExpr("*", "observed_at received_at", "'s' source"))
    assert first._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    assert "Aggregate" not in first._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("most", [1, 100])
def test_changed_baskets_change_the_shared_counts(spark, most):
    rows = [("p", [], ["a", "b"]), ("q", ["a", "b", "é"], ["b"]), ("r", ["é"], []), ("s", [], ["a", "b", "c"])]
    found = sim.changed_counts(spark.createDataFrame(rows, streams.CHANGE_SCHEMA), most)
    total = {(r.region_a, r.region_b): r.n for r in found.groupBy("region_a", "region_b").agg(F.sum("shared").alias("n")).collect() if r.n}
    assert total == {
        ("a", "a"): 1, ("a", "b"): 1, ("a", "c"): 1, ("a", "é"): -1, ("b", "b"): 2, ("b", "c"): 1, ("b", "é"): -1, ("c", "c"): 1, ("é", "é"): -2
    }


def test_changes_are_written_where_they_are(spark, scratch):
    """A batch is one part of its table, so no shuffle has to gather its rows."""
    snap = Snapshots(spark, scratch)
    stored = snap.stage_changes("t", spark.range(0, 30, 1, 3), ["id"], 0)
    assert len(stored.inputFiles()) == 3 and stored.count() == 30
    assert snap.stage_changes("t", spark.range(0), ["id"], 1).isEmpty()
    assert snap.staged["t"].keys() == {"0"}


def test_changes_are_merged_in_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "MOST_CHANGES", 2)
    snap = Snapshots(spark, f"{scratch}/snap")
    for batch in range(5):
        snap.stage_changes("t", spark.createDataFrame([(0, batch), (batch, batch)], "x int, y int"), ["x"], batch)
        snap.commit(batch)
    assert len(snap.tables["t"]) <= 3
    rows = Snapshots(spark, f"{scratch}/snap").read_changes("t", "x int, y int", ["x"]).collect()
    assert sorted(map(tuple, rows)) == [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]


def test_snapshots_hide_uncommitted_versions(spark, scratch):
    path = f"{scratch}/snap"
    snap = Snapshots(spark, path)
    snap.stage("t", spark.createDataFrame([(1,)], "x int"))
    snap.commit(0)
    pending = Snapshots(spark, path)
    pending.stage("t", spark.createDataFrame([(2,)], "x int"))
    reread = Snapshots(spark, path)
    assert reread.batch == 0
    assert [r.x for r in reread.read("t", "x int").collect()] == [1]


def test_an_upsert_writes_only_what_it_changes(spark, scratch):
    schema, merge = "k int, v int, w string", lambda rows: store.upsert_latest(spark.createDataFrame(rows, schema), f"{scratch}/t", ["k"], ["v"], schema)
    merge([(1, 1, "a"), (2, 5, None), (3, 1, "c"), (3, 2, "d")])
    for _ in range(2):
        table = merge([(1, 2, "b"), (2, 4, "old"), (3, 2, "d"), (4, 0, "new")])
    assert sorted(map(tuple, table.collect())) == [(1, 2, "b"), (2, 5, None), (3, 2, "d"), (4, 0, "new")]
    written = Snapshots(spark, f"{scratch}/t").read("rows", f"{schema}, _batch int").groupBy("_batch").count().collect()
    assert dict(map(tuple, written)) == {0: 3, 1: 2}


@pytest.mark.parametrize(
    "name",
    [
        "stream_presence_evidence",
        "stream_rule_refresh",
        "sighting_stream_baskets",
        "stream_pair_counts",
        "stream_cluster_refresh",
    ],
)
def test_what_a_stream_knows_is_stored_in_tables(spark, scratch, name):
    """State kept for every plant or sighting beside the tables would fill memory as the log grows."""
    found = getattr(streams, name)(spark, f"{data_root()}/sf0.001", out_path=scratch)
    assert not found.isEmpty()
    assert os.path.exists(f"{scratch}/checkpoint/offsets") and not os.path.exists(f"{scratch}/checkpoint/state")
