"""Structured Streaming jobs over the sighting log.

The log is read as a file stream: every parquet file that lands in the source
folder is read once, in order, and progress is kept in a checkpoint below the
job's output folder, so a stopped job restarts where it ended.

Two kinds of job:

* **Presence jobs** store what they know of each plant beside its basket: the
  deciding sighting per region (latest ``observed_at``, then largest
  ``sighting_id``).  A batch writes only the plants of which it tells something
  new, with the basket before and after, and whatever a job publishes (rules,
  pair counts, classes) is brought up to date from these alone.  The deciding
  status is a max, so redelivered and late rows need no extra state.
* **Counting jobs** (daily counts, arrival lag, evidence) add each ``sighting_id`` once,
  however late it or its copies arrive: the ids seen so far are stored by
  arrival day, and a batch is compared with the days it holds.

Both commit new table versions under the micro-batch's id (see
``basketry.sources.store.Snapshots``), so a batch replayed after a failure is
skipped and nothing is counted twice.  Tables are stored in parts: a batch adds
the rows it changes, or rewrites only the parts it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import counting
from basketry.operators import kmeans as km
from basketry.operators import mining
from basketry.operators import similarity as sim
from basketry.session import fresh_work_path, is_folder, table_path
from basketry.sources import sightings as sg
from basketry.sources.lines import file_lines, file_name, line_baskets
from basketry.sources.store import Snapshots, append_new
from basketry.sources.tables import SCHEMAS, read_table

BASKET_SCHEMA = "plant string, items array<string>"
DAYS_PER_PART = 8
DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

Publisher = Callable[[Snapshots, DataFrame], None]


def sighting_stream(
    spark: SparkSession,
    source: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: str = sg.SIGHTING_SCHEMA,
) -> DataFrame:
    """The parquet files of a folder, sightings unless ``schema`` says otherwise, as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


# ---------------------------------------------------------------------------
# Presence jobs


CHANGE_SCHEMA = "plant string, before array<string>, items array<string>"


def basket_changes(snap: Snapshots, batch: DataFrame) -> DataFrame:
    """``(plant, before, items, sighted)`` for each plant of which new sightings tell something new.

    ``sighted`` holds the plant's deciding sighting per region, ascending by
    region.  Baskets are ascending regions; an empty one means that the plant
    is seen nowhere.
    """
    new = sg.deciding_by_plant(sg.valid(batch, dedupe=False))
    if "baskets" in snap.tables:
        known = snap.read_changes("baskets", f"plant string, sighted {sg.SIGHTED}", ["plant"])
        both = new.withColumnRenamed("sighted", "new").join(known.withColumnRenamed("sighted", "known"), "plant", "left")
        both = both.withColumn("known", F.coalesce("known", F.array().cast(sg.SIGHTED))).withColumn("all", F.array_sort(F.concat("known", "new")))
        # In this order a region's deciding sighting is its last one.
        decides = lambda s, i: ~F.get("all", i + 1)["region"].eqNullSafe(s["region"])
        new = both.withColumn("sighted", F.filter("all", decides)).filter("sighted <> known")
    else:
        new = new.withColumn("known", F.array().cast(sg.SIGHTED))
    present = lambda sighted: F.transform(F.filter(sighted, lambda s: s["status"] == "present"), lambda s: s["region"])
    return new.select("plant", present("known").alias("before"), present("sighted").alias("items"), "sighted")


def changed_rows_stream(rows: DataFrame, out_path: str, name: str, keys: list[str]) -> Snapshots:
    """Store the rows that each batch of a stateful stream changes as table ``name``."""
    snap = Snapshots(rows.sparkSession, f"{out_path}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= snap.batch:  # committed before a failure: only the state is still to be renewed
            batch.write.format("noop").mode("overwrite").save()
            return
        # A stateful stream has as many tasks as state partitions, however few rows a batch changes.
        snap.stage_changes(name, batch.hint("rebalance"), keys, batch_id)
        snap.commit(batch_id)

    run_available(rows, handle, f"{out_path}/checkpoint", "update")
    return snap


def presence_stream(
    spark: SparkSession,
    source: str,
    out_path: str,
    publish: Publisher | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> Snapshots:
    """Maintain ``baskets`` (plant -> ascending present regions) from the stream;
    ``publish`` may keep more tables current from each batch's ``(plant, before, items)``."""
    snap = Snapshots(spark, f"{out_path}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= snap.batch:  # a replayed batch is already committed
            return
        changes = snap.stage_changes("baskets", basket_changes(snap, batch), ["plant"], batch_id)
        if publish is not None:
            publish(snap, changes.filter("before <> items").drop("sighted"))
        snap.commit(batch_id)

    run_available(sighting_stream(spark, source, pattern, max_files_per_trigger), handle, f"{out_path}/checkpoint")
    return snap


def current_baskets(snap: Snapshots) -> DataFrame:
    """The baskets of all plants that are seen somewhere."""
    return snap.read_changes("baskets", CHANGE_SCHEMA, ["plant"]).filter(F.size("items") > 0).select("plant", "items")


def _source(spark: SparkSession, data_dir: str, source: str | None, table: str = "plant_sightings") -> tuple[str, str | None]:
    """The folder to stream from: a landing folder, or the data folder's table, one file or a folder of part files."""
    if source:
        return source, None
    path = table_path(data_dir, table)
    return (path, None) if is_folder(spark, path) else (data_dir, f"{table}.parquet")


def sighting_stream_baskets(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Plant baskets kept current from the sighting stream: ``(plant, items)``."""
    out_path = out_path or fresh_work_path(spark, "sighting_stream_baskets")
    folder, pattern = _source(spark, data_dir, source)
    return current_baskets(presence_stream(spark, folder, out_path, None, pattern, max_files_per_trigger))


def stream_rule_refresh(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.1,
    min_confidence: float = 0.3,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Association rules over the stream-built baskets, current after every batch.

    The counts of frequent itemsets, and of those just beyond them, are kept and
    corrected by the changed baskets; see ``basketry.operators.counting``."""
    out_path = out_path or fresh_work_path(spark, "stream_rule_refresh")
    folder, pattern = _source(spark, data_dir, source)

    def publish(snap: Snapshots, changes: DataFrame) -> None:
        counts = snap.read("counts", mining.ITEMSET_SCHEMA)
        kept = counting.update_counts(counts, changes, current_baskets(snap), min_support)
        counts = snap.stage("counts", kept)
        snap.stage("rules", mining.association_rules(counting.frequent(counts, min_support), min_confidence))

    snap = presence_stream(spark, folder, out_path, publish, pattern, max_files_per_trigger)
    return snap.read("rules", mining.RULE_SCHEMA)


PAIR_SCHEMA = "region_a string, region_b string, plants bigint"


def add_pair_counts(snap: Snapshots, changes: DataFrame) -> DataFrame:
    """Correct the stored table ``pairs`` (regions with themselves included) by the changed baskets."""
    both = snap.read("pairs", PAIR_SCHEMA).unionByName(sim.changed_counts(changes).withColumnRenamed("shared", "plants"))
    return snap.stage("pairs", both.groupBy("region_a", "region_b").agg(F.sum("plants").alias("plants")).filter("plants > 0"))


def stream_pair_counts(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Region co-occurrence counts over the stream-built baskets; an absent
    report removes its plant from every pair it was counted in."""
    out_path = out_path or fresh_work_path(spark, "stream_pair_counts")
    folder, pattern = _source(spark, data_dir, source)

    snap = presence_stream(spark, folder, out_path, add_pair_counts, pattern, max_files_per_trigger)
    return snap.read("pairs", PAIR_SCHEMA).filter("region_a < region_b")


CLASS_SCHEMA = "class_id int, members array<string>, text string"


def stream_cluster_refresh(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seed: int = 123,
    max_iter: int = 100,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Seeded k-means classes of the declared regions, re-fitted on their
    shared-plant counts after every batch."""
    from basketry.plans.regions import positional_seed_table

    out_path = out_path or fresh_work_path(spark, "stream_cluster_refresh")
    folder, pattern = _source(spark, data_dir, source)
    universe = read_table(spark, data_dir, "region_codes").select("code", "pos")
    codes = [r.code for r in universe.orderBy("pos").collect()]
    seeds = positional_seed_table(spark, universe, len(codes), [(0, k, seed)])

    def publish(snap: Snapshots, changes: DataFrame) -> None:
        space = km.GramSpace(sim.whole_gram(add_pair_counts(snap, changes).withColumnRenamed("plants", "shared"), codes))
        result = km.fit(space, seeds, max_iter=max_iter)
        snap.stage("classes", km.class_table(result.assignment).select("class_id", "members", "text"))

    snap = presence_stream(spark, folder, out_path, publish, pattern, max_files_per_trigger)
    return snap.read("classes", CLASS_SCHEMA)


EVIDENCE_SCHEMA = (
    "plant string, region string, status string, present bigint, absent bigint, "
    "sources array<string>, first_present timestamp, last_present timestamp"
)
DECIDED = "struct<observed_at: timestamp, sighting_id: bigint>"


def stream_presence_evidence(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """What speaks for each plant's presence in each region: sightings for and
    against, their sources and times, and the status that the latest one decides.

    Each sighting_id counts once, whenever a copy comes.  The totals are stored
    per pair, and a batch writes only the pairs it changes.
    """
    out_path = out_path or fresh_work_path(spark, "stream_presence_evidence")
    folder, pattern = _source(spark, data_dir, source)
    stream = sg.valid(sighting_stream(spark, folder, pattern, max_files_per_trigger), dedupe=False)
    told = stream.select("sighting_id", arrived(), "plant", "region", "status", "observed_at", "source")
    snap = counting_stream(told, out_path, add_evidence)
    return snap.read_changes("evidence", EVIDENCE_SCHEMA, ["plant", "region"])


def add_evidence(snap: Snapshots, new: DataFrame) -> None:
    """Add valid sightings that were not counted before to the stored table ``evidence``.

    Beside the evidence a pair has ``decided``, the time and id of its deciding sighting."""
    keys, seen = ["plant", "region"], F.col("status") == "present"
    found = new.groupBy(*keys).agg(
        F.max(F.struct("observed_at", "sighting_id", "status")).alias("last"),
        F.count_if(seen).alias("present"),
        F.count_if(F.col("status") == "absent").alias("absent"),
        F.collect_set(F.when(seen, F.col("source"))).alias("sources"),
        F.min(F.when(seen, F.col("observed_at"))).alias("first_present"),
        F.max(F.when(seen, F.col("observed_at"))).alias("last_present"),
    )
    if "evidence" in snap.tables:
        stored = snap.read_changes("evidence", f"{EVIDENCE_SCHEMA}, decided {DECIDED}", keys)
        last = F.struct("decided.observed_at", "decided.sighting_id", "status").alias("last")
        old = stored.select(*keys, F.struct(last, *[c for c in found.columns if c not in [*keys, "last"]]).alias("old"))
        before, now = (lambda c: F.col(f"old.{c}")), F.col
        found = found.join(old, keys, "left").select(
            *keys,
            F.greatest(now("last"), before("last")).alias("last"),
            *[(now(c) + F.coalesce(before(c), F.lit(0))).alias(c) for c in ("present", "absent")],
            F.array_union("sources", F.coalesce(before("sources"), F.array().cast("array<string>"))).alias("sources"),
            F.least(now("first_present"), before("first_present")).alias("first_present"),
            F.greatest(now("last_present"), before("last_present")).alias("last_present"),
        )
    rows = found.select(
        *keys, "last.status", "present", "absent", F.array_sort("sources").alias("sources"), "first_present", "last_present",
        F.struct("last.observed_at", "last.sighting_id").alias("decided"),
    )
    snap.stage_changes("evidence", rows, keys, snap.batch + 1)


RANGE_SCHEMA = "plant string, items array<string>, files bigint, lines bigint"


def text_file_stream(spark: SparkSession, folder: str, encoding: str = "UTF-8", root: str | None = None) -> DataFrame:
    """The text files of a folder as a stream of ``(source_file, encoding, content)``, as ``read_files`` reads them."""
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary").load(folder)
    name = file_name(spark, F.col("_metadata.file_path"), root)
    return files.select(name.alias("source_file"), F.lit(encoding).alias("encoding"), "content")


def keep_plant_ranges(files: DataFrame, out_path: str) -> DataFrame:
    """Keep ``ranges`` current from a stream of whole distribution files; see ``stream_plant_ranges``."""
    once = files.dropDuplicates(["source_file"])
    baskets = line_baskets(file_lines(once).filter(F.col("reason").isNull())).filter("plant <> ''")
    ranges = baskets.groupBy("plant").agg(
        F.array_sort(F.array_remove(F.array_distinct(F.flatten(F.collect_set("items"))), "")).alias("items"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )
    found = changed_rows_stream(ranges.filter(F.size("items") > 0), out_path, "ranges", ["plant"])

    def put_aside(batch: DataFrame, _: int) -> None:
        rejected = file_lines(batch).filter(F.col("reason").isNotNull())
        append_new(rejected.select("source_file", "line_no", "bytes", "reason").distinct(), f"{out_path}/rejected", ["source_file", "line_no"])

    run_available(files, put_aside, f"{out_path}/checkpoint-rejected")
    return found.read_changes("ranges", RANGE_SCHEMA, ["plant"])


def stream_plant_ranges(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each plant's regions over all distribution files so far, with the files and lines that name it.

    The names of files read are stream state, so a file counts once however
    often it is delivered, and a batch writes only the plants in its files.
    Lines and files that can't be decoded go to ``out_path/rejected``.
    ``keep_plant_ranges(text_file_stream(spark, folder), out_path)`` reads text files instead.
    """
    folder, pattern = _source(spark, data_dir, source, "plant_files")
    files = sighting_stream(spark, folder, pattern, max_files_per_trigger, SCHEMAS["plant_files"])
    return keep_plant_ranges(files, out_path or fresh_work_path(spark, "stream_plant_ranges"))


# ---------------------------------------------------------------------------
# Counting jobs


SEEN_SCHEMA = "sighting_id bigint, day int"


def days(ts: Column) -> Column:
    """Days since 1970 of a timestamp in UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int")


def arrived() -> Column:
    """The UTC day on which a sighting arrived, ``arrived``."""
    return days(F.col("received_at")).alias("arrived")


def span(day: Column) -> Column:
    """The stored part that holds a day; unknown days have their own."""
    return F.coalesce(F.floor(day / DAYS_PER_PART).cast("int"), F.lit(-1))


def _parts(rows: DataFrame, day: Column) -> list[int]:
    """The parts that a batch's rows fall into: one row for each span of days."""
    return [r["_part"] for r in rows.select(span(day).alias("_part")).distinct().collect()]


def counting_stream(sightings: DataFrame, out_path: str, count: Callable[[Snapshots, DataFrame], None]) -> Snapshots:
    """Hand each sighting to ``count`` once, in the first batch that holds its id.

    ``sightings`` streams ``sighting_id``, the day it ``arrived`` and what is
    counted of it, and nothing else, as all of it is dealt out by id.  Copies
    repeat their original's ``received_at``, so an id is looked up among
    those that arrived in the same span of days, whenever the copy comes.
    """
    snap = Snapshots(sightings.sparkSession, f"{out_path}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= snap.batch:  # a replayed batch is already committed
            return
        rows = new = batch.dropDuplicates(["sighting_id"]).persist()
        touched = _parts(rows, F.col("arrived")) if "seen" in snap.tables else []
        seen = snap.read("seen", SEEN_SCHEMA, touched)
        if touched:  # otherwise nothing was seen before, and all rows are new
            new = rows.join(seen.select("sighting_id"), "sighting_id", "left_anti").persist()
        ids = new.select("sighting_id", F.col("arrived").alias("day"))
        snap.stage_parts("seen", seen.unionByName(ids), span(F.col("day")), touched)
        count(snap, new.drop("arrived"))
        snap.commit(batch_id)
        new.unpersist()
        rows.unpersist()

    run_available(sightings, handle, f"{out_path}/checkpoint")
    return snap


SKETCH_SCHEMA = "region string, sketch binary"


def stream_region_plant_counts_sketch(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Estimated distinct plants sighted present per region, kept as one sketch each.

    A sketch holds a few kilobytes however many plants it has seen, and seeing
    one again changes nothing, so copies and late rows need no care.  The
    ``sketches`` table below ``out_path/tables`` also answers for several
    regions together (see ``plants_together``).
    """
    out_path = out_path or fresh_work_path(spark, "stream_region_plant_counts_sketch")
    folder, pattern = _source(spark, data_dir, source)
    snap = Snapshots(spark, f"{out_path}/tables")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= snap.batch:  # a replayed batch is already committed
            return
        present = sg.valid(batch, dedupe=False).filter(F.col("status") == "present")
        new = present.groupBy("region").agg(F.hll_sketch_agg("plant").alias("sketch"))
        both = snap.read("sketches", SKETCH_SCHEMA).unionByName(new)
        snap.stage("sketches", both.groupBy("region").agg(F.hll_union_agg("sketch").alias("sketch")))
        snap.commit(batch_id)

    run_available(sighting_stream(spark, folder, pattern, max_files_per_trigger), handle, f"{out_path}/checkpoint")
    return snap.read("sketches", SKETCH_SCHEMA).select("region", F.hll_sketch_estimate("sketch").alias("plants"))


def plants_together(sketches: DataFrame, regions: list[str]) -> DataFrame:
    """One row ``plants``: the estimated distinct plants of several regions, each counted once."""
    return sketches.filter(F.col("region").isin(regions)).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("plants"))


CELL_SCHEMA = "region string, day date, plant string, sightings bigint"
DAILY_SCHEMA = "region string, day date, sightings bigint, plants bigint"


def stream_region_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Present sightings and distinct plants per region and UTC day, late rows included.

    One count per ``(region, day, plant)`` is stored; a batch adds to the days
    it observed and totals only their parts again, while the new counts are at hand.
    """
    out_path = out_path or fresh_work_path(spark, "stream_region_daily_counts")
    folder, pattern = _source(spark, data_dir, source)
    day_part = span(F.unix_date("day"))

    def count(snap: Snapshots, new: DataFrame) -> None:
        touched = _parts(new, F.unix_date("day")) if "cells" in snap.tables else []
        one = new.select("region", "day", "plant", F.lit(1).cast("long").alias("sightings"))
        both = snap.read("cells", CELL_SCHEMA, touched).unionByName(one)
        cells = both.groupBy("region", "day", "plant").agg(F.sum("sightings").alias("sightings")).persist()
        snap.stage_parts("cells", cells, day_part, touched)
        totals = cells.groupBy("region", "day").agg(F.sum("sightings").alias("sightings"), F.count(F.lit(1)).alias("plants"))
        snap.stage_parts("daily", totals, day_part, touched)
        cells.unpersist()

    present = sg.valid(sighting_stream(spark, folder, pattern, max_files_per_trigger), dedupe=False).filter(F.col("status") == "present")
    snap = counting_stream(present.select("sighting_id", arrived(), "region", utc_date(F.col("observed_at")).alias("day"), "plant"), out_path, count)
    return snap.read("daily", DAILY_SCHEMA)


LATE_SCHEMA = (
    "source string, received_day date, sightings bigint, late bigint, early bigint, max_lag_hours double"
)


def stream_late_sightings(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Arrival lag per source and UTC arrival day: counts of sightings, of
    those over a day late and of those stamped after arrival, and the largest
    lag in hours."""
    out_path = out_path or fresh_work_path(spark, "stream_late_sightings")
    folder, pattern = _source(spark, data_dir, source)
    lag = F.unix_micros("received_at") - F.unix_micros("observed_at")

    def count(snap: Snapshots, new: DataFrame) -> None:
        rows = new.select(
            "source",
            "received_day",
            F.lit(1).cast("long").alias("sightings"),
            (F.col("lag") > F.lit(24 * HOUR_MICROS)).cast("long").alias("late"),
            (F.col("lag") < 0).cast("long").alias("early"),
            (F.col("lag").cast("double") / F.lit(float(HOUR_MICROS))).alias("max_lag_hours"),
        )
        both = snap.read("lag", LATE_SCHEMA).unionByName(rows)  # one stored row for each source and day
        sums = [F.sum(c).alias(c) for c in ("sightings", "late", "early")]
        snap.stage("lag", both.groupBy("source", "received_day").agg(*sums, F.max("max_lag_hours").alias("max_lag_hours")))

    timed = sighting_stream(spark, folder, pattern, max_files_per_trigger).filter(F.col("observed_at").isNotNull())
    snap = counting_stream(timed.select("sighting_id", arrived(), "source", utc_date(F.col("received_at")).alias("received_day"), lag.alias("lag")), out_path, count)
    return snap.read("lag", LATE_SCHEMA)
