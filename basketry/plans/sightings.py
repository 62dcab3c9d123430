"""Jobs over the sighting log: the merged presence state, its quarantine,
its difference from the distribution lines and cheap per-region summaries.

The deciding status of a ``(plant, region)`` pair is a max over
``(observed_at, sighting_id)``, so redelivered and late rows need no special
handling there, and the merge reads the log without de-duplicating it first.
Counts, on the other hand, take each sighting_id once.
"""

from __future__ import annotations

import datetime
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.text import clean_items, split_fields, strip_one_cr
from basketry.operators import counting, mining
from basketry.operators.indexing import dense_index
from basketry.plans.baskets import baskets, lines, region_codes, validate_lines
from basketry.plans.patterns import MIN_CONFIDENCE, MIN_SUPPORT
from basketry.plans.regions import nearest_regions
from basketry.session import fresh_work_path, table_path
from basketry.sources import sightings as sg
from basketry.sources.lines import file_lines, line_baskets
from basketry.sources.store import Snapshots, append_new, upsert_latest, write_table
from basketry.sources.tables import read_table

# Relative standard deviation of the distinct-plant sketches (HyperLogLog++).
PLANT_COUNT_RSD = 0.01
HEAVY_SHARE = 0.05


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_sightings")


def presence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deciding sighting of every ``(plant, region)`` with a valid sighting."""
    return sg.deciding(sg.valid(sightings(spark, data_dir), dedupe=False))


def sighting_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Upsert the log into the stored presence table and store its rejects.

    The presence table at ``out_path/presence`` is keyed by ``(plant,
    region)`` and keeps the newest observation; failing sightings go to
    ``out_path/rejected`` with their reason.  Merging the same log again, or
    any part of it, changes neither table.
    """
    out_path = out_path or fresh_work_path(spark, "sighting_merge")
    log = sightings(spark, data_dir)
    append_new(sg.quarantine(log), f"{out_path}/rejected", ["sighting_id"])
    return upsert_latest(
        sg.deciding(sg.valid(log, dedupe=False)),
        f"{out_path}/presence",
        keys=["plant", "region"],
        version=["observed_at", "sighting_id"],
        schema=sg.STATE_SCHEMA,
    )


HISTORY_SCHEMA = "plant string, region string, periods array<struct<valid_from: timestamp, valid_to: timestamp, status: string>>"


def presence_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the log into the stored history of each plant's presence in each region.

    ``out_path`` holds the deciding sighting of every pair and time, and each
    pair's periods.  Both change in one commit, and only pairs with new
    sightings are written.  A sighting that arrives late splits, extends or joins
    the periods around its time, and merging a log again changes nothing.
    """
    store = Snapshots(spark, out_path or fresh_work_path(spark, "presence_history"))
    pair, times = ["plant", "region"], ["plant", "region", "observed_at"]
    new = store.stage_latest("observed", sg.valid(sightings(spark, data_dir), dedupe=False), times, ["sighting_id"], sg.STATE_SCHEMA)
    observed = store.read_changes("observed", sg.STATE_SCHEMA, times).join(new.select(*pair).distinct(), pair, "left_semi")
    spans = F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", "status")))
    store.stage_changes("periods", sg.periods(observed).groupBy(*pair).agg(spans.alias("periods")), pair, store.batch + 1)
    store.commit(store.batch + 1)
    history = store.read_changes("periods", HISTORY_SCHEMA, pair).select(*pair, F.explode("periods").alias("p"))
    return history.select(*pair, "p.status", "p.valid_from", "p.valid_to")


def sighting_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting that fails validation, once, with the first failed rule."""
    return sg.quarantine(sightings(spark, data_dir))


def atlas_pairs(raw_lines: DataFrame) -> DataFrame:
    """Distinct ``(plant, region)`` of the lines, both trimmed and lower-cased,
    empty regions dropped: the form in which sightings name pairs."""
    fields = split_fields(strip_one_cr(F.col("value")))
    return (
        raw_lines.select(
            F.lower(F.trim(F.get(fields, 0))).alias("plant"),
            F.explode(F.slice(fields, 2, F.size(fields))).alias("region"),
        )
        .select("plant", F.lower(F.trim("region")).alias("region"))
        .filter(F.col("region") != "")
        .distinct()
    )


def atlas_sighting_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the lines and the sighting state disagree.

    A listed pair whose deciding sighting is not ``present`` (absent, or never
    sighted), and a sighted-present pair that no line lists.
    """
    atlas = atlas_pairs(lines(spark, data_dir)).withColumn("in_atlas", F.lit(True))
    state = presence_state(spark, data_dir).select("plant", "region", F.col("status").alias("sighted"))
    both = atlas.join(state, ["plant", "region"], "full_outer").select(
        "plant", "region", F.coalesce("in_atlas", F.lit(False)).alias("in_atlas"), "sighted"
    )
    present = F.coalesce(F.col("sighted") == "present", F.lit(False))
    return both.filter(F.col("in_atlas") != present)


def distribution_update(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """A new distribution list: the clean lines' pairs, corrected by the last sighting of each.

    A pair stays or joins if it was last sighted present, or if it is listed and
    was never sighted.  ``out_path`` must be new and becomes a data folder: its
    ``plant_lines`` table holds the list for the other jobs, ``lines`` the same
    as text, part after part in line order, and ``left_out`` the plants whose
    names hold a comma or a line end, with their regions.
    """
    out_path = out_path or fresh_work_path(spark, "distribution_update")
    clean = validate_lines(lines(spark, data_dir)).filter(F.col("reason").isNull())
    listed = clean.select(F.lower("plant").alias("plant"), F.explode("items").alias("region")).distinct()
    state = presence_state(spark, data_dir).select("plant", "region", "status")
    current = listed.join(state, ["plant", "region"], "full_outer").filter(F.coalesce(F.col("status") == "present", F.lit(True)))
    plants = current.groupBy("plant").agg(F.array_sort(F.collect_list("region")).alias("items")).checkpoint()
    unwritable = F.col("plant").rlike("[,\r\n]")
    plants.filter(unwritable).write.parquet(f"{out_path}/left_out")
    kept = plants.filter(~unwritable)
    index, _ = dense_index(kept.select("plant"), "plant", "id")
    table = kept.join(index, "plant").select(
        F.col("id").cast("bigint").alias("id"), "plant", "items", F.concat_ws(",", "plant", "items").alias("value")
    ).checkpoint()
    numbered = table.select(F.lit("distribution.data").alias("source_file"), (F.col("id") + 1).alias("line_no"), "value")
    numbered.write.parquet(table_path(out_path, "plant_lines"))
    table.orderBy("id").select("value").write.text(f"{out_path}/lines")
    return table


def distribution_spans(spark: SparkSession, data_dir: str, first: datetime.date, months: int) -> DataFrame:
    """The plants of the updated distribution list over time: ``(plant, spans)``.

    A span ``(item, at, until)`` says that the plant is listed in a region from the
    month ``at`` until before the month ``until``; month 0 is that of ``first``.
    """
    clean = validate_lines(lines(spark, data_dir)).filter(F.col("reason").isNull())
    month = F.months_between(F.trunc("observed_at", "month"), F.lit(first)).cast("int")
    log = sg.valid(sightings(spark, data_dir), dedupe=False).withColumn("at", F.greatest(month, F.lit(0))).filter(F.col("at") < months)
    listed = clean.select(
        F.lower("plant").alias("plant"), F.explode("items").alias("region"), F.lit(-1).alias("at"),
        F.lit(None).cast("timestamp").alias("observed_at"), F.lit(None).cast("bigint").alias("sighting_id"), F.lit("present").alias("status"),
    )
    # All that follows needs a plant's rows together, so they are dealt out once.
    rows = log.select(*listed.columns).unionByName(listed).filter(~F.col("plant").rlike("[,\r\n]")).repartition("plant")
    known = rows.groupBy("plant", "region", "at").agg(F.max(F.struct("observed_at", "sighting_id", "status"))["status"].alias("status"))
    until = F.lead("at", 1, months).over(Window.partitionBy("plant", "region").orderBy("at"))
    spans = known.withColumn("until", until).withColumn("at", F.greatest("at", F.lit(0))).filter("status = 'present' and at < until")
    return spans.groupBy("plant").agg(F.collect_list(F.struct(F.col("region").alias("item"), "at", "until")).alias("spans"))


def itemset_trend(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, first: datetime.date = datetime.date(2024, 1, 1), months: int = 24, out_path: str | None = None
) -> DataFrame:
    """Which region combinations are frequent in the distribution list as it stood at each month's end.

    The months are stored below ``out_path``.  A later run corrects those that
    late sightings change and leaves the others as they are.
    """
    store = Snapshots(spark, out_path or fresh_work_path(spark, "itemset_trend"))
    schema = "month date, items array<string>, freq bigint, baskets bigint, freq_before bigint"
    found = counting.frequent_over_time(distribution_spans(spark, data_dir, first, months), months, min_support)
    found = found.select(F.add_months(F.lit(first), F.col("at")).alias("month"), "items", "freq", "baskets", "freq_before").checkpoint()
    digest = lambda df: dict(df.groupBy("month").agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).collect())  # one row a month
    old, new = digest(store.read("trend", schema)), digest(found)
    changed = [m for m in old.keys() | new.keys() if old.get(m) != new.get(m)]
    if changed:
        number = lambda m: m.year * 12 + m.month
        store.stage_parts("trend", found.filter(F.col("month").isin(changed)), F.year("month") * 12 + F.month("month"), [number(m) for m in changed])
        store.commit(store.batch + 1)
    return store.read("trend", schema)


def compare_by_plant(plants: DataFrame, log: DataFrame) -> DataFrame:
    """``(region, what, n)``: how many plants are ``listed`` in a region, ``predicted`` there, or sighted
    there unlisted (``predicted present``, ``other absent`` and so on); ``plant`` counts all of them.

    ``plants`` has each plant's ``listed`` and ``predicted`` regions.  Whole plants
    meet, so sightings are dealt out once and no pair of plant and region travels again.
    """
    sighted = sg.deciding(log.select("plant", "region", "observed_at", "sighting_id", "status").repartition("plant")).groupBy("plant").agg(
        F.collect_list(F.struct("region", "status")).alias("sighted")
    )
    counted = lambda region, what: F.struct(region.alias("region"), what.alias("what"))
    unlisted = F.filter("sighted", lambda s: ~F.array_contains("listed", s["region"]))
    side = lambda s: F.when(F.array_contains("predicted", s["region"]), F.lit("predicted ")).otherwise(F.lit("other "))
    marks = F.concat(
        F.array(counted(F.lit(None).cast("string"), F.lit("plant"))),
        F.transform("listed", lambda r: counted(r, F.lit("listed"))),
        F.transform(F.array_except("predicted", "listed"), lambda r: counted(r, F.lit("predicted"))),
        F.coalesce(F.transform(unlisted, lambda s: counted(s["region"], F.concat(side(s), s["status"]))), F.array()),
    )
    return plants.join(sighted, "plant", "left").select(F.inline(marks)).groupBy("region", "what").agg(F.count(F.lit(1)).alias("n"))


def rule_prediction_check(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Per predicted region, how often sightings bear the association rules out.

    Counts pairs that no line lists: those the rules predict, and of them those
    last sighted present (confirmed) or absent (refuted); likewise all others,
    as the rate to compare with.
    """
    found = baskets(spark, data_dir)
    rules = mining.mine(found, min_support).rules(min_confidence)
    same = lambda column: F.lower(F.trim(column))
    regions = rules.select(same(F.get("consequent", 0)).alias("region")).filter("region <> ''").distinct().checkpoint()
    both = lambda column: F.array_remove(F.array_distinct(F.transform(F.flatten(F.collect_set(column)), same)), "")
    plants = mining.predict_from_rules(found, rules, ["plant"]).groupBy(same(F.col("plant")).alias("plant")).agg(
        both("items").alias("listed"), both("prediction").alias("predicted")
    ).filter("plant <> ''")
    log = sg.valid(sightings(spark, data_dir), dedupe=False).join(F.broadcast(regions), "region", "left_semi")
    counts = compare_by_plant(plants, log).checkpoint()
    n_plants = counts.filter("what = 'plant'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    number = lambda what: F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0))
    return regions.join(counts, "region", "left").groupBy("region").agg(
        number("predicted").alias("predicted"), number("predicted present").alias("confirmed"), number("predicted absent").alias("refuted"),
        (F.lit(n_plants) - number("listed") - number("predicted")).alias("others"),
        number("other present").alias("others_confirmed"), number("other absent").alias("others_refuted"),
    )


def present_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``present`` sightings, copies included."""
    log = sightings(spark, data_dir)
    checked = log.filter(sg.rejection_reason().isNull() & (F.col("status") == "present"))
    return checked.select("sighting_id", sg.norm_region().alias("region"), sg.norm_plant().alias("plant"))


def present_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ``present`` sightings, each sighting_id once, narrowed to the
    columns counted before the de-duplicating shuffle."""
    return present_rows(spark, data_dir).distinct()


def approx_region_plant_counts(spark: SparkSession, data_dir: str, rsd: float = PLANT_COUNT_RSD) -> DataFrame:
    """Per region: exact present sightings and a sketch estimate of distinct plants.

    The exact count needs each sighting once, which shuffles the present
    sightings by all their values.  Plants are then counted by one HyperLogLog++
    sketch per region and task, so a large region costs no more than any other.
    """
    return present_once(spark, data_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.approx_count_distinct("plant", rsd).cast("bigint").alias("plants"),
    )


def approx_heavy_regions(spark: SparkSession, data_dir: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Regions holding about ``min_share`` of valid sightings or more.

    One pass: each task estimates the distinct sightings of every region with a
    sketch, to within about one in a hundred, and only sketches are shuffled.  A
    region counts from nine tenths of ``min_share`` on, so none at the share is missed.
    """
    log = sightings(spark, data_dir).filter(sg.rejection_reason().isNull())
    ids = F.approx_count_distinct("sighting_id", 0.01)
    counts = log.groupBy(sg.norm_region().alias("region")).agg(ids.alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counts.filter(F.col("n").cast("double") >= F.lit(0.9 * float(min_share) * total)).select("region")


def region_richness_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many plants grow in each region, those not sighted there yet included.

    Chao's estimate: plants sighted once or twice tell how many were missed."""
    counts = present_once(spark, data_dir).groupBy("region", "plant").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("region").agg(
        F.sum("n").alias("sightings"), F.count(F.lit(1)).alias("plants"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    )
    n, once, twice = (F.col(c).cast("double") for c in ("sightings", "once", "twice"))
    missed = F.when(F.col("twice") > 0, once * once / (2 * F.greatest(twice, F.lit(1.0)))).otherwise(once * (once - 1) / 2)
    return found.withColumn("estimate", F.col("plants") + (n - 1) / n * missed)


def known_ranges(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """What the distribution list says of plants and regions, stored below ``path`` when first asked for.

    ``(plant, listed)`` holds the regions of every listed plant, and ``(region,
    beside)`` the three most similar regions of every declared one.
    """
    store = Snapshots(spark, path)
    if not store.tables:
        fields = split_fields(strip_one_cr(F.col("value")))
        found = lines(spark, data_dir).select(F.lower(F.trim(F.get(fields, 0))).alias("plant"), clean_items(F.slice(fields, 2, F.size(fields))).alias("items"))
        listed = found.filter((F.col("plant") != "") & (F.size("items") > 0)).groupBy("plant").agg(F.array_distinct(F.flatten(F.collect_set("items"))).alias("listed"))
        store.stage("plants", listed)
        codes = region_codes(spark, data_dir).select(F.col("code").alias("region"))
        near = codes.join(nearest_regions(spark, data_dir, 3), "region", "left").groupBy("region").agg(F.collect_set("neighbour").alias("beside"))
        store.stage("regions", near)
        store.commit(0)
    return store.read("plants", "plant string, listed array<string>"), store.read("regions", "region string, beside array<string>")


def screen(present: DataFrame, plants: DataFrame, regions: DataFrame) -> DataFrame:
    """Judge sightings ``(sighting_id, plant, region)``, each once, by the known ranges; see ``sighting_screening``.

    Copies are dropped where their plant's range is, so sightings are dealt out once."""
    near = F.when(F.col("beside").isNotNull(), F.size(F.array_intersect("beside", F.coalesce("listed", F.array().cast("array<string>")))))
    verdict = (
        F.when(F.col("listed").isNull(), "new_plant").when(F.array_contains("listed", F.col("region")), "listed")
        .when(F.col("beside").isNull(), "undeclared").when(near > 0, "near").otherwise("far")
    )
    known = present.join(plants, "plant", "left").join(F.broadcast(regions), "region", "left")
    return known.select("sighting_id", "plant", "region", near.alias("near"), verdict.alias("verdict")).distinct()


def sighting_screening(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Compare sightings with the distribution list, so that plants far from their known range can be reviewed.

    The verdict is the first that applies: ``new_plant`` (no line lists the
    plant), ``listed``, ``undeclared`` (an unknown region), ``near`` (listed in
    one of the three most similar regions) or ``far``.  ``out_path/known`` keeps
    what the list says, so later sightings are screened without the lines, and
    ``out_path/far`` collects the sightings to review, each once.
    """
    out_path = out_path or fresh_work_path(spark, "sighting_screening")
    judged = screen(present_rows(spark, data_dir), *known_ranges(spark, data_dir, f"{out_path}/known"))
    judged = write_table(judged, fresh_work_path(spark, "sighting_verdicts"))
    append_new(judged.filter("verdict = 'far'"), f"{out_path}/far", ["sighting_id"])
    return judged


def name_key(names: pd.Series) -> pd.Series:
    """Names without case, accents, white space at the ends and punctuation."""
    letters = names.str.lower().map(lambda n: [(c, unicodedata.category(c)[0]) for c in unicodedata.normalize("NFD", n)])
    return letters.map(lambda n: " ".join("".join(c if kind in "LN" else " " for c, kind in n if kind != "M").split()))


def plant_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All spellings of plant names in lines, files and sightings, and the commonest spelling of each name."""
    files = file_lines(read_table(spark, data_dir, "plant_files").dropDuplicates(["source_file"])).filter(F.col("reason").isNull())
    listed = baskets(spark, data_dir).select("plant").unionByName(line_baskets(files).select("plant"))
    sighted = sightings(spark, data_dir).filter("plant is not null").select("sighting_id", "plant").distinct()
    count = lambda rows, own: rows.groupBy(F.col("plant").alias("spelling")).agg(F.count(F.lit(1)).alias(own))
    counts = count(listed, "listed").join(count(sighted, "sighted"), "spelling", "full_outer").fillna(0)
    keyed = counts.withColumn("name_key", F.pandas_udf(name_key, "string")("spelling")).filter("name_key <> ''").checkpoint()
    # The least of what is negated is the greatest; equal counts fall back on the spelling.
    best = keyed.groupBy("name_key").agg(F.min(F.struct(-F.col("listed"), -F.col("sighted"), "spelling"))["spelling"].alias("preferred"))
    return keyed.join(best, "name_key").select("spelling", "name_key", "listed", "sighted", "preferred")
