"""Physical plans: no Python on the row path of the headline jobs, top-k
reports without a full sort, and filters and columns pushed to the scan."""

from __future__ import annotations

import datetime

import pytest

from basketry.plans import baskets, orders, patterns, sightings
from conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return f"{data_root()}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [
        baskets.basket_incidence,
        baskets.item_universe,
        baskets.duplicate_plant_names,
        sightings.sighting_quarantine,
        sightings.atlas_sighting_diff,
        sightings.approx_region_plant_counts,
    ],
)
def test_no_python_on_the_row_path(spark, sf, job):
    plan = plan_of(job(spark, sf))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


def test_top_k_reports_do_not_sort_everything(spark, sf):
    report = patterns.interest_report(spark, sf, n=15)
    plan = plan_of(report)
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan


def test_sighting_scan_reads_only_needed_columns(spark, sf):
    plan = plan_of(sightings.approx_region_plant_counts(spark, sf))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "note" not in scan.split("ReadSchema")[1]
    assert "received_at" not in scan.split("ReadSchema")[1]
    assert "EqualTo(status,present)" in scan


def test_brand_baskets_prune_columns(spark, sf):
    plan = plan_of(orders.order_baskets(spark, sf))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "lineitem" in line:
            schema = line.split("ReadSchema: ")[1]
            assert "l_suppkey" not in schema and "l_partkey" in schema


@pytest.mark.parametrize("shuffles", [3, 2])
def test_sightings_are_dealt_out_once(spark, shuffles):
    """Comparing sightings with the distribution list shuffles them by plant, then only sums or nothing."""
    at = datetime.datetime(2024, 1, 1)
    log = spark.createDataFrame([(1, "oak", "aaa", "present", at), (1, "oak", "aaa", "present", at)], "sighting_id bigint, plant string, region string, status string, observed_at timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        if shuffles == 3:
            plants = spark.createDataFrame([("oak", ["bbb"], ["aaa"])], "plant string, listed array<string>, predicted array<string>")
            found = sightings.compare_by_plant(plants, log)
            rows = {(None, "plant", 1), ("bbb", "listed", 1), ("aaa", "predicted", 1), ("aaa", "predicted present", 1)}
        else:
            plants = spark.createDataFrame([("oak", ["bbb"])], "plant string, listed array<string>")
            found = sightings.screen(log.select("sighting_id", "plant", "region"), plants, spark.createDataFrame([("aaa", ["bbb"])], "region string, beside array<string>"))
            rows = {(1, "oak", "aaa", 1, "near")}
        got, plan = [tuple(r) for r in found.collect()], plan_of(found).split("Initial Plan")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert set(got) == rows and len(got) == len(rows)
    assert plan.count("Exchange hashpartitioning(plant") == 2 and plan.count("Exchange hashpartitioning(") == shuffles
