"""Each month's itemsets equal mining the distribution list as it stood then."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.plans import sightings
from conftest import data_root
from helpers import spark_rows


def test_months_equal_full_runs_and_late_sightings_correct_them(spark, scratch):
    data = f"{data_root()}/sf0.001"
    log = spark.read.parquet(f"{data}/plant_sightings.parquet")
    folders = {"early": log.limit(2500), "2024-01-01": log.filter("observed_at < '2024-02-01'"), "2025-03-01": log.filter("observed_at < '2025-04-01'")}
    for name, rows in folders.items():
        os.makedirs(f"{scratch}/{name}")
        os.symlink(f"{data}/plant_lines.parquet", f"{scratch}/{name}/plant_lines.parquet")
        rows.write.parquet(f"{scratch}/{name}/plant_sightings.parquet")
    early = spark_rows(sightings.itemset_trend(spark, f"{scratch}/early", out_path=f"{scratch}/out"))
    trend = sightings.itemset_trend(spark, data, out_path=f"{scratch}/out")
    stored = sorted(os.listdir(f"{scratch}/out/_commits"))
    assert spark_rows(sightings.itemset_trend(spark, data, out_path=f"{scratch}/out")) == spark_rows(trend) != early
    assert sorted(os.listdir(f"{scratch}/out/_commits")) == stored
    assert trend.select("month").distinct().count() == 24
    for month in list(folders)[1:]:
        mined = mining.mine(sightings.distribution_update(spark, f"{scratch}/{month}"), 0.1)
        now = trend.filter(F.col("month") == datetime.date.fromisoformat(month))
        assert spark_rows(now.select("items", "freq")) == spark_rows(mined.itemsets)
        assert {r.baskets for r in now.collect()} == {mined.n_baskets}
    march = {tuple(r["items"]): r.freq for r in trend.filter("month = '2025-03-01'").collect()}
    april = trend.filter("month = '2025-04-01'").collect()
    assert all(march.get(tuple(r["items"]), r.freq_before) == r.freq_before for r in april)
    assert trend.filter("month = '2024-01-01' and freq_before is not null").count() == 0
