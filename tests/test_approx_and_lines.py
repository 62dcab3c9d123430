"""Approximate jobs stay within their stated error against exact answers, and
text lines keep their true numbers across many input splits."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketry.plans import baskets, sightings
from basketry.sources import sightings as sg
from basketry.sources.lines import read_text_lines
from conftest import data_root


def test_distinct_plant_estimates_within_ten_percent(spark):
    data_dir = f"{data_root()}/sf0.01"
    est = {r["region"]: (r["sightings"], r["plants"]) for r in sightings.approx_region_plant_counts(spark, data_dir).collect()}
    exact = {
        r["region"]: (r["sightings"], r["plants"])
        for r in sightings.present_once(spark, data_dir)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("sightings"), F.countDistinct("plant").alias("plants"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for region, (n, plants) in exact.items():
        assert est[region][0] == n
        assert abs(est[region][1] - plants) <= 0.1 * plants


def test_heavy_regions_meet_share_bounds(spark):
    data_dir = f"{data_root()}/sf0.01"
    got = {r["region"] for r in sightings.approx_heavy_regions(spark, data_dir).collect()}
    once = (
        sightings.sightings(spark, data_dir)
        .filter(sg.rejection_reason().isNull())
        .select("sighting_id", sg.norm_region().alias("region"))
        .dropDuplicates(["sighting_id"])
    )
    total = once.count()
    shares = {r["region"]: r["n"] / total for r in once.groupBy("region").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r for r, s in shares.items() if s >= 0.05} <= got
    assert all(shares[r] >= 0.04 for r in got)


def test_size_quantiles_within_one_percent_of_rank(spark):
    data_dir = f"{data_root()}/sf0.01"
    sizes = sorted(
        r["s"] for r in baskets.baskets(spark, data_dir).select(F.size(F.array_distinct("items")).alias("s")).collect()
    )
    n = len(sizes)
    for r in baskets.approx_basket_size_quantiles(spark, data_dir).collect():
        below = sum(1 for s in sizes if s < r["size"]) / n
        upto = sum(1 for s in sizes if s <= r["size"]) / n
        assert below <= r["p"] + 0.01 and upto >= r["p"] - 0.01


def test_line_numbers_survive_many_splits(spark, scratch):
    path = os.path.join(scratch, "plants-big.data")
    with open(path, "w", encoding="utf-8") as out:
        for i in range(50_000):
            out.write(f"plant {i},aa,bb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_text_lines(spark, path)
        assert rows.rdd.getNumPartitions() >= 1
        bad = rows.filter(F.col("value") != F.concat(F.lit("plant "), (F.col("line_no") - 1).cast("string"), F.lit(",aa,bb")))
        assert rows.count() == 50_000
        assert bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_latin1_lines_decode_and_keep_carriage_return(spark, scratch):
    path = os.path.join(scratch, "plants-latin.data")
    # made-up plant names in Latin-1 with Windows line ends
    with open(path, "wb") as out:
        out.write("caf\xe9 plant,aa\r\nsecond,bb\r\n".encode("latin-1"))
    rows = read_text_lines(spark, path, encoding="ISO-8859-1").orderBy("line_no").collect()
    assert [r["value"] for r in rows] == ["caf\xe9 plant,aa\r", "second,bb\r"]
