"""Range types, screened sightings, name spellings and the stream of distribution files."""

from __future__ import annotations

import datetime
import hashlib
import math
import os
import random

from pyspark.sql import functions as F

from basketry.operators import kmeans as km
from basketry.plans import baskets, regions, sightings
from basketry.sources.tables import SCHEMAS
from basketry.streaming import sightings as streams
from conftest import data_root
from helpers import spark_rows


def test_spread_seeds_equal_a_plain_draw(spark):
    rng = random.Random(4)
    points = {f"p{i}é": sorted(rng.sample("abcdef", rng.randint(0, 4))) for i in range(60)}
    df = spark.createDataFrame(list(points.items()), "entity string, features array<string>")
    drawn = []
    for i in range(70):
        weight = {p: min((len(set(f) ^ set(points[s])) for s in drawn), default=1) for p, f in points.items()}
        u = lambda p: (int(hashlib.md5(f"5:{i}:{p}".encode()).hexdigest()[:13], 16) + 1) / 2**52
        times = [(-math.log(u(p)) / w, p) for p, w in weight.items() if w]
        if not times or i == 6:
            break
        drawn.append(min(times)[1])
    assert km.spread_seeds(df, 6, 5) == drawn
    same = df.withColumn("features", F.array(F.lit("a")))
    assert len(km.spread_seeds(same, 6, 5)) == 1


def test_range_types(spark, scratch):
    data = f"{data_root()}/sf0.001"
    got = {r.plant: r.cid for r in regions.plant_range_types(spark, data, k=4, out_path=f"{scratch}/out").collect()}
    ranges = {}
    for r in regions.declared_pairs(spark, data).collect():
        ranges.setdefault(r.plant, set()).add(r.region)
    assert got.keys() == ranges.keys()
    classes = {}
    for plant, held in ranges.items():
        assert classes.setdefault(frozenset(held), got[plant]) == got[plant]
    assert spark.read.parquet(f"{scratch}/out/status").first().converged
    for r in spark.read.parquet(f"{scratch}/out/types").collect():
        members = [p for p, cid in got.items() if cid == r.cid]
        assert r.plants == len(members) and math.isclose(r.share, sum(r.region in ranges[p] for p in members) / len(members))


def test_screening_equals_the_rules_one_by_one(spark, scratch):
    data = f"{data_root()}/sf0.001"
    listed = {tuple(r) for r in sightings.atlas_pairs(baskets.lines(spark, data)).collect()}
    plants, beside = {p for p, _ in listed}, {}
    for r in regions.nearest_regions(spark, data, 3).collect():
        beside.setdefault(r.region, []).append(r.neighbour)
    got = sightings.sighting_screening(spark, data, f"{scratch}/out").collect()
    assert len(got) == sightings.present_once(spark, data).count()
    for r in got:
        near = sum((r.plant, b) in listed for b in beside[r.region]) if r.region in beside else None
        rules = [("new_plant", r.plant not in plants), ("listed", (r.plant, r.region) in listed), ("undeclared", near is None), ("near", near), ("far", True)]
        assert (r.near, r.verdict) == (near, next(v for v, applies in rules if applies))
    sightings.sighting_screening(spark, data, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/far").count() == sum(r.verdict == "far" for r in got)


def test_name_spellings(spark, scratch):
    """Invented names that differ in case, accents, spaces and punctuation only."""
    at = datetime.datetime(2024, 1, 1)
    tables = {
        "plant_lines": [("f", 1, "acer café,aaa"), ("f", 2, "acer cafe,aaa"), ("f", 2, "acer cafe,aaa"), ("f", 3, "acer cafe,bbb"), ("f", 4, "")],
        "plant_files": [("g", "UTF-8", "Acer  café,aaa\n× ,bbb\n".encode()), ("g", "UTF-8", "Acer  café,aaa\n× ,bbb\n".encode())],
        "plant_sightings": [(i, plant, "aaa", "present", at, at, "s", None) for i, plant in ((1, "ACER-CAFÉ "), (1, "ACER-CAFÉ "), (2, None), (3, "ilex"), (4, "Ilex"))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = {r.spelling: tuple(r)[1:] for r in sightings.plant_name_spellings(spark, scratch).collect()}
    acer = lambda listed, sighted: ("acer cafe", listed, sighted, "acer cafe")
    assert got == {
        "acer café": acer(1, 0), "acer cafe": acer(2, 0), "Acer  café": acer(1, 0), "ACER-CAFÉ ": acer(0, 1),
        "ilex": ("ilex", 0, 1, "Ilex"), "Ilex": ("ilex", 0, 1, "Ilex"),
    }


def plain_ranges(table) -> dict:
    out = {}
    for r in table.collect():
        items, files, lines = out.get(r.plant, (set(), set(), 0))
        out[r.plant] = items | set(r["items"]) - {""}, files | {r.source_file}, lines + 1
    return {p: (sorted(i), len(f), n) for p, (i, f, n) in out.items() if p and i}


def test_file_stream_keeps_ranges(spark, scratch):
    source = f"{data_root()}/odd"
    files = spark.read.parquet(f"{source}/plant_files.parquet")
    names = sorted(r.source_file for r in files.select("source_file").distinct().collect())
    for half in (names[: len(names) // 2], names[len(names) // 3 :]):  # some files come again
        files.filter(F.col("source_file").isin(half)).repartition(3).write.mode("append").parquet(f"{scratch}/landing")
        got = streams.stream_plant_ranges(spark, source, f"{scratch}/out", f"{scratch}/landing", max_files_per_trigger=2)
    want = baskets.distribution_file_load(spark, source, f"{scratch}/load")
    assert {r.plant: tuple(r)[1:] for r in got.collect()} == plain_ranges(want)
    rejected = lambda path: spark_rows(spark.read.parquet(f"{scratch}/{path}/rejected"))
    assert rejected("out") == rejected("load")


def test_text_files_stream_into_ranges(spark, scratch):
    """Invented files, one with a stray byte."""
    os.makedirs(f"{scratch}/in")
    for name, text in (("a b.data", b"oak,aaa\nelm\n"), ("c.data", b"oak,bbb,,aaa\nelm,\xe9\n")):
        with open(f"{scratch}/in/{name}", "wb") as file:
            file.write(text)
        got = streams.keep_plant_ranges(streams.text_file_stream(spark, f"{scratch}/in", root=f"{scratch}/in"), f"{scratch}/out")
    assert [tuple(r) for r in got.collect()] == [("oak", ["aaa", "bbb"], 2, 2)]
    assert [r.source_file for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == ["c.data"]
