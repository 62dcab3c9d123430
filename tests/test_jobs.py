"""Jobs on small hand-made tables: reloads, resumed runs, text files and reports."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import kmeans as km
from basketry.operators import mining
from basketry.plans import baskets, patterns, regions, sightings
from basketry.sources.lines import read_files
from basketry.sources.sightings import SIGHTING_SCHEMA
from basketry.sources.tables import SCHEMAS
from conftest import data_root
from helpers import spark_rows

CODES = ["aa1", "bbb", "ccc", "ddd"]


@pytest.fixture
def tables(spark, scratch):
    """Four invented regions: bbb and ccc share plants, ddd has its own, aa1 has none."""
    lines = [("f", 1, "oak,bbb,ccc"), ("f", 2, "elm,bbb,ccc"), ("f", 3, "fir,ddd"), ("f", 4, "ash,ddd,bbb"), ("f", 4, "ash,ddd,bbb"), ("f", 5, "")]
    codes = [(c, i, c, "xx") for i, c in enumerate(CODES)]
    for name, rows in (("plant_lines", lines), ("region_codes", codes)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_reload_after_a_failed_first_write(spark, tables):
    out = f"{tables}/out"
    os.makedirs(f"{out}/_temporary/0")
    first = spark_rows(baskets.basket_table(spark, tables, out))
    assert len(first[1]) == 5
    assert spark_rows(baskets.basket_table(spark, tables, out)) == first


def test_loading_again_adds_nothing(spark, scratch):
    source = f"{data_root()}/sf0.001"
    for job in (baskets.basket_ingest, sightings.sighting_merge):
        out = f"{scratch}/{job.__name__}"
        first = job(spark, source, out_path=out).count()
        assert job(spark, source, out_path=out).count() == first > 0


def test_text_files_load_into_the_basket_table(spark, scratch):
    folder = f"{scratch}/files"
    os.makedirs(folder)
    for name, n in (("a.data", 3000), ("b.data", 10)):
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.writelines(f"plant {i},aaa,b{i % 7}b\r\n" for i in range(n))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # several splits a file
    try:
        table = baskets.load_text_baskets(spark, folder, f"{scratch}/out", root=folder)
        again = baskets.load_text_baskets(spark, folder, f"{scratch}/out", root=folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert table.count() == again.count() == 3010
    assert again.where(F.col("plant") != F.concat(F.lit("plant "), F.col("id"))).count() == 0
    assert again.where("source_file = 'a.data' and id = 2999").first()["items"] == ["aaa", "b3b"]


def test_files_of_equal_names_stay_apart(spark, scratch):
    """Invented files whose names hold characters that paths encode."""
    name = "my plänts+50%.data"
    for folder in ("a", "b"):
        os.makedirs(f"{scratch}/in/{folder}")
        with open(f"{scratch}/in/{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(f"plant {folder},aaa\n")
    loaders = {
        "text": lambda folder, **root: baskets.load_text_baskets(spark, f"{scratch}/in/{folder}", f"{scratch}/text{len(root)}", **root),
        "whole": lambda folder, **root: baskets.load_files(read_files(spark, f"{scratch}/in/{folder}", **root), f"{scratch}/whole{len(root)}"),
    }
    for load in loaders.values():
        for root, start in (({"root": f"{scratch}/in/"}, ""), ({}, f"file:{scratch}/in/")):
            for folder in ("a", "b", "a"):
                table = load(folder, **root)
            assert sorted((r.source_file, r.plant) for r in table.collect()) == [(f"{start}{f}/{name}", f"plant {f}") for f in ("a", "b")]


def test_files_load_in_either_encoding(spark, scratch):
    """Invented files, some deliberately corrupt: both encodings, all line ends, a byte-order mark and stray bytes."""
    text = "café,aaa,,bbb\r\n\n × x\rlast,ccc"
    files = [
        ("a", "UTF-8", b"\xef\xbb\xbf" + text.encode()), ("b", "ISO-8859-1", text.encode("latin-1")), ("c", "UTF-8", b"ok,aaa\ncaf\xe9,aaa\nend,bbb\n"),
        ("d", "UTF-16", "x,aaa".encode("utf-16")), ("e", "UTF-8", b""), ("f", "UTF-8", b"\n"), ("a", "UTF-8", b"\xef\xbb\xbf" + text.encode()),
    ]
    spark.createDataFrame(files, SCHEMAS["plant_files"]).write.parquet(f"{scratch}/plant_files.parquet")
    parsed = [(0, "café", ["aaa", "", "bbb"]), (1, "", []), (2, " × x", []), (3, "last", ["ccc"])]
    want = [("a", *r) for r in parsed] + [("b", *r) for r in parsed] + [("c", 0, "ok", ["aaa"]), ("c", 2, "end", ["bbb"]), ("f", 0, "", [])]
    for _ in range(2):
        table = baskets.distribution_file_load(spark, scratch, f"{scratch}/out")
        assert [tuple(r) for r in table.orderBy("source_file", "id").collect()] == want
        rejected = spark.read.parquet(f"{scratch}/out/rejected").orderBy("source_file").collect()
        assert [(r.source_file, r.line_no, bytes(r.bytes), r.reason) for r in rejected] == [
            ("c", 2, b"caf\xe9,aaa", "invalid_bytes"), ("d", 0, files[3][2], "unknown_encoding")
        ]
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/b", "wb") as file:
        file.write(files[1][2])
    loaded = baskets.load_files(read_files(spark, f"{scratch}/files", "ISO-8859-1", f"{scratch}/files"), f"{scratch}/from_path")
    assert [tuple(r) for r in loaded.orderBy("id").collect()] == [("b", *r) for r in parsed]


def test_new_distribution_list_reads_back(spark, scratch):
    source, out = f"{data_root()}/sf0.001", f"{scratch}/out"
    table = sightings.distribution_update(spark, source, out).orderBy("id").collect()
    pairs = {(r.plant.lower(), i) for r in baskets.basket_ingest(spark, source).collect() for i in r["items"]}
    for r in sightings.sighting_merge(spark, source).collect():
        (pairs.add if r.status == "present" else pairs.discard)((r.plant, r.region))
    assert {(r.plant, i) for r in table for i in r["items"]} == {p for p in pairs if "," not in p[0]}
    assert [r.plant for r in table] == sorted(r.plant for r in table)
    assert [tuple(r)[1:] for r in baskets.baskets(spark, out).orderBy("id").collect()] == [tuple(r)[:3] for r in table]
    parts = sorted(p for p in os.listdir(f"{out}/lines") if p.startswith("part-"))
    text = "".join(open(f"{out}/lines/{p}", encoding="utf-8", newline="").read() for p in parts)
    assert text.split("\n")[:-1] == [r.value for r in table]


def test_saved_passes_of_another_run_are_refused(spark, tables, scratch):
    points = spark.createDataFrame([("p", "x"), ("q", "x"), ("q", "y"), ("r", "z")], "entity string, feature string")
    space = km.FeatureSpace(points, points.select("entity").distinct())
    seeds = lambda *e: spark.createDataFrame([(0, i, x) for i, x in enumerate(e)], "run int, cid int, entity string")
    km.fit(space, seeds("p", "r"), state_dir=f"{scratch}/state")
    km.fit(space, seeds("p", "r"), state_dir=f"{scratch}/state")
    with pytest.raises(ValueError, match="other seeds"):
        km.fit(space, seeds("p", "q"), state_dir=f"{scratch}/state")


def test_pruned_rules_predict_the_same(spark):
    rules = spark.createDataFrame(
        [(["a"], ["d"], 0.5), (["a", "b"], ["d"], 0.6), (["b", "c"], ["d"], 0.6), (["a", "b", "c"], ["e"], 0.9), (["a", "b"], ["c"], 0.9)],
        "antecedent array<string>, consequent array<string>, confidence double",
    )
    left = {(tuple(r.antecedent), r.consequent[0]) for r in mining.without_implied(rules).collect()}
    assert left == {(("a",), "d"), (("b", "c"), "d"), (("a", "b", "c"), "e"), (("a", "b"), "c")}


def test_line_copies_need_no_sort(spark, tables):
    plan = baskets.basket_incidence(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_reports_on_a_small_table(spark, tables):
    report = patterns.itemset_report(spark, tables, n=2, min_support=0.3).collect()
    assert [(r["rank"], r["items"], r["freq"]) for r in report] == [(1, ["bbb", "ccc"], 2), (2, ["bbb"], 3)]
    sample = patterns.sampled_itemsets(spark, tables, fraction=1.0, min_support=0.3)
    assert {(tuple(r["items"]), r["freq"]) for r in sample.collect()} == {(("bbb",), 3), (("ccc",), 2), (("ddd",), 2), (("bbb", "ccc"), 2)}
    profiles = regions.cluster_profiles(spark, tables, k=4).collect()  # every region is a class of its own
    assert {r["plant"] for r in profiles} == {"oak", "elm", "fir", "ash"}
    assert all(r["share"] == 1.0 for r in profiles) and len(profiles) == 3 + 2 + 2
    centroids = regions.initial_centroids(spark, tables, k=4)
    assert centroids.count() == 4


def test_rules_by_lift(spark, tables):
    report = patterns.region_rule_lift_report(spark, tables, n=3, min_support=0.3).collect()
    assert [(r["rank"], r["antecedent"], r["consequent"]) for r in report] == [(1, ["ccc"], ["bbb"]), (2, ["bbb"], ["ccc"])]
    assert report[0]["lift"] == pytest.approx(5 / 3) and report[1]["support"] == 0.4


def test_late_sightings_correct_the_history(spark, scratch):
    """Invented sightings of one pair; the second delivery holds a report from between the first two."""
    day = lambda d: datetime.datetime(2024, 1, 28) + datetime.timedelta(days=d)
    rows = [(i, " Oak", "BBB", status, day(d), day(d), "s", None) for i, status, d in ((1, "present", 0), (2, "present", 9), (3, "absent", 12), (4, "absent", 5))]
    for name, part in (("first", rows[:3]), ("second", rows[3:])):
        spark.createDataFrame(part, SIGHTING_SCHEMA).write.parquet(f"{scratch}/{name}/plant_sightings.parquet")
    load = lambda name: [tuple(r)[2:] for r in sightings.presence_history(spark, f"{scratch}/{name}", f"{scratch}/out").orderBy("valid_from").collect()]
    assert load("first") == [("present", day(0), day(12)), ("absent", day(12), None)]
    late = [("present", day(0), day(5)), ("absent", day(5), day(9)), ("present", day(9), day(12)), ("absent", day(12), None)]
    assert load("second") == late == load("first")


def test_predictions_are_checked_against_sightings(spark, tables):
    """Invented sightings: rules predict ccc for ash, which holds only ddd and bbb."""
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, "Ash", "ccc", "present", at, at, "s", None), (2, "fir", "ccc", "absent", at, at, "s", None), (3, "yew", "ccc", "present", at, at, "s", None)]
    spark.createDataFrame(rows, SIGHTING_SCHEMA).write.parquet(f"{tables}/plant_sightings.parquet")
    found = {r[0]: tuple(r)[1:] for r in sightings.rule_prediction_check(spark, tables, min_support=0.3).collect()}
    assert found == {"bbb": (0, 0, 0, 1, 0, 0), "ccc": (1, 1, 0, 1, 0, 1)}


def test_class_number_equals_silhouettes_by_hand(spark):
    data = f"{data_root()}/sf0.001"
    far = {(r[0], r[1]): r[2] for r in regions.region_distance_matrix(spark, data).collect()}
    got = {r.k: r for r in regions.kmeans_class_number(spark, data, ks=range(3, 5)).collect()}
    groups = [r.members for r in regions.kmeans_classes(spark, data, k=4).collect()]
    widths = []
    for own in groups:
        for x in own:
            mean = lambda group: sum(far[x, y] for y in group if y != x) / max(1, len(group) - (x in group))
            within, beyond = mean(own), min(mean(g) for g in groups if g is not own)
            widths.append((beyond - within) / max(within, beyond) if len(own) > 1 and max(within, beyond) else 0)
    assert got[4].silhouette == pytest.approx(sum(widths) / len(widths)) and got[4].classes == len(groups)
    assert [k for k, r in got.items() if r.best] == [max(got, key=lambda k: got[k].silhouette)]
