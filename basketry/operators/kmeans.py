"""Seeded k-means (Lloyd's algorithm) over 0/1 presence vectors, exactly.

A centroid is kept as integers: its member count ``n`` and, per feature, the
number of members having it (``S[f]``).  For a point with feature set ``x``

    dist2 = (n^2 |x| - 2 n sum_{f in x} S[f] + sum_f S[f]^2) / n^2

so each distance is an integer numerator over ``n^2``.  The nearest centroid is
chosen by exact cross-multiplication in ``decimal(38, 0)``, ties going to the
lowest cid, and a distance becomes a double only once, at the end.

Three physical plans compute ``sum_{f in x} S[f]``:

* ``GramSpace`` for a small point set (declared regions): with ``G = X^T X``,
  ``sum_{f in x} S_c[f] = sum_{m in c} G[x, m]``.  ``G`` is computed once from
  the data; every pass then works on ``E x E`` numbers, whatever the number of
  features.
* ``IndexedSpace`` for many points over few features: each point holds its
  feature indices and the ``k x D`` totals (size checked) travel inside the
  plan, so a pass scores points row by row with no join or shuffle of points.
* ``FeatureSpace`` for many points over many features: per-cluster feature
  totals are joined to the long ``(entity, feature)`` table.  The totals are
  broadcast only when a count shows they fit; otherwise the join shuffles on
  the feature.

Several independent runs (a grid of ``k`` and seeds) share every pass: the run
id is one more key, so a sweep costs about as many Spark jobs as its longest
run.

What a pass keeps, below the session's checkpoint folder, depends on the plan.
``GramSpace`` keeps the assignment of its few points and ``IndexedSpace`` the
``k x D`` centroid totals, each as one small JSON file per pass (the next
assignment is a function of them); ``FeatureSpace`` writes each pass's
assignment table.  Either way the lineage is cut after every pass, a lost
executor costs at most one pass, and a stopped fit resumes from its last
completed pass with the same result.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from pyspark.sql.window import Window

from basketry.session import fresh_work_path, list_dir, path_exists, read_text, write_text

EXACT = "decimal(38,0)"

# Largest per-cluster totals table broadcast to the point-side join.
MAX_BROADCAST_TOTALS = 2_000_000
# Largest number of (run, cid) centroid summaries expanded beside each point.
MAX_CENTROIDS = 100_000
# Largest number of per-feature centroid totals that travel inside the plan.
MAX_CENTROID_CELLS = 200_000
# Centroid totals that a task looks up at a time.
MOST_TERMS = 1 << 22


def positional_seeds(n_points: int, k: int, seed: int) -> list[int]:
    """Positions drawn as Python 3's ``random.seed(seed); random.sample(range(n), k)``."""
    if not 1 <= k <= n_points:
        raise ValueError(f"k must lie in 1..{n_points}, got {k}")
    return random.Random(seed).sample(range(n_points), k)


def hash_seed_key(seed: int, entity) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<entity>'``, the order of hash seeding."""
    return F.md5(F.concat(F.lit(f"{seed}:"), entity.cast("string")))


def hash_seeds(points: DataFrame, entity_col: str, k: int, seed: int, n_points: int | None = None) -> DataFrame:
    """The first ``k`` points by ``md5('<seed>:<point>')``, ties by point; ``cid`` in that order.

    Planned as a top-k: each task keeps its best ``k`` candidates.
    """
    if n_points is None:
        n_points = points.count()
    if not 1 <= k <= n_points:
        raise ValueError(f"k must lie in 1..{n_points}, got {k}")
    key = hash_seed_key(seed, F.col(entity_col))
    order = [key.asc(), F.col(entity_col).asc()]
    top = points.select(entity_col).orderBy(*order).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("cid"), entity_col
    )


def spread_seeds(points: DataFrame, k: int, seed: int) -> list[str]:
    """Up to ``k`` points drawn one after another, each with a chance in
    proportion to its squared distance to the nearest one drawn before.

    ``points`` has ``entity`` and its distinct ``features``.  The draw is an
    exponential race: each point's time is ``-ln(u) / w`` for its weight and a
    uniform ``u`` hashed from seed, draw and name, so reruns agree, and one scan
    finds the winner.  Drawing ends early when all points lie on a seed.
    """
    drawn: list[tuple[str, list]] = []
    for i in range(k):
        shared = lambda held: F.size(F.array_intersect("features", F.array(*[F.lit(f) for f in held]))) if held else F.lit(0)
        apart = [F.size("features") + F.lit(len(held)) - 2 * shared(held) for _, held in drawn]
        weight = F.array_min(F.array(*apart)) if apart else F.lit(1)
        text = F.md5(F.concat(F.lit(f"{seed}:{i}:"), F.col("entity").cast("string")))
        uniform = (F.conv(F.substring(text, 1, 13), 16, 10).cast("double") + 1) / float(1 << 52)
        race = points.select("entity", "features", weight.alias("w")).filter("w > 0")
        first = race.orderBy((-F.log(uniform) / F.col("w")).asc(), F.col("entity").asc()).select("entity", "features").first()
        if first is None:
            break
        drawn.append((first.entity, first.features))
    return [entity for entity, _ in drawn]


# ---------------------------------------------------------------------------
# Distance plans


class _ByDistances:
    """Passes planned from a ``distances`` table of every point and centroid,
    reduced to the nearest centroid by a group per point."""

    extra: list[str] = []

    def first(self, seeds: DataFrame) -> DataFrame:
        return nearest(self.distances(seeds), pins=seeds)

    def step(self, assign: DataFrame) -> DataFrame:
        current = assign.select("run", "entity", "cid")
        new = nearest(self.distances(current))
        old = current.withColumnRenamed("cid", "_old")
        return new.join(old, ["run", "entity"]).select(
            "run", "entity", "cid", "num", "den", (F.col("cid") != F.col("_old")).alias("_moved")
        )

    def own(self, assign: DataFrame) -> DataFrame:
        current = assign.select("run", "entity", "cid")
        return self.distances(current).join(current, ["run", "entity", "cid"])


class GramSpace(_ByDistances):
    """Points few enough to hold their Gram matrix ``(x, m, g)``, zeros included."""

    def __init__(self, gram: DataFrame):
        self.g = gram.select(
            F.col(gram.columns[0]).alias("x"), F.col(gram.columns[1]).alias("m"), F.col("shared").alias("g")
        ).checkpoint()
        self.sizes = self.g.filter(F.col("x") == F.col("m")).select("x", F.col("g").alias("size"))

    def entities(self) -> DataFrame:
        return self.sizes.select(F.col("x").alias("entity"))

    # -- the assignment-state loop ----------------------------------------

    def _gram_rows(self) -> tuple[DataFrame, list]:
        """One row per point: its position and its Gram row as an array, in
        point order.  The point set was bounded when the Gram matrix was built."""
        spark = self.g.sparkSession
        names = [r["x"] for r in self.sizes.orderBy("x").collect()]
        index = spark.createDataFrame(
            list(enumerate(names)), f"_i int, x {self.g.schema['x'].dataType.simpleString()}"
        )
        rows = (
            self.g.join(F.broadcast(index.withColumnRenamed("x", "m").withColumnRenamed("_i", "_mi")), "m")
            .groupBy("x")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("_mi", "g"))), lambda e: e["g"]).alias("gx"))
            .join(F.broadcast(index), "x")
            .checkpoint()
        )
        return rows, names

    @staticmethod
    def _dot(assigned: F.Column, cid: F.Column) -> F.Column:
        """Sum of this row's Gram entries over the members of ``cid``."""
        return F.aggregate(
            F.arrays_zip(F.col("gx").alias("g"), assigned.alias("a")),
            F.lit(0).cast("bigint"),
            lambda acc, e: acc + F.when(e["a"] == cid, e["g"]).otherwise(F.lit(0).cast("bigint")),
        )

    def _pass(self, rows: DataFrame, runs: list, assign: dict, pins: dict | None) -> tuple[DataFrame, dict]:
        """Distances of every point to the clusters of ``assign`` (run -> cid per
        point position, -1 for none): ``(run, _i, x, b)`` with ``b`` the nearest
        ``(cid, num, den)``; pinned points keep their cid.

        Each run's assignment is a small row; exploding it by position and
        joining the broadcast Gram rows on that position gives one row per run
        and point, spread over all shuffle partitions.
        """
        spark = rows.sparkSession
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        state = spark.createDataFrame(
            [(r, assign[r], pins[r] if pins is not None else None) for r in runs],
            "run int, _a array<int>, _p array<int>",
        )
        grid = (
            state.select("run", "_a", "_p", F.posexplode("_a").alias("_i", "_self"))
            .join(F.broadcast(rows), "_i")
            .repartition(parts, "run", "_i")
        )
        sizes = {r: {} for r in runs}
        for r in runs:
            for c in assign[r]:
                if c >= 0:
                    sizes[r][c] = sizes[r].get(c, 0) + 1
        own = self._dot(F.col("_a"), F.col("_self"))
        sq = {
            (q["run"], q["_self"]): q["sq"]
            for q in grid.filter(F.col("_self") >= 0).groupBy("run", "_self").agg(F.sum(own).alias("sq")).collect()
        }
        cents = spark.createDataFrame(
            [(r, [[c, n, sq.get((r, c), 0)] for c, n in sorted(sizes[r].items())]) for r in runs],
            "run int, _c array<array<bigint>>",
        )
        scored = grid.join(F.broadcast(cents), "run")
        mine = F.col("_c")
        if pins is not None:
            pin = F.get("_p", F.col("_i"))
            mine = F.when(pin >= 0, F.filter(mine, lambda c: c[0] == pin)).otherwise(mine)
        size = F.get("gx", F.col("_i")).cast(EXACT)

        def score(c):
            n = c[1].cast(EXACT)
            num = n * n * size - F.lit(2).cast(EXACT) * n * self._dot(F.col("_a"), c[0].cast("int")).cast(EXACT) + c[2].cast(EXACT)
            return F.struct(c[0].cast("int").alias("cid"), num.alias("num"), (n * n).alias("den"))

        none = F.lit(None).cast(f"struct<cid:int,num:{EXACT},den:{EXACT}>")
        best = F.aggregate(
            F.transform(mine, score),
            none,
            lambda acc, y: F.when(acc.isNull() | (y["num"] * acc["den"] < acc["num"] * y["den"]), y).otherwise(acc),
        )
        return scored.select("run", "_i", "x", best.alias("b")), sizes

    def fit_passes(self, seeds: DataFrame, max_iter: int, state_dir: str, stop_after: int | None) -> "KMeansResult":
        """Lloyd's passes keeping the assignment of the few points as state.

        A pass is two small jobs over the point rows: per-cluster sums of the
        members' Gram entries, then the nearest centroid of every point.  The
        assignment and run status are written after each pass as one small
        JSON file; a later call resumes from the last one.
        """
        spark = seeds.sparkSession
        rows, names = self._gram_rows()
        where = {x: i for i, x in enumerate(names)}
        runs = sorted(r["run"] for r in seeds.select("run").distinct().collect())
        seed_rows = seeds.collect()
        start = {r: [-1] * len(names) for r in runs}
        for q in seed_rows:
            start[q["run"]][where[q["entity"]]] = q["cid"]
        history, status = [start], {}
        done = sorted(
            int(name[len("pass-"):-len(".json")])
            for name in list_dir(spark, state_dir)
            if name.startswith("pass-") and name.endswith(".json")
        )
        for p in done:
            record = json.loads(read_text(spark, f"{state_dir}/pass-{p:05d}.json"))
            history.append({int(r): a for r, a in record["assign"].items()})
            status = {int(r): tuple(v) for r, v in record["status"].items()}
        ran = 0
        while True:
            p = len(history)
            active = [r for r in runs if r not in status or (not status[r][1] and status[r][0] < max_iter)]
            if not active or (stop_after is not None and ran >= stop_after):
                break
            scored, _ = self._pass(rows, active, history[-1], start if p == 1 else None)
            new = {r: list(history[-1][r]) for r in runs}
            for q in scored.select("run", "_i", "b.cid").collect():
                new[q["run"]][q["_i"]] = q["cid"]
            for r in active:
                status[r] = (p, p > 1 and new[r] == history[-1][r])
            history.append(new)
            write_text(
                spark,
                f"{state_dir}/pass-{p:05d}.json",
                json.dumps({"assign": {str(r): a for r, a in new.items()}, "status": {str(r): list(v) for r, v in status.items()}}),
            )
            ran += 1
        if len(history) < 2:
            raise ValueError("no pass has run")
        final = history[-1]
        scored, _ = self._pass(rows, runs, final, final)
        own = scored.select("run", F.col("x").alias("entity"), "b.cid", "b.num", "b.den")
        return _result(spark, own, status, state_dir)

    def distances(self, assign: DataFrame) -> DataFrame:
        """``(run, entity, cid, num, den)`` for every point and non-empty cluster."""
        members = assign.select("run", F.col("entity").alias("m"), "cid")
        dot = self.g.join(members, "m").groupBy("run", "x", "cid").agg(F.sum("g").alias("dot"))
        n = members.groupBy("run", "cid").agg(F.count(F.lit(1)).alias("n"))
        own = members.withColumnRenamed("m", "x")
        sq = dot.join(own, ["run", "x", "cid"]).groupBy("run", "cid").agg(F.sum("dot").alias("sq"))
        stats = n.join(sq, ["run", "cid"])
        return _numerators(
            dot.join(F.broadcast(stats), ["run", "cid"]).join(F.broadcast(self.sizes), "x"), "x"
        )


class FeatureSpace(_ByDistances):
    """Many points as a long ``(entity, feature)`` table plus the point list."""

    def __init__(self, incidence: DataFrame, entities: DataFrame):
        self.incidence = incidence.select("entity", "feature")
        sizes = self.incidence.groupBy("entity").agg(F.count(F.lit(1)).alias("size"))
        self.points = (
            entities.select("entity")
            .join(sizes, "entity", "left")
            .select("entity", F.coalesce("size", F.lit(0)).alias("size"))
            .checkpoint()
        )

    def entities(self) -> DataFrame:
        return self.points.select("entity")

    def totals(self, assign: DataFrame) -> DataFrame:
        """``(run, cid, feature, s)``: members of each cluster having each feature."""
        return (
            self.incidence.join(assign.select("run", "entity", "cid"), "entity")
            .groupBy("run", "cid", "feature")
            .agg(F.count(F.lit(1)).alias("s"))
        )

    def distances(self, assign: DataFrame) -> DataFrame:
        totals = self.totals(assign).checkpoint()
        n = assign.groupBy("run", "cid").agg(F.count(F.lit(1)).alias("n"))
        return self.against(totals, n)

    def against(self, totals: DataFrame, n: DataFrame) -> DataFrame:
        """Distances of these points to centroids given as feature totals
        ``(run, cid, feature, s)`` and member counts ``(run, cid, n)``; the
        centroids may come from other data, so features of either side count."""
        sq = totals.groupBy("run", "cid").agg(F.sum(F.col("s") * F.col("s")).alias("sq"))
        cents = n.join(sq, ["run", "cid"], "left").select(
            "run", "cid", "n", F.coalesce("sq", F.lit(0)).alias("sq")
        ).collect()
        if len(cents) > MAX_CENTROIDS:
            raise ValueError(f"{len(cents)} centroids exceed {MAX_CENTROIDS}")
        side = F.broadcast(totals) if totals.count() <= MAX_BROADCAST_TOTALS else totals
        dot = (
            self.incidence.join(side, "feature")
            .groupBy("run", "entity", "cid")
            .agg(F.sum("s").alias("dot"))
        )
        cent_array = F.array(
            *[
                F.struct(
                    F.lit(r["run"]).cast("int").alias("run"),
                    F.lit(r["cid"]).cast("int").alias("cid"),
                    F.lit(r["n"]).cast("bigint").alias("n"),
                    F.lit(r["sq"]).cast("bigint").alias("sq"),
                )
                for r in cents
            ]
        ) if cents else F.array().cast("array<struct<run:int,cid:int,n:bigint,sq:bigint>>")
        grid = self.points.select("entity", "size", F.explode(cent_array).alias("c")).select(
            "entity", "size", "c.run", "c.cid", "c.n", "c.sq"
        )
        joined = grid.join(dot, ["run", "entity", "cid"], "left").withColumn(
            "dot", F.coalesce("dot", F.lit(0))
        )
        return _numerators(joined.withColumnRenamed("entity", "x"), "x")


class IndexedSpace:
    """Many points over few features: each point holds the ascending indices
    of its features, and the centroids travel with the plan.

    A pass first sums, per cluster, the members having each feature (one
    aggregation whose result has at most ``k x D`` rows, checked against
    ``max_cells``), then scores every point against every centroid inside
    its own row and keeps the nearest.  Points are never shuffled or joined,
    so a pass costs one scan of the assignment and one small aggregation.
    """

    extra = ["idx"]

    def __init__(
        self,
        incidence: DataFrame,
        entities: DataFrame,
        max_cells: int = MAX_CENTROID_CELLS,
        names: list | None = None,
    ):
        spark = incidence.sparkSession
        if names is None:
            names = _bounded_features(incidence, max_cells)
        self.d = len(names)
        self.max_cells = max_cells
        if self.d > max_cells:
            raise ValueError(f"{self.d} features exceed {max_cells} centroid cells")
        # At most max_cells features (checked above): number them in order.
        names = sorted(names)
        index = spark.createDataFrame(
            [(f, i) for i, f in enumerate(names)], incidence.select("feature").schema.add("_f", IntegerType())
        )
        held = (
            incidence.select("entity", "feature")
            .join(F.broadcast(index), "feature")
            .groupBy("entity")
            .agg(F.array_sort(F.collect_list("_f")).alias("idx"))
        )
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.points = (
            entities.select("entity")
            .join(held, "entity", "left")
            .select("entity", F.coalesce("idx", F.array().cast("array<int>")).alias("idx"))
            .repartition(parts, "entity")
            .checkpoint()
        )
        self.exact = EXACT
        self.clusters: int | None = None
        self.checksums: dict[int, int] = {}

    def entities(self) -> DataFrame:
        return self.points.select("entity")

    def _cells(self, rows: DataFrame) -> tuple[dict, dict]:
        """Member counts and per-feature totals of ``(run, cid, idx[, _moved])``
        rows, gathered by one aggregation of at most ``clusters x D`` cells;
        also the number of moved points per run."""
        # Clusters only vanish after the seeds, so one count bounds every pass.
        if self.clusters is None:
            self.clusters = rows.select("run", "cid").distinct().count()
        if self.clusters * self.d > self.max_cells:
            raise ValueError(f"{self.clusters} centroids of {self.d} features exceed {self.max_cells} cells")
        tags = F.array(F.lit(-1))
        if "_moved" in rows.columns:
            tags = F.when(F.col("_moved"), F.array(F.lit(-1), F.lit(-2))).otherwise(tags)
        # A 32-bit hash per point and cluster, summed per run: equal
        # assignments always have equal sums.
        mark = F.xxhash64("entity", "cid").bitwiseAND(F.lit(0xFFFFFFFF)) if "entity" in rows.columns else F.lit(0)
        cells = (
            rows.select("run", "cid", mark.alias("h"), F.explode(F.concat(tags, "idx")).alias("f"))
            .groupBy("run", "cid", "f")
            .agg(F.count(F.lit(1)).alias("c"), F.sum("h").alias("h"))
        )
        return self._gathered(cells)

    def _gathered(self, cells: DataFrame) -> tuple[dict, dict]:
        """The centroids in at most ``clusters x D`` cells ``(run, cid, f, c, h)``."""
        cents, moved, self.checksums = {}, {}, {}
        for r in cells.collect():
            key = (r["run"], r["cid"])
            entry = cents.setdefault(key, [0, [0] * self.d])
            if r["f"] == -1:
                entry[0] = r["c"]
                self.checksums[r["run"]] = self.checksums.get(r["run"], 0) + int(r["h"])
            elif r["f"] == -2:
                moved[r["run"]] = moved.get(r["run"], 0) + r["c"]
            else:
                entry[1][r["f"]] = r["c"]
        return cents, moved

    def _literal(self, cents: dict) -> F.Column:
        """Centroids ``{(run, cid): [n, totals]}`` as one array literal of
        ``(run, cid, n, sq, s)`` in run and cid order."""
        structs = [
            F.struct(
                F.lit(key[0]).cast("int").alias("run"),
                F.lit(key[1]).cast("int").alias("cid"),
                F.lit(n).cast("bigint").alias("n"),
                F.lit(sum(v * v for v in tot)).cast("bigint").alias("sq"),
                F.lit(tot).cast("array<bigint>").alias("s"),
            )
            for key, (n, tot) in sorted(cents.items())
        ]
        if not structs:
            return F.array().cast("array<struct<run:int,cid:int,n:bigint,sq:bigint,s:array<bigint>>>")
        return F.array(*structs)

    def _use(self, *cent_sets: dict) -> None:
        """Exact in longs while every product of the comparison stays below 2^62."""
        n_max = max((n for cents in cent_sets for n, _ in cents.values()), default=1)
        self.exact = "bigint" if 2 * n_max**4 * (self.d + 1) < 2**62 else EXACT

    def _centroids(self, members: DataFrame) -> F.Column:
        cents, _ = self._cells(members)
        self._use(cents)
        return self._literal(cents)

    def _score(self, c: F.Column) -> F.Column:
        t = self.exact
        idx = F.col("idx")
        dot = F.aggregate(idx, F.lit(0).cast("bigint"), lambda acc, f: acc + c["s"][f])
        n = c["n"].cast(t)
        num = n * n * F.size(idx).cast(t) - F.lit(2).cast(t) * n * dot.cast(t) + c["sq"].cast(t)
        return F.struct(c["cid"].alias("cid"), num.alias("num"), (n * n).alias("den"))

    def _nearest(self, cents: F.Column, pin: F.Column | None = None) -> F.Column:
        """The nearest centroid of the row's run as ``(cid, num, den)``, each
        candidate scored once; ties keep the earlier, lower cid."""
        mine = F.filter(cents, lambda c: c["run"] == F.col("run"))
        if pin is not None:
            pinned = F.filter(mine, lambda c: c["cid"] == pin)
            mine = F.when(pin.isNotNull(), pinned).otherwise(mine)
        none = F.lit(None).cast(f"struct<cid:int,num:{self.exact},den:{self.exact}>")
        return F.aggregate(
            F.transform(mine, self._score),
            none,
            lambda acc, y: F.when(acc.isNull() | (y["num"] * acc["den"] < acc["num"] * y["den"]), y).otherwise(acc),
        )

    def first(self, seeds: DataFrame) -> DataFrame:
        members = seeds.join(self.points, "entity").select("run", "cid", "idx")
        cents = self._centroids(members)
        runs = sorted(r["run"] for r in seeds.select("run").distinct().collect())
        rows = self.points.select("entity", "idx", F.explode(F.array(*[F.lit(r) for r in runs])).alias("run"))
        pins = F.broadcast(seeds.select("run", "entity", F.col("cid").alias("_pin")))
        best = self._nearest(cents, F.col("_pin"))
        return rows.join(pins, ["run", "entity"], "left").select(
            "run", "entity", "idx", best.alias("b")
        ).select("run", "entity", "b.cid", *_exact_fraction("b"), "idx")

    def step(self, assign: DataFrame) -> DataFrame:
        cents = self._centroids(assign.select("run", "cid", "idx"))
        return assign.select(
            "run", "entity", "idx", F.col("cid").alias("_old"), self._nearest(cents).alias("b")
        ).select(
            "run", "entity", "b.cid", *_exact_fraction("b"), "idx", (F.col("b.cid") != F.col("_old")).alias("_moved")
        )

    def own(self, assign: DataFrame) -> DataFrame:
        cents = self._centroids(assign.select("run", "cid", "idx"))
        best = self._nearest(cents, F.col("cid"))
        return assign.select("run", "entity", "idx", "cid", best.alias("b")).select(
            "run", "entity", "cid", *_exact_fraction("b")
        )


    # -- the centroid-state loop -------------------------------------------

    def _rows(self, runs: list[int]) -> DataFrame:
        return self.points.select("entity", "idx", F.explode(F.array(*[F.lit(r) for r in runs])).alias("run"))

    def _pinned(self, runs: list[int], pins: DataFrame | None) -> DataFrame:
        """``(run, entity, h, idx, pin)``: every point in each run, with its hash and the cid that a seed keeps."""
        rows = self._rows(runs).withColumn("h", F.xxhash64("entity"))
        if pins is None:
            return rows.withColumn("pin", F.lit(None).cast("int"))
        return rows.join(F.broadcast(pins.withColumnRenamed("_pin", "pin")), ["run", "entity"], "left")

    def _scan(self, runs: list[int], cents: dict, pins: DataFrame | None) -> DataFrame:
        """One pass: assign every point to its nearest centroid and total the new
        clusters, as cells ``(run, cid, f, c, h)`` like those of ``_cells``."""
        d, centres = self.d, {r: Centres(cents, r, self.d) for r in runs}

        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {r: np.zeros((len(c.cids), d), np.int64) for r, c in centres.items()}
            count, marks = ({r: np.zeros(len(c.cids), np.int64) for r, c in centres.items()} for _ in range(2))
            for run, rows, flat, sizes in _by_run(batches, centres):
                own, k = centres[run].nearest(flat, sizes, rows.column("pin")), len(centres[run].cids)
                sums[run] += np.bincount(np.repeat(own, sizes) * d + flat, minlength=k * d).reshape(k, d)
                count[run] += np.bincount(own, minlength=k)
                np.add.at(marks[run], own, _marks(rows.column("h").to_numpy(), centres[run].cids[own]))
            for run, c in centres.items():
                which, f = np.nonzero(sums[run])
                some = np.flatnonzero(count[run])
                yield pa.RecordBatch.from_pydict({
                    "run": pa.array(np.full(len(which) + len(some), run), pa.int32()),
                    "cid": pa.array(c.cids[np.append(which, some)], pa.int32()),
                    "f": pa.array(np.append(f, np.full(len(some), -1)), pa.int32()),
                    "c": pa.array(np.append(sums[run][which, f], count[run][some])),
                    "h": pa.array(np.append(np.zeros(len(which), np.int64), marks[run][some])),
                })

        rows = self._pinned(runs, pins).select("run", "h", "idx", "pin")
        cells = rows.mapInArrow(total, "run int, cid int, f int, c bigint, h bigint")
        return cells.groupBy("run", "cid", "f").agg(F.sum("c").alias("c"), F.sum("h").alias("h"))

    def _moved(self, runs: list[int], older: dict, prev: dict, pins: DataFrame | None) -> dict:
        """Points per run whose nearest centroid differs between two centroid
        sets: the exact test of a repeated pass."""
        first, then = ({r: Centres(cents, r, self.d) for r in runs} for cents in (older, prev))

        def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run, rows, flat, sizes in _by_run(batches, first):
                old = first[run].cids[first[run].nearest(flat, sizes, rows.column("pin"))]
                new = then[run].cids[then[run].nearest(flat, sizes)]
                yield pa.RecordBatch.from_pydict({"run": pa.array([run], pa.int32()), "moved": pa.array([int((old != new).sum())])})

        found = self._pinned(runs, pins).select("run", "idx", "pin").mapInArrow(differ, "run int, moved bigint")
        return dict(found.groupBy("run").agg(F.sum("moved")).collect())

    def _final(self, runs: list[int], prev: dict, last: dict, pins: DataFrame | None) -> DataFrame:
        """``(run, entity, cid, num, den)``: each point's cluster by the centroids
        ``prev`` and its distance to that cluster's mean in ``last``."""
        chosen, means = ({r: Centres(cents, r, self.d) for r in runs} for cents in (prev, last))
        exact = pa.decimal128(38, 0)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run, rows, flat, sizes in _by_run(batches, chosen):
                cid = chosen[run].cids[chosen[run].nearest(flat, sizes, rows.column("pin"))]
                num, den = means[run].own(flat, sizes, cid)
                decimals = lambda v: pa.array([Decimal(x) for x in v], exact) if v.dtype == object else pa.array(v).cast(exact)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("run"), rows.column("entity"), pa.array(cid, pa.int32()), decimals(num), decimals(den)], ["run", "entity", "cid", "num", "den"]
                )

        entity = self.points.schema["entity"].dataType.simpleString()
        rows = self._pinned(runs, pins).select("run", "entity", "idx", "pin")
        return rows.mapInArrow(measure, f"run int, entity {entity}, cid int, num {EXACT}, den {EXACT}")

    def fit_passes(self, seeds: DataFrame, max_iter: int, state_dir: str, stop_after: int | None) -> "KMeansResult":
        """Lloyd's passes keeping only the centroids as state.

        The assignment of a pass is a function of the previous centroids, so a
        pass is one scan that scores every point and aggregates the new totals
        with a per-run checksum of the assignment.  Equal assignments have
        equal checksums and equal centroids; only when both repeat does one
        more scan compare the two assignments point by point, so convergence
        is decided exactly.  After each pass its centroids, checksums and the
        run status are written as one small JSON file; a later call resumes
        from the last one.
        """
        spark = seeds.sparkSession
        runs = sorted(r["run"] for r in seeds.select("run").distinct().collect())
        pins = seeds.select("run", "entity", F.col("cid").alias("_pin"))
        seed_cents, _ = self._cells(seeds.join(self.points, "entity").select("run", "cid", "idx"))
        history = [seed_cents]
        sums: list[dict] = [{}]
        status = {}
        done = sorted(
            int(name[len("pass-"):-len(".json")])
            for name in list_dir(spark, state_dir)
            if name.startswith("pass-") and name.endswith(".json")
        )
        for p in done:
            record = json.loads(read_text(spark, f"{state_dir}/pass-{p:05d}.json"))
            history.append({(c[0], c[1]): [c[2], c[3]] for c in record["centroids"]})
            sums.append({int(r): v for r, v in record["checksums"].items()})
            status = {int(r): tuple(v) for r, v in record["status"].items()}
        ran = 0
        while True:
            p = len(history)
            active = [r for r in runs if r not in status or (not status[r][1] and status[r][0] < max_iter)]
            if not active or (stop_after is not None and ran >= stop_after):
                break
            prev = {key: v for key, v in history[-1].items() if key[0] in active}
            cents, _ = self._gathered(self._scan(active, prev, pins if p == 1 else None))
            checks = dict(self.checksums)
            repeated = [
                r
                for r in active
                if p > 1
                and checks.get(r) == sums[-1].get(r)
                and {k: v for k, v in cents.items() if k[0] == r} == {k: v for k, v in prev.items() if k[0] == r}
            ]
            moved = self._moved(repeated, history[-2], prev, pins if p == 2 else None) if repeated else {}
            merged = {key: v for key, v in history[-1].items() if key[0] not in active}
            merged.update(cents)
            history.append(merged)
            sums.append({**{r: v for r, v in sums[-1].items() if r not in active}, **checks})
            for r in active:
                status[r] = (p, r in repeated and moved.get(r, 0) == 0)
            write_text(
                spark,
                f"{state_dir}/pass-{p:05d}.json",
                json.dumps(
                    {
                        "centroids": [[k[0], k[1], v[0], v[1]] for k, v in sorted(merged.items())],
                        "checksums": {str(r): v for r, v in sums[-1].items()},
                        "status": {str(r): list(v) for r, v in status.items()},
                    }
                ),
            )
            ran += 1
        last = len(history) - 1
        if last < 1:
            raise ValueError("no pass has run")
        scored = self._final(runs, history[last - 1], history[last], pins if last == 1 else None)
        return _result(spark, scored, status, state_dir)


class Centres:
    """One run's centroids as arrays: what a task needs to place points, exactly.

    Points are given as their feature numbers one after another (``flat``) and
    how many each has (``sizes``)."""

    def __init__(self, cents: dict, run: int, d: int):
        mine = sorted((cid, n, totals) for (r, cid), (n, totals) in cents.items() if r == run)
        self.cids = np.array([cid for cid, _, _ in mine], np.int64)
        self.totals = np.array([totals for _, _, totals in mine], np.int64).reshape(len(mine), d)
        # Python's integers take over where a numerator could pass 63 bits.
        kind = np.int64 if 4 * (d + 1) * max([n for _, n, _ in mine], default=1) ** 2 < 1 << 63 else object
        self.n = np.array([n for _, n, _ in mine], kind)
        self.sq = np.array([sum(int(v) ** 2 for v in totals) for _, _, totals in mine], kind)

    def nearest(self, flat: np.ndarray, sizes: np.ndarray, pins: pa.Array | None = None) -> np.ndarray:
        """The place in ``cids`` of each point's nearest centroid; ties go to the lowest cid, pinned points keep theirs."""
        ends, best, den = np.cumsum(sizes), np.zeros(len(sizes), np.int64), self.n * self.n
        for rows in np.array_split(np.arange(len(sizes)), max(1, len(flat) * len(self.cids) // MOST_TERMS)):
            if len(rows):
                some = flat[ends[rows[0]] - sizes[rows[0]] : ends[rows[-1]]]
                best[rows] = _smallest(self._numerators(some, sizes[rows]), den)
        if pins is not None and pins.null_count < len(pins):
            kept = pins.is_valid().to_numpy(zero_copy_only=False)
            best[kept] = np.searchsorted(self.cids, pins.drop_null().to_numpy())
        return best

    def _numerators(self, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        dot, some = np.zeros((len(sizes), len(self.cids)), np.int64), sizes > 0
        if some.any():
            dot[some] = np.add.reduceat(self.totals.T[flat], (np.cumsum(sizes) - sizes)[some], axis=0)
        return self.n * self.n * sizes[:, None] - 2 * self.n * dot + self.sq

    def own(self, flat: np.ndarray, sizes: np.ndarray, cid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's squared distance to the mean of its cluster, as numerators and denominators."""
        at = np.searchsorted(self.cids, cid)
        dot, some = np.zeros(len(sizes), np.int64), sizes > 0
        if some.any():
            dot[some] = np.add.reduceat(self.totals[np.repeat(at, sizes), flat], (np.cumsum(sizes) - sizes)[some])
        n = self.n[at]
        return n * n * sizes - 2 * n * dot + self.sq[at], n * n


def _smallest(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """Per row, the first column with the smallest fraction ``num / den``.

    Doubles decide unless fractions are almost equal; these are compared exactly."""
    about = num.astype(float) / den.astype(float)
    best = about.argmin(axis=1)
    close = about <= about.min(axis=1, keepdims=True) * (1 + 1e-12)
    tied = np.flatnonzero(close.sum(axis=1) > 1)
    best[tied] = close[tied].argmax(axis=1)
    for c in range(1, len(den)):
        at = tied[close[tied, c] & (best[tied] < c)]
        left, right = num[at, c].astype(object), num[at, best[at]].astype(object)
        best[at[(left * den[best[at]].astype(object) < right * int(den[c])).astype(bool)]] = c
    return best


def _by_run(batches: Iterator[pa.RecordBatch], runs: dict) -> Iterator[tuple]:
    """``(run, rows, flat, sizes)``: each batch's points by run, with their feature numbers."""
    for batch in batches:
        for run in runs:
            rows = batch if len(runs) == 1 else batch.filter(pc.equal(batch.column("run"), run))
            if rows.num_rows:
                idx = rows.column("idx")
                yield run, rows, idx.flatten().to_numpy(), pc.list_value_length(idx).to_numpy().astype(np.int64)


def _marks(hashes: np.ndarray, cid: np.ndarray) -> np.ndarray:
    """A 32-bit hash per point and cluster: equal assignments always have equal sums."""
    mixed = (hashes.view(np.uint64) ^ (cid.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.int64)


def _exact_fraction(struct: str) -> list[F.Column]:
    return [F.col(f"{struct}.num").cast(EXACT).alias("num"), F.col(f"{struct}.den").cast(EXACT).alias("den")]


def point_space(incidence: DataFrame, entities: DataFrame, k: int, runs: int = 1):
    """The cheaper plan for many points: feature indices per point when the
    centroids (``runs x k x D`` totals) are few enough to travel with the
    plan, otherwise the long form with joined totals."""
    names = _bounded_features(incidence, MAX_CENTROID_CELLS)
    if runs * k * max(len(names), 1) <= MAX_CENTROID_CELLS:
        return IndexedSpace(incidence, entities, names=names)
    return FeatureSpace(incidence, entities)


def _bounded_features(incidence: DataFrame, bound: int) -> list:
    """The distinct features, or ``bound + 1`` of them when there are more:
    one job both checks the size and fetches the names."""
    return [r["feature"] for r in incidence.select("feature").distinct().limit(bound + 1).collect()]


def _numerators(df: DataFrame, point: str) -> DataFrame:
    n = F.col("n").cast(EXACT)
    num = n * n * F.col("size").cast(EXACT) - F.lit(2).cast(EXACT) * n * F.col("dot").cast(EXACT) + F.col("sq").cast(EXACT)
    return df.select(
        "run", F.col(point).alias("entity"), "cid", num.alias("num"), (n * n).alias("den")
    )


def nearest(dist: DataFrame, pins: DataFrame | None = None) -> DataFrame:
    """Each point's nearest centroid: ``(run, entity, cid, num, den)``.

    Candidates are compared exactly (``num_a * den_b`` against ``num_b * den_a``);
    candidates are visited in cid order and only a strictly nearer one
    replaces the current choice, so ties go to the lowest cid.  ``pins``
    ``(run, entity, cid)`` forces a point into a cluster (seeds in the first
    pass keep their own cid).
    """
    cands = dist.groupBy("run", "entity").agg(
        F.array_sort(F.collect_list(F.struct("cid", "num", "den"))).alias("c")
    )
    best = F.aggregate(
        F.slice("c", 2, F.greatest(F.size("c") - 1, F.lit(1))),
        F.get("c", 0),
        lambda acc, y: F.when(y["num"] * acc["den"] < acc["num"] * y["den"], y).otherwise(acc),
    )
    if pins is not None:
        cands = cands.join(
            pins.select("run", "entity", F.col("cid").alias("_pin")), ["run", "entity"], "left"
        )
        pinned = F.get(F.filter("c", lambda e: e["cid"] == F.col("_pin")), 0)
        best = F.when(F.col("_pin").isNotNull(), pinned).otherwise(best)
    return cands.select("run", "entity", best.alias("b")).select(
        "run", "entity", "b.cid", "b.num", "b.den"
    )


# ---------------------------------------------------------------------------
# The pass loop


@dataclass
class KMeansResult:
    """Final state of one or more runs.

    ``assignment``: ``(run, entity, cid, dist2)`` with dist2 to the final
    class mean.  ``status``: ``(run, passes, converged, cost, classes)``.
    """

    assignment: DataFrame
    status: DataFrame
    state_dir: str


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _same_inputs(seeds: DataFrame, space, state_dir: str) -> None:
    """Refuse to resume from passes over other seeds, another ``k`` or other points."""
    spark = seeds.sparkSession

    def digest(df: DataFrame) -> list:
        columns = [F.to_json(F.struct(c)) if t.startswith("map") else F.col(c) for c, t in df.dtypes]
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
        return [row[0], str(row[1])]

    points = space.g if isinstance(space, GramSpace) else space.points
    found = json.dumps({"seeds": digest(seeds), "points": digest(points)})
    record = f"{state_dir}/inputs.json"
    if not path_exists(spark, record):
        write_text(spark, record, found)
    elif read_text(spark, record) != found:
        raise ValueError(f"{state_dir} holds passes of a run with other seeds or points")


def fit(
    space,
    seeds: DataFrame,
    max_iter: int = 100,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> KMeansResult:
    """Run Lloyd's algorithm for every run in ``seeds`` ``(run, cid, entity)``.

    Pass 1 assigns each point to its nearest seed, seeds keeping their own
    cid.  Each later pass recomputes the centroids as their members' means
    (a cluster left empty disappears) and moves every point to its nearest
    centroid.  A run stops when a pass repeats the previous assignment
    (converged) or after ``max_iter`` passes.

    ``state_dir`` keeps one table per completed pass; calling ``fit`` again
    with the same folder resumes after the last completed pass.
    ``stop_after`` ends the call after that many passes, leaving the state
    to resume from.
    """
    spark: SparkSession = seeds.sparkSession
    resumable = state_dir is not None
    if state_dir is None:
        state_dir = fresh_work_path(spark, "kmeans")
    # k rows per run, used several times per pass: computed once.
    seeds = seeds.select(
        F.col("run").cast("int").alias("run"), F.col("cid").cast("int").alias("cid"), "entity"
    ).checkpoint()
    if resumable:
        _same_inputs(seeds, space, state_dir)
    if isinstance(space, (IndexedSpace, GramSpace)):
        return space.fit_passes(seeds, max_iter, state_dir, stop_after)
    done = sorted(
        int(name.split("-")[1])
        for name in list_dir(spark, state_dir)
        if name.startswith("pass-") and path_exists(spark, f"{state_dir}/{name}/status/_SUCCESS")
    )
    if done:
        last = done[-1]
        assign = spark.read.parquet(f"{state_dir}/pass-{last:05d}/assign")
        status = {
            r["run"]: (r["passes"], r["converged"])
            for r in spark.read.parquet(f"{state_dir}/pass-{last:05d}/status").collect()
        }
        p = last
    else:
        assign, status, p = None, {}, 0
    runs = [r["run"] for r in seeds.select("run").distinct().collect()]
    ran = 0
    while True:
        active = [r for r in runs if r not in status or (not status[r][1] and status[r][0] < max_iter)]
        if not active or (stop_after is not None and ran >= stop_after):
            break
        p += 1
        keep = ["run", "entity", "cid", *space.extra, "_moved"]
        if p == 1:
            new = space.first(seeds).withColumn("_moved", F.lit(False)).select(*keep)
        else:
            live = assign.filter(F.col("run").isin(active))
            new = space.step(live).select(*keep)
            frozen = assign.filter(~F.col("run").isin(active)).withColumn("_moved", F.lit(False))
            new = new.unionByName(frozen.select(*keep))
        path = f"{state_dir}/pass-{p:05d}"
        # The runs that moved a point are gathered while the pass is written.
        seen = Observation(f"moved-{p}")
        new = _write(
            new.observe(seen, F.collect_set(F.when(F.col("_moved"), F.col("run"))).alias("runs")),
            f"{path}/assign",
        )
        if p == 1:
            for r in runs:
                status[r] = (1, False)
        else:
            moved = set(seen.get["runs"])
            for r in active:
                status[r] = (p, r not in moved)
        spark.createDataFrame(
            [(r, s[0], s[1]) for r, s in status.items()], "run int, passes int, converged boolean"
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/status")
        assign = new
        ran += 1
    return _result(spark, space.own(assign), status, state_dir)


def _result(spark: SparkSession, own: DataFrame, status: dict, state_dir: str) -> KMeansResult:
    """Final distances ``(run, entity, cid, num, den)`` and the run status
    ``{run: (passes, converged)}`` as a result with cost and class counts."""
    assignment = own.select(
        "run", "entity", "cid", (F.col("num").cast("double") / F.col("den").cast("double")).alias("dist2")
    )
    per_class = own.groupBy("run", "cid").agg(F.sum("num").alias("num"), F.first("den").alias("den"))
    cost = per_class.groupBy("run").agg(
        F.sum(F.col("num").cast("double") / F.col("den").cast("double")).alias("cost"),
        F.count(F.lit(1)).cast("int").alias("classes"),
    )
    status_df = spark.createDataFrame(
        [(r, v[0], v[1]) for r, v in status.items()], "run int, passes int, converged boolean"
    ).join(cost, "run")
    return KMeansResult(assignment=assignment, status=status_df, state_dir=state_dir)


def first_pass(space, seeds: DataFrame) -> DataFrame:
    """Pass 1 alone: ``(run, entity, cid, num, den)`` to the nearest seed."""
    # k rows per run, used several times per pass: computed once.
    seeds = seeds.select(
        F.col("run").cast("int").alias("run"), F.col("cid").cast("int").alias("cid"), "entity"
    ).checkpoint()
    return space.first(seeds).select("run", "entity", "cid", "num", "den")


def class_table(assignment: DataFrame) -> DataFrame:
    """Classes per run: members sorted by code point, numbered by first member.

    ``text`` is ``'* Class <id>'``, a newline, then each member followed by a
    space, then a newline.
    """
    classes = assignment.groupBy("run", "cid").agg(
        F.array_sort(F.collect_list(F.col("entity").cast("string"))).alias("members")
    )
    w = Window.partitionBy("run").orderBy(F.get("members", 0))
    numbered = classes.withColumn("class_id", (F.row_number().over(w) - 1).cast("int"))
    text = F.concat(
        F.lit("* Class "),
        F.col("class_id").cast("string"),
        F.lit("\n"),
        F.concat(F.array_join("members", " "), F.lit(" ")),
        F.lit("\n"),
    )
    return numbered.select("run", "cid", "class_id", "members", text.alias("text"))


def write_report(classes: DataFrame, path: str) -> None:
    """Write the class report into a new folder as one text file, classes in class_id order.

    A report has one row per class, so it is gathered into a single ordered
    file; each row's text already ends with a newline.
    """
    (
        classes.select("class_id", F.regexp_replace("text", "\n$", "").alias("value"))
        .coalesce(1)
        .sortWithinPartitions("class_id")
        .select("value")
        .write.text(path)
    )
