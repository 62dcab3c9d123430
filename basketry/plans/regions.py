"""Region jobs: presence vectors, distances, similarity and seeded k-means.

Regions are the points and plants the 0/1 coordinates: region ``r`` has plant
``p`` when some line of ``p`` lists ``r`` as an item (exact text).  Only the
declared codes of ``region_codes`` are points; a declared code that no line
lists is the zero vector.  The declared universe is a small dimension table
(its size is checked before it is broadcast or expanded in place), so pairwise
statistics go through a Gram block and every k-means pass works on
``E x E`` numbers after one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.operators import incidence as inc
from basketry.operators import kmeans as km
from basketry.operators import lookup
from basketry.operators import similarity as sim
from basketry.operators import structure
from basketry.plans.baskets import lines, region_codes
from basketry.session import fresh_work_path
from basketry.sources.lines import plant_features, presence_pairs
from basketry.sources.store import write_table
from basketry.sources.tables import read_table


def declared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The declared universe ``(code, pos)`` and its codes in declared order."""
    universe = region_codes(spark, data_dir).select("code", "pos")
    n = universe.count()
    if n > inc.MAX_UNIVERSE:
        raise ValueError(f"{n} declared codes exceed {inc.MAX_UNIVERSE}")
    codes = [r.code for r in universe.orderBy("pos").collect()]
    return universe, codes


def declared_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    universe, _ = declared(spark, data_dir)
    return inc.restrict_universe(presence_pairs(lines(spark, data_dir)), universe)


def region_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-plant counts for every ordered pair of declared regions."""
    _, codes = declared(spark, data_dir)
    return sim.gram(declared_pairs(spark, data_dir), codes)


def presence_lookup(pairs: DataFrame, features: DataFrame, probes: DataFrame) -> DataFrame:
    """Answer ``(probe_id, plant, region)`` probes with the presence cell.

    Null when either side is null or no line names the plant; otherwise 1
    when that plant lists that region, else 0.
    """
    known = features.select(F.col("plant").alias("_known"))
    hit = pairs.select(F.col("plant").alias("_p"), F.col("region").alias("_r"), F.lit(1).alias("_hit"))
    out = probes.join(known, probes["plant"] == known["_known"], "left").join(
        hit, (probes["plant"] == hit["_p"]) & (probes["region"] == hit["_r"]), "left"
    )
    present = (
        F.when(F.col("plant").isNull() | F.col("region").isNull() | F.col("_known").isNull(), F.lit(None))
        .otherwise(F.coalesce(F.col("_hit"), F.lit(0)))
        .cast("int")
    )
    return out.select("probe_id", "plant", "region", present.alias("present"))


def presence_lookup_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every lookup probe answered with 1, 0 or null, written to a new folder."""
    out_path = out_path or fresh_work_path(spark, "presence_lookup")
    ls = lines(spark, data_dir)
    answers = presence_lookup(
        presence_pairs(ls), plant_features(ls), read_table(spark, data_dir, "lookup_probes")
    )
    return write_table(answers, out_path)


def stored_presence_lookup(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Every lookup probe answered with 1, 0 or null from the index below ``index_path``.

    The first call builds the index from the distribution lines.  Later ones, in
    this or another session, read no lines and shuffle only their probes.
    """
    index_path = index_path or fresh_work_path(spark, "presence_index")
    index = lookup.open_index(spark, index_path)
    if index is None:
        ls = lines(spark, data_dir)
        index = lookup.build_index(presence_pairs(ls), plant_features(ls), index_path)
    probes = read_table(spark, data_dir, "lookup_probes").select("probe_id", "plant", "region")
    return lookup.look_up(index, probes)


def region_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance between the plant vectors of each requested pair."""
    probes = read_table(spark, data_dir, "distance_probes").select(
        "pair_id", F.col("region_a").alias("a"), F.col("region_b").alias("b")
    )
    out = sim.probe_distances(presence_pairs(lines(spark, data_dir)), probes)
    return out.select("pair_id", F.col("a").alias("region_a"), F.col("b").alias("region_b"), "dist2")


def region_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of declared regions with their squared distance."""
    return sim.squared_distances(region_gram(spark, data_dir))


def region_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered declared pairs with shared and one-sided plant counts."""
    return sim.pair_counts(region_gram(spark, data_dir))


def region_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered declared pairs with the Jaccard similarity of their plant sets."""
    return sim.jaccard(region_gram(spark, data_dir))


def nearest_regions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each declared region's ``n`` closest other declared regions."""
    d = sim.squared_distances(region_gram(spark, data_dir)).filter(
        F.col("region_a") != F.col("region_b")
    )
    ranked = inc.rank_within(d, "region_a", [F.col("dist2").asc(), F.col("region_b").asc()], n)
    return ranked.select(
        F.col("region_a").alias("region"), "rank", F.col("region_b").alias("neighbour"), "dist2"
    )


def presence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared region by plant cell, zeros included."""
    _, codes = declared(spark, data_dir)
    ls = lines(spark, data_dir)
    return inc.presence_matrix(declared_pairs(spark, data_dir), codes, plant_features(ls))


def presence_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One plant-to-presence map per declared region over all plants."""
    _, codes = declared(spark, data_dir)
    return inc.presence_maps(declared_pairs(spark, data_dir), codes, plant_features(lines(spark, data_dir)))


def sparse_region_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared region, the ascending coordinates of its plants and ``d``."""
    universe, _ = declared(spark, data_dir)
    ls = lines(spark, data_dir)
    return inc.sparse_vectors(
        declared_pairs(spark, data_dir), universe.select(F.col("code").alias("region")), plant_features(ls)
    )


def dense_region_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared region, one 0/1 entry per plant in code-point order."""
    _, codes = declared(spark, data_dir)
    ls = lines(spark, data_dir)
    return inc.dense_vectors(declared_pairs(spark, data_dir), codes, plant_features(ls))


# ---------------------------------------------------------------------------
# Seeded k-means over declared regions


def seed_draw(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 124) -> DataFrame:
    """``k`` declared codes drawn by position, in draw order."""
    universe, codes = declared(spark, data_dir)
    return positional_seed_table(spark, universe, len(codes), [(0, k, seed)]).select(
        "cid", F.col("entity").alias("code"), "pos"
    )


def positional_seed_table(
    spark: SparkSession, universe: DataFrame, n_points: int, runs: list[tuple[int, int, int]]
) -> DataFrame:
    """``(run, cid, pos, entity)`` for runs given as ``(run, k, seed)``."""
    rows = [
        (run, cid, pos)
        for run, k, seed in runs
        for cid, pos in enumerate(km.positional_seeds(n_points, k, seed))
    ]
    drawn = spark.createDataFrame(rows, "run int, cid int, pos bigint")
    return drawn.join(F.broadcast(universe.select("pos", F.col("code").alias("entity"))), "pos").select(
        "run", "cid", "pos", "entity"
    )


def hash_seed_draw(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """``k`` declared codes ordered by ``md5('<seed>:<code>')``."""
    universe, codes = declared(spark, data_dir)
    return km.hash_seeds(universe.select("code"), "code", k, seed, len(codes))


def region_space(spark: SparkSession, data_dir: str) -> tuple[km.GramSpace, DataFrame, list[str]]:
    universe, codes = declared(spark, data_dir)
    space = km.GramSpace(sim.gram(declared_pairs(spark, data_dir), codes))
    return space, universe, codes


def _region_seeds(spark, universe, codes, k, seed) -> DataFrame:
    return positional_seed_table(spark, universe, len(codes), [(0, k, seed)])


def initial_centroids(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """The seeds' plant sets as the first centroids."""
    universe, codes = declared(spark, data_dir)
    seeds = _region_seeds(spark, universe, codes, k, seed).select("cid", F.col("entity").alias("code"))
    return inc.seed_vectors(declared_pairs(spark, data_dir), seeds)


def assign_nearest(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """Pass 1: every declared region's nearest seed and its integer distance."""
    space, universe, codes = region_space(spark, data_dir)
    first = km.first_pass(space, _region_seeds(spark, universe, codes, k, seed))
    return first.select(
        F.col("entity").alias("region"),
        "cid",
        (F.col("num") / F.col("den")).cast("bigint").alias("dist2"),
    )


def first_pass_classes(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """The first pass's classes and their report text, in class_id order."""
    space, universe, codes = region_space(spark, data_dir)
    first = km.first_pass(space, _region_seeds(spark, universe, codes, k, seed))
    return km.class_table(first).select("class_id", "members", "text").orderBy("class_id")


def update_centroids(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """Centroids after pass 1: per cluster and plant, members having it and the mean."""
    space, universe, codes = region_space(spark, data_dir)
    first = km.first_pass(space, _region_seeds(spark, universe, codes, k, seed))
    members = first.select("entity", "cid").checkpoint()  # one row a region
    pairs = declared_pairs(spark, data_dir).select(F.col("region").alias("entity"), "plant")
    n = members.groupBy("cid").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.join(F.broadcast(members), "entity").groupBy("cid", "plant").agg(F.count(F.lit(1)).alias("total"))
    return totals.join(F.broadcast(n), "cid").select(
        "cid",
        "plant",
        "total",
        "n",
        (F.col("total").cast("double") / F.col("n").cast("double")).alias("mean"),
    )


def centroid_distances(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 123) -> DataFrame:
    """Squared distance of every declared region to every centroid after one update."""
    space, universe, codes = region_space(spark, data_dir)
    first = km.first_pass(space, _region_seeds(spark, universe, codes, k, seed))
    dist = space.distances(first.select("run", "entity", "cid"))
    return dist.select(
        F.col("entity").alias("region"),
        "cid",
        (F.col("num").cast("double") / F.col("den").cast("double")).alias("dist2"),
    )


def region_kmeans(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seed: int = 123,
    max_iter: int = 100,
    state_dir: str | None = None,
    stop_after: int | None = None,
) -> km.KMeansResult:
    space, universe, codes = region_space(spark, data_dir)
    return km.fit(
        space,
        _region_seeds(spark, universe, codes, k, seed),
        max_iter=max_iter,
        state_dir=state_dir,
        stop_after=stop_after,
    )


def kmeans_classes(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seed: int = 123,
    max_iter: int = 100,
    out_path: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Seeded k-means classes of declared regions, with the report written out.

    ``out_path`` must be new.  The report is written to ``out_path/report`` and the run's passes and
    convergence to ``out_path/status``; pass tables live in ``state_dir`` so a
    stopped run resumes where it ended.
    """
    out_path = out_path or fresh_work_path(spark, "kmeans_classes")
    result = region_kmeans(spark, data_dir, k, seed, max_iter, state_dir=state_dir)
    classes = km.class_table(result.assignment).select("class_id", "members", "text").checkpoint()
    km.write_report(classes, f"{out_path}/report")
    write_table(result.status, f"{out_path}/status")
    return classes.orderBy("class_id")


def kmeans_assignment(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, max_iter: int = 100
) -> DataFrame:
    """Each declared region's final cluster and distance to its class mean."""
    result = region_kmeans(spark, data_dir, k, seed, max_iter)
    return result.assignment.join(F.broadcast(result.status), "run").select(
        F.col("entity").alias("region"), "cid", "dist2", "passes", "converged"
    )


def kmeans_cost(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, max_iter: int = 100
) -> DataFrame:
    """One row: passes, classes, convergence and within-cluster cost of a run."""
    result = region_kmeans(spark, data_dir, k, seed, max_iter)
    return result.status.select(
        F.lit(k).cast("int").alias("k"),
        F.lit(seed).cast("bigint").alias("seed"),
        "passes",
        "classes",
        "converged",
        "cost",
    )


def kmeans_seed_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: range = range(2, 13),
    seeds: range = range(1, 21),
    max_iter: int = 100,
) -> DataFrame:
    """Cost and convergence for every ``(k, seed)`` of a grid, runs fitted together."""
    space, universe, codes = region_space(spark, data_dir)
    grid = [(i, k, s) for i, (k, s) in enumerate((k, s) for k in ks for s in seeds)]
    result = km.fit(space, positional_seed_table(spark, universe, len(codes), grid), max_iter=max_iter)
    keys = spark.createDataFrame(grid, "run int, k int, seed bigint")
    return result.status.join(F.broadcast(keys), "run").select(
        "k", "seed", "passes", "classes", "converged", "cost"
    )


def kmeans_class_number(
    spark: SparkSession, data_dir: str, ks: range = range(2, 13), seed: int = 123, max_iter: int = 100
) -> DataFrame:
    """How well seeded k-means separates the declared regions for each ``k``, and the best ``k``.

    A region's silhouette compares its mean squared distance to its own class
    with that to the nearest other class.  It is 0 for a region alone in its
    class, without another class, or where both distances are 0.
    """
    space, universe, codes = region_space(spark, data_dir)
    grid = [(i, k, seed) for i, k in enumerate(ks)]
    result = km.fit(space, positional_seed_table(spark, universe, len(codes), grid), max_iter=max_iter)
    classes = result.assignment.select("run", "entity", "cid").checkpoint()
    matrix = region_distance_matrix(spark, data_dir)
    a, b, dist2 = matrix.columns
    apart = matrix.filter(F.col(a) != F.col(b)).checkpoint()
    others = classes.select("run", F.col("entity").alias(b), F.col("cid").alias("other"))
    means = apart.join(others, b).groupBy("run", F.col(a).alias("entity"), "other").agg(F.avg(dist2).alias("mean"))
    own = F.col("cid") == F.col("other")
    near = classes.join(means, ["run", "entity"], "left").groupBy("run", "entity", "cid").agg(
        F.min(F.when(own, F.col("mean"))).alias("within"), F.min(F.when(~own, F.col("mean"))).alias("beyond")
    )
    larger = F.greatest("within", "beyond")
    width = F.when(F.col("within").isNotNull() & F.col("beyond").isNotNull() & (larger > 0), (F.col("beyond") - F.col("within")) / larger)
    scores = near.groupBy("run").agg(F.count_distinct("cid").cast("int").alias("classes"), F.avg(F.coalesce(width, F.lit(0.0))).alias("silhouette"))
    scores = scores.join(F.broadcast(spark.createDataFrame(grid, "run int, k int, seed bigint")), "run").checkpoint()
    top = scores.agg(F.max("silhouette").alias("top"))
    best = scores.join(F.broadcast(top), F.col("silhouette") >= F.col("top") - 1e-9).agg(F.min("k").alias("best_k"))
    return scores.join(F.broadcast(best)).select("k", "classes", "silhouette", (F.col("k") == F.col("best_k")).alias("best"))


def cluster_profiles(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, max_iter: int = 100, top: int = 5
) -> DataFrame:
    """The most widespread plants of each k-means class, with their share."""
    result = region_kmeans(spark, data_dir, k, seed, max_iter)
    classes = km.class_table(result.assignment)
    members = classes.select("class_id", F.size("members").alias("size"), F.explode("members").alias("region"))
    pairs = declared_pairs(spark, data_dir)
    having = pairs.join(F.broadcast(members), "region").groupBy("class_id", "plant", "size").agg(
        F.count(F.lit(1)).alias("having")
    )
    shares = having.select(
        "class_id", "plant", (F.col("having").cast("double") / F.col("size").cast("double")).alias("share")
    )
    leading = inc.leading_rows(shares, "class_id", {"share": False, "plant": True}, top)
    ranked = inc.rank_within(leading, "class_id", [F.col("share").desc(), F.col("plant").asc()], top)
    return ranked.select("class_id", "rank", "plant", "share")


def plant_range_types(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, max_iter: int = 100, out_path: str | None = None
) -> DataFrame:
    """Plants grouped by the declared regions where they grow: ``(plant, cid)``.

    Seeds are drawn far apart.  ``out_path`` must be new: ``types`` holds each
    class's number of plants and the share of them found in each region,
    ``status`` the passes made and whether they converged."""
    out_path = out_path or fresh_work_path(spark, "plant_range_types")
    incidence = declared_pairs(spark, data_dir).select(F.col("plant").alias("entity"), F.col("region").alias("feature")).checkpoint()
    ranges = incidence.groupBy("entity").agg(F.array_sort(F.collect_list("feature")).alias("features")).checkpoint()
    drawn = km.spread_seeds(ranges, k, seed)
    if not drawn:
        return spark.createDataFrame([], "plant string, cid int")
    seeds = spark.createDataFrame([(0, i, entity) for i, entity in enumerate(drawn)], "run int, cid int, entity string")
    result = km.fit(km.point_space(incidence, ranges.select("entity"), len(drawn)), seeds, max_iter=max_iter)
    classes = result.assignment.select("entity", "cid").checkpoint()
    sizes = classes.groupBy("cid").agg(F.count(F.lit(1)).alias("plants"))  # one row a class
    found = incidence.join(classes, "entity").groupBy("cid", F.col("feature").alias("region")).agg(F.count(F.lit(1)).alias("n"))
    shares = found.join(F.broadcast(sizes), "cid").select("cid", "plants", "region", (F.col("n") / F.col("plants")).alias("share"))
    write_table(shares, f"{out_path}/types")
    write_table(result.status, f"{out_path}/status")
    return classes.withColumnRenamed("entity", "plant")


def region_distances(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Squared distances ``(a, b, dist2)`` between all declared regions, and their codes in declared order."""
    _, codes = declared(spark, data_dir)
    return region_distance_matrix(spark, data_dir).toDF("a", "b", "dist2").checkpoint(), codes


def _write_classes(assignment: DataFrame, path: str) -> None:
    """Write ``(entity, cid)`` as a class report."""
    km.write_report(km.class_table(assignment.withColumn("run", F.lit(0))), path)


def region_tree(spark: SparkSession, data_dir: str, classes: int = 10, out_path: str | None = None) -> DataFrame:
    """The declared regions joined into a tree, nearest first, with the class that each step forms.

    The tree cut into ``classes`` classes is written to ``out_path/report``, which must be new."""
    out_path = out_path or fresh_work_path(spark, "region_tree")
    distances, codes = region_distances(spark, data_dir)
    steps = structure.spanning_tree(distances, codes)
    points = spark.createDataFrame([(c,) for c in codes], "entity string")
    _write_classes(structure.cut_tree(steps, points, classes), f"{out_path}/report")
    return steps.withColumnsRenamed({"a": "region_a", "b": "region_b"})


def region_medoid_classes(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, out_path: str | None = None
) -> DataFrame:
    """Classes of declared regions, each around the region that is nearest to all its members.

    The class report is written to ``out_path/report``, which must be new."""
    out_path = out_path or fresh_work_path(spark, "region_medoid_classes")
    distances, codes = region_distances(spark, data_dir)
    seeds = [codes[i] for i in km.positional_seeds(len(codes), k, seed)]
    found = structure.medoid_classes(distances, seeds).checkpoint()
    _write_classes(found.select("entity", F.col("medoid").alias("cid")), f"{out_path}/report")
    classes = found.groupBy("medoid").agg(F.array_sort(F.collect_list("entity")).alias("members"), F.sum("dist2").alias("cost"))
    first = Window.orderBy(F.get("members", 0))  # one row a class
    return classes.select((F.row_number().over(first) - 1).alias("class_id"), "medoid", "members", "cost")


def region_coordinates(spark: SparkSession, data_dir: str, axes: int = 3) -> DataFrame:
    """Each declared region's place on the axes along which plant lists differ most."""
    distances, codes = region_distances(spark, data_dir)
    return structure.coordinates(distances, codes, axes).withColumnRenamed("entity", "region")


def hashed_region_vectors(pairs: DataFrame, codes: list[str], dimensions: int) -> DataFrame:
    """``(region, features)``: each region's plants summed into a fixed number of dimensions.

    A plant's hash picks its dimension and its sign, which keeps distances
    between regions nearly as they are, however many plants there are.
    """
    from pyspark.ml.functions import array_to_vector

    hashed = F.xxhash64("plant")
    sums = pairs.groupBy("region", F.pmod(hashed, F.lit(dimensions)).cast("int").alias("at")).agg(
        F.sum(F.when(hashed < 0, -1.0).otherwise(1.0)).alias("sum")
    )
    cells = pairs.sparkSession.createDataFrame([(c,) for c in codes], "region string").select(
        "region", F.explode(F.sequence(F.lit(0), F.lit(dimensions - 1))).alias("at")
    )
    entries = F.array_sort(F.collect_list(F.struct("at", F.coalesce("sum", F.lit(0.0)).alias("sum"))))
    return cells.join(sums, ["region", "at"], "left").groupBy("region").agg(
        array_to_vector(F.transform(entries, lambda e: e["sum"])).alias("features")
    )


def standard_kmeans_regions(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, dimensions: int = 2048
) -> DataFrame:
    """Declared regions clustered by MLlib's KMeans with its own k-means|| start.

    Points and centres have ``dimensions`` hashed coordinates, whatever the
    number of plants.  MLlib picks its own initial centroids, so classes may
    differ from the seeded runs.
    """
    from pyspark.ml.clustering import KMeans

    _, codes = declared(spark, data_dir)
    vectors = hashed_region_vectors(declared_pairs(spark, data_dir), codes, dimensions).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cid").fit(vectors)
    return model.transform(vectors).select("region", F.col("cid").cast("int").alias("cid"))


def minhash_region_neighbors(spark: SparkSession, data_dir: str, threshold: float = 0.6, tables: int = 8) -> DataFrame:
    """Similar declared regions by MinHash locality-sensitive hashing.

    Regions whose smallest plant hash agrees under any of ``tables`` hash
    functions become candidates; only these get an exact Jaccard similarity,
    and pairs closer than the distance ``threshold`` are kept.  Regions with no
    plant are left out.
    """
    pairs = declared_pairs(spark, data_dir).checkpoint()
    least = [F.min(F.xxhash64("plant", F.lit(t))) for t in range(tables)]
    regions = pairs.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.array(*least).alias("least")).checkpoint()
    side = lambda name: regions.select(F.col("region").alias(name), F.col("size").alias(f"size_{name}"), F.posexplode("least").alias("t", "h"))
    near = side("a").join(side("b"), ["t", "h"]).filter("a < b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("pair_id")).distinct()
    # dist2 counts the plants in one region only, so the sizes' sum holds the shared ones twice.
    both = sim.probe_distances(pairs, near)
    jaccard = (F.col("pair_id") - F.col("dist2")) / (F.col("pair_id") + F.col("dist2"))
    return both.select(F.col("a").alias("region_a"), F.col("b").alias("region_b"), jaccard.alias("jaccard")).filter(F.col("jaccard") > 1 - threshold)


def kmeans_assign_new(
    spark: SparkSession, data_dir: str, k: int = 10, seed: int = 123, max_iter: int = 100
) -> DataFrame:
    """Declared regions, profiled by the sighting state, placed on the centroids
    learned from the distribution lines.

    The centroids are the final class means of the seeded run over the lines,
    kept as per-plant member counts; a region's new vector is the plants whose
    deciding sighting says ``present`` there.  The new points are compared with
    the centroids in the long form, so plants seen on one side only count too.
    """
    from basketry.plans.sightings import presence_state
    from basketry.sources.sightings import present_pairs

    universe, _ = declared(spark, data_dir)
    result = region_kmeans(spark, data_dir, k, seed, max_iter)
    members = result.assignment.select("run", "entity", "cid").checkpoint()
    learned = declared_pairs(spark, data_dir).select(F.col("region").alias("entity"), F.col("plant").alias("feature"))
    totals = (
        learned.join(F.broadcast(members), "entity")
        .groupBy("run", "cid", "feature")
        .agg(F.count(F.lit(1)).alias("s"))
        .checkpoint()
    )
    n = members.groupBy("run", "cid").agg(F.count(F.lit(1)).alias("n"))
    fresh = inc.restrict_universe(present_pairs(presence_state(spark, data_dir)), universe).select(
        F.col("region").alias("entity"), F.col("plant").alias("feature")
    )
    space = km.FeatureSpace(fresh, universe.select(F.col("code").alias("entity")))
    best = km.nearest(space.against(totals, n))
    return best.select(
        F.col("entity").alias("region"),
        "cid",
        (F.col("num").cast("double") / F.col("den").cast("double")).alias("dist2"),
    )
