"""Jobs over the distribution lines: loading, auditing and describing baskets.

Every job reads ``plant_lines`` (``source_file, line_no, value``) from a data
folder.  A basket is each distinct ``(source_file, line_no)`` once, parsed
exactly as written (see ``basketry.sources.lines.parse_baskets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import CODE_PATTERN, clean_items, strip_one_cr, split_fields
from basketry.operators import incidence as inc
from basketry.operators.mining import top_ranked
from basketry.session import fresh_work_path
from basketry.sources.lines import distinct_lines, file_lines, parse_baskets, presence_pairs, read_text_lines
from basketry.sources.store import Snapshots, append_new
from basketry.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_lines")


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_baskets(lines(spark, data_dir))


def region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_codes")


def basket_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the lines into ``(source_file, id, plant, items)`` and store it.

    The table is keyed by ``(source_file, id)``; loading again, or loading a
    re-delivered file, inserts only lines not yet stored.
    """
    out_path = out_path or fresh_work_path(spark, "basket_table")
    return append_new(baskets(spark, data_dir), out_path, ["source_file", "id"])


def load_text_baskets(
    spark: SparkSession, files: str | list[str], out_path: str, encoding: str = "UTF-8", root: str | None = None
) -> DataFrame:
    """Load distribution files, as text, into the stored basket table at ``out_path``.

    Files are known by their path below ``root``, or by their whole path, so
    name the same root when loading again.  Lines are numbered within their file however the file is split; loading a
    file again adds nothing.  Returns the whole table, as ``basket_table`` does.
    """
    return append_new(parse_baskets(read_text_lines(spark, files, encoding, root)), out_path, ["source_file", "id"])


def load_files(files: DataFrame, out_path: str) -> DataFrame:
    """Load whole files ``(source_file, encoding, content)`` into the basket table at ``out_path/baskets``.

    Lines whose bytes are invalid in their file's encoding, and files in an
    unknown encoding, go to ``out_path/rejected`` as they are.  A file that is
    delivered or loaded again adds nothing to either.
    """
    found = file_lines(files).checkpoint()
    rejected = found.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "bytes", "reason").distinct()
    append_new(rejected, f"{out_path}/rejected", ["source_file", "line_no"])
    clean = found.filter(F.col("reason").isNull()).select("source_file", "line_no", "value")
    return append_new(parse_baskets(clean), f"{out_path}/baskets", ["source_file", "id"])


def distribution_file_load(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the delivered files of ``plant_files``, in either encoding, as baskets.

    ``load_files(read_files(spark, path, encoding, root), out_path)`` does the same for files at a path.
    """
    return load_files(read_table(spark, data_dir, "plant_files"), out_path or fresh_work_path(spark, "distribution_files"))


def basket_head(spark: SparkSession, data_dir: str, n: int = 11) -> DataFrame:
    """The first ``n`` baskets by file, then line, with ``rank`` 1..n.

    The first keys are found without the lines' text; then only their lines are parsed."""
    raw, keys = lines(spark, data_dir), ["source_file", "line_no"]
    first = raw.select(*keys).distinct().orderBy(*keys).limit(int(n))
    found = parse_baskets(raw.join(F.broadcast(first), keys, "left_semi"))
    return top_ranked(found, n, [F.col("source_file").asc(), F.col("id").asc()])


def basket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``: the number of baskets, blank and item-less lines included."""
    return distinct_lines(lines(spark, data_dir).select("source_file", "line_no")).agg(
        F.count(F.lit(1)).alias("n")
    )


def basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per basket and distinct item, exact text."""
    return inc.basket_incidence(baskets(spark, data_dir))


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items as written, with the number of baskets holding each."""
    return inc.item_universe(baskets(spark, data_dir))


def restrict_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(region, plant)`` presence pairs of declared regions only."""
    return inc.restrict_universe(presence_pairs(lines(spark, data_dir)), region_codes(spark, data_dir))


def undeclared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that are not declared codes, with their basket counts."""
    return inc.undeclared_items(item_universe(spark, data_dir), region_codes(spark, data_dir))


def empty_declared_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared codes that no basket lists, with their declared position."""
    return inc.empty_declared(
        item_universe(spark, data_dir), region_codes(spark, data_dir).select("code", "pos")
    )


def duplicate_plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant names heading several baskets, and whether their item sets differ."""
    return inc.duplicate_names(baskets(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets counted by their number of distinct items."""
    return inc.size_histogram(baskets(spark, data_dir))


def _blank(value) -> F.Column:
    return value.rlike("^\\s*$")


def load_audit(raw_lines: DataFrame) -> DataFrame:
    """Per file: stored rows, distinct lines, copies, blank and item-less lines."""
    value = strip_one_cr(F.col("value"))
    fields = split_fields(value)
    per_line = distinct_lines(raw_lines).select(
        "source_file",
        "line_no",
        _blank(value).alias("blank"),
        (
            ~_blank(value)
            & (F.size(F.filter(F.slice(fields, 2, F.size(fields)), lambda x: x != "")) == 0)
        ).alias("no_items"),
    )
    counts = raw_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    lines_ = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("blank").cast("long")).alias("blank"),
        F.sum(F.col("no_items").cast("long")).alias("no_items"),
        F.max("line_no").alias("max_line_no"),
    )
    return counts.join(lines_, "source_file").select(
        "source_file",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("copies"),
        "blank",
        "no_items",
        "max_line_no",
    )


def file_load_audit(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Audit each file's load and store the audit, as its newest version, beside the basket table."""
    out_path = out_path or fresh_work_path(spark, "basket_load")
    basket_table(spark, data_dir, f"{out_path}/baskets")
    store = Snapshots(spark, f"{out_path}/audit")
    audit = store.stage("audit", load_audit(lines(spark, data_dir)))
    store.commit(store.batch + 1)
    return audit


def validate_lines(raw_lines: DataFrame) -> DataFrame:
    """Every distinct line with its cleaned basket and the first failed rule.

    Rules, in order: ``blank`` (only white space), ``no_plant`` (empty name
    after trimming), ``no_items`` (no item left after trimming, lower-casing
    and dropping empty fields), ``bad_code`` (an item that is not three to six
    ASCII letters, as left by a quoted name with a comma).
    """
    value = strip_one_cr(F.col("value"))
    fields = split_fields(value)
    parsed = distinct_lines(raw_lines).select(
        "source_file",
        "line_no",
        "value",
        _blank(value).alias("_blank"),
        F.trim(F.get(fields, 0)).alias("plant"),
        clean_items(F.slice(fields, 2, F.size(fields))).alias("items"),
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("plant") == "", F.lit("no_plant"))
        .when(F.size("items") == 0, F.lit("no_items"))
        .when(F.exists("items", lambda x: ~x.rlike(CODE_PATTERN)), F.lit("bad_code"))
    )
    return parsed.withColumn("reason", reason).drop("_blank")


def basket_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Load the lines into a validated basket table and a quarantine table.

    Clean lines become ``(source_file, id, plant, items)`` with items trimmed,
    lower-cased, de-duplicated and non-empty; the others go to the quarantine
    with their reason.  Both tables insert only keys not stored before, so
    re-running or re-delivering a file adds no rows.
    """
    out_path = out_path or fresh_work_path(spark, "basket_ingest")
    checked = validate_lines(lines(spark, data_dir)).checkpoint()
    append_new(
        checked.filter(F.col("reason").isNotNull()).select("source_file", "line_no", "value", "reason"),
        f"{out_path}/quarantine",
        ["source_file", "line_no"],
    )
    clean = checked.filter(F.col("reason").isNull()).select(
        "source_file", (F.col("line_no") - 1).alias("id"), "plant", "items"
    )
    return append_new(clean, f"{out_path}/baskets", ["source_file", "id"])


QUANTILES = (0.5, 0.9, 0.99)


def approx_basket_size_quantiles(
    spark: SparkSession, data_dir: str, probabilities=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of basket size (distinct items, exact text).

    ``percentile_approx`` keeps one small mergeable summary per task (relative
    rank error ``1 / accuracy``), so the job is one scan plus a tiny merge.
    """
    sizes = baskets(spark, data_dir).select(F.size(F.array_distinct("items")).cast("int").alias("size"))
    probs = [float(p) for p in probabilities]
    q = sizes.agg(F.percentile_approx("size", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("size"))
    return q.select(F.explode(pairs).alias("e")).select(
        F.col("e.p").alias("p"), F.col("e.size").cast("int").alias("size")
    )
