"""Distribution lines: ragged ``name,item,item,...`` text turned into baskets.

A basket is one line: its first field names the plant and every later field is
an item (a region code), in file order.  Lines are identified by
``(source_file, line_no)``; a line delivered twice is one basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.text import (
    first_field,
    rest_fields,
    split_fields,
    strip_one_cr,
)

LINE_SCHEMA = "source_file string, line_no bigint, value string"
BASKET_SCHEMA = "source_file string, id bigint, plant string, items array<string>"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``(source_file, line_no)`` once.

    Re-delivered copies are identical, so comparing whole rows finds them with
    a hash aggregate, which needs no sort and collapses copies inside each task.
    """
    return lines.distinct()


def parse_baskets(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Raw lines to ``(source_file, id, plant, items)``, exactly as written.

    One trailing carriage return is dropped and the value is split at every
    separator; nothing is trimmed, unquoted or case-folded.  ``id`` is the
    0-based line number within its file.  A blank line is a basket with plant
    ``''`` and no items; a line without a separator has no items.
    """
    return line_baskets(distinct_lines(lines), sep)


def line_baskets(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``parse_baskets`` for lines that come once each."""
    fields = split_fields(strip_one_cr(F.col("value")), sep)
    return lines.select(
        "source_file",
        (F.col("line_no") - 1).alias("id"),
        first_field(fields).alias("plant"),
        rest_fields(fields).alias("items"),
    )


def presence_pairs(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Distinct ``(region, plant)`` pairs: the plant is listed in the region.

    Repeated lines, repeated items and several lines of one plant all collapse
    to one pair.  Matching is exact text.
    """
    fields = split_fields(strip_one_cr(F.col("value")), sep)
    return (
        lines.select(first_field(fields).alias("plant"), F.explode(rest_fields(fields)).alias("region"))
        .select("region", "plant")
        .distinct()
    )


def plant_features(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Every distinct plant name that heads a line: the coordinates of region vectors."""
    fields = split_fields(strip_one_cr(F.col("value")), sep)
    return lines.select(first_field(fields).alias("plant")).distinct()


def file_name(spark: SparkSession, path: Column, root: str | None = None) -> Column:
    """The name under which a file's lines are stored: its path below ``root``, or its whole path.

    Files of equal names in different folders so stay apart.  Paths come percent
    encoded from Spark's readers and are decoded here."""
    whole = F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^([a-z0-9]+):///", "$1:/")
    if root is None:
        return whole
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    start = F.lit(folder.getFileSystem(conf).makeQualified(folder).toString().rstrip("/") + "/")
    return F.when(F.startswith(whole, start), F.substr(whole, F.length(start) + 1)).otherwise(whole)


def read_files(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", root: str | None = None) -> DataFrame:
    """Whole files of one encoding as ``(source_file, encoding, content)``, named by ``file_name``."""
    return spark.read.format("binaryFile").load(path).select(
        file_name(spark, F.col("_metadata.file_path"), root).alias("source_file"), F.lit(encoding).alias("encoding"), "content"
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Whole files ``(source_file, encoding, content)`` as ``(source_file, line_no, value, bytes, reason)``.

    A line ends at LF, CR LF or a lone CR, and a byte-order mark that opens a
    UTF-8 file is not text.  ``reason`` is null for lines that are valid in
    their file's encoding; the others have no ``value``.  A file in an encoding
    other than UTF-8 and ISO-8859-1 is a single row with line number 0.
    """
    utf8 = F.col("encoding").eqNullSafe("UTF-8")
    known = utf8 | F.col("encoding").eqNullSafe("ISO-8859-1")
    # ISO-8859-1 has one character for every byte, so bytes can be cut as text and turned back.
    letters = F.decode("content", "ISO-8859-1")
    text = F.when(utf8, F.regexp_replace(letters, "^ï»¿", "")).otherwise(letters)
    pieces = F.regexp_extract_all(text, F.lit("[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+"), F.lit(0))
    cut = files.select(
        "source_file", utf8.alias("utf8"), known.alias("known"),
        F.posexplode(F.when(known, pieces).otherwise(F.array(letters))).alias("at", "piece"),
    )
    cut = cut.withColumn("piece", F.when(F.col("known"), F.regexp_replace("piece", "[\r\n]", "")).otherwise(F.col("piece")))
    cut = cut.withColumn("bytes", F.encode("piece", "ISO-8859-1"))
    as_utf8 = F.col("bytes").cast("string")
    reason = F.when(~F.col("known"), F.lit("unknown_encoding")).when(F.col("utf8") & ~F.is_valid_utf8(as_utf8), F.lit("invalid_bytes"))
    return cut.select(
        "source_file",
        F.when(F.col("known"), F.col("at") + 1).otherwise(0).cast("bigint").alias("line_no"),
        F.when(reason.isNull(), F.when(F.col("utf8"), as_utf8).otherwise(F.col("piece"))).alias("value"),
        "bytes",
        reason.alias("reason"),
    )


def read_text_lines(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", root: str | None = None) -> DataFrame:
    """Read ragged text files as ``(source_file, line_no, value)``, files named by ``file_name``.

    Lines end at ``\\n`` only, so a carriage return stays in the value exactly
    as delivered.  Lines are numbered from 1 within each file, correctly across
    any number of input splits: each split's rows are numbered locally, a small
    per-split summary (one row per split, not per line) gets running offsets
    from a window, and the offsets are joined back.  The text reader keeps the
    raw bytes, so other encodings are decoded from them.  The tagged rows are
    checkpointed so that the local numbering is computed exactly once.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    value = F.col("value")
    if encoding.upper().replace("-", "").replace("_", "") != "UTF8":
        value = F.decode(value.cast("binary"), encoding)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        value.alias("value"),
    ).checkpoint()
    splits = tagged.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "path",
        "block",
        "first_row",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    return tagged.join(offsets, ["path", "block"]).select(
        file_name(spark, F.col("path"), root).alias("source_file"),
        (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
        "value",
    )
