"""A stored index of presence for repeated lookups.

The index is a bucketed table with one row per plant, sorted by plant within its
buckets.  Spark reads each bucket as one partition that is already hashed by
plant, so a batch of probes is shuffled to the buckets and the index never is.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import list_dir, path_exists

PLANTS_PER_BUCKET = 200_000


def build_index(pairs: DataFrame, features: DataFrame, path: str, plants_per_bucket: int = PLANTS_PER_BUCKET) -> DataFrame:
    """Store which regions each plant of ``features`` has, by the rows ``(plant, region)``
    of ``pairs``, in a new folder below ``path``, and return the index.

    The folder's name is the table's and ends in the number of buckets, which
    grows with the plants.
    """
    spark = pairs.sparkSession
    found = pairs.groupBy(F.col("plant").alias("_p")).agg(F.collect_set("region").alias("regions"))
    names = features.select("plant").filter("plant is not null").distinct()
    rows = names.join(found, F.col("plant") == F.col("_p"), "left")
    rows = rows.select("plant", F.coalesce("regions", F.array().cast("array<string>")).alias("regions")).checkpoint()
    # With fewer buckets than a shuffle has partitions, Spark would shuffle the index too.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / plants_per_bucket))
    table = f"presence_{uuid.uuid4().hex}_{buckets}"
    dealt = rows.repartition(buckets, "plant")  # so that one task writes each bucket, as one file
    dealt.write.bucketBy(buckets, "plant").sortBy("plant").option("path", f"{path}/{table}").saveAsTable(table)
    return spark.table(table)


def open_index(spark: SparkSession, path: str) -> DataFrame | None:
    """The complete index below ``path``, whichever session made it; None if there is none."""
    for table in list_dir(spark, path):
        if path_exists(spark, f"{path}/{table}/_SUCCESS"):
            location = f"{path}/{table}".replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} (plant STRING, regions ARRAY<STRING>) USING parquet"
                f" CLUSTERED BY (plant) SORTED BY (plant) INTO {table.rsplit('_', 1)[1]} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table)
    return None


def look_up(index: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` with ``present``: 1 if the plant has the region, else 0; null
    if either is null or the index doesn't know the plant."""
    known = index.select(F.col("plant").alias("_p"), "regions").hint("merge")
    found = probes.join(known, F.col("plant") == F.col("_p"), "left")
    return found.select(*probes.columns, F.array_contains("regions", F.col("region")).cast("int").alias("present"))
