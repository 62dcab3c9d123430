"""Parquet tables with declared schemas.

Every reader names its columns and types up front, so a scan reads only the
columns a job selects and never infers a schema from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import table_path

SCHEMAS = {
    "plant_lines": "source_file string, line_no bigint, value string",
    "region_codes": "code string, pos bigint, region_name string, country string",
    "plant_sightings": (
        "sighting_id bigint, plant string, region string, status string, "
        "observed_at timestamp, received_at timestamp, source string, note string"
    ),
    "plant_files": "source_file string, encoding string, content binary",
    "lookup_probes": "probe_id bigint, plant string, region string",
    "distance_probes": "pair_id bigint, region_a string, region_b string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
