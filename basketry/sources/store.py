"""Stored tables: idempotent appends and keyed upserts on parquet folders.

A table is a folder of parquet files.  ``append_new`` inserts only rows whose
key is not yet stored, so re-running a load or re-delivering a file adds
nothing.  ``upsert_latest`` keeps one row per key, the one with the largest
version; each call writes only the rows it changes and then records them as
current, so a reader never sees a half written table and a failed call leaves
the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketry.session import list_dir, path_exists, remove_folder

MOST_CHANGES = 50


def schema_columns(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store the rows in a new folder and return them as stored."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose key is not stored yet; return the whole table.

    A folder without data files, as a failed first write leaves it, is an empty table."""
    spark = df.sparkSession
    if any(not name.startswith(("_", ".")) for name in list_dir(spark, path)):
        stored = spark.read.schema(df.schema).parquet(path)
        fresh = df.join(stored.select(*keys), keys, "left_anti")
        fresh = fresh.checkpoint()
        if fresh.take(1):
            fresh.write.mode("append").parquet(path)
    else:
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_per_key(rows: DataFrame, keys: list[str], version: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``version`` columns, compared
    in order, then by the remaining columns so that the choice is total.

    A max over a struct combines inside each task before the shuffle, so a
    key repeated many times costs one row per task."""
    rest = [c for c in cols if c not in keys]
    order = version + [c for c in rest if c not in version]
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_w"))
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order])
        .select(*cols)
    )


def upsert_latest(
    updates: DataFrame, path: str, keys: list[str], version: list[str], schema: str
) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, keeping per key the row
    with the largest ``version`` columns (compared in order).

    Applying the same updates twice gives the same table, and the order in
    which updates arrive never matters.  A merge adds the rows that it changes
    and commits them together, so a failed merge leaves no trace.
    """
    snap = Snapshots(updates.sparkSession, path)
    snap.stage_latest("rows", updates, keys, version, schema)
    snap.commit(snap.batch + 1)
    return snap.read_changes("rows", schema, keys)


class Snapshots:
    """A set of tables that change together, one committed version at a time.

    Each change writes complete new versions of the tables it touches into
    fresh folders (``stage``) and then records them with a commit marker for
    a batch id (``commit``).  Readers and later batches see only committed
    versions, so a batch that fails half way leaves no trace, and a batch
    replayed after a restart is recognised by its id and skipped.  Markers are
    separate folders, one per batch, so nothing is ever overwritten in place.

    A table may be stored in parts by a number (``stage_parts``), so that a
    change writes only the parts it touches.  Versions that this object wrote
    and a later commit replaces are removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batch = -1
        self.tables: dict[str, str | dict[str, str]] = {}
        self.staged: dict[str, str | dict[str, str]] = {}
        self.made: set[str] = set()
        commits = [
            name
            for name in list_dir(spark, f"{self.path}/_commits")
            if path_exists(spark, f"{self.path}/_commits/{name}/_SUCCESS")
        ]
        if commits:
            last = max(commits)
            record = json.loads(
                "".join(r.value for r in spark.read.text(f"{self.path}/_commits/{last}").collect())
            )
            self.batch = int(record["batch"])
            self.tables = dict(record["tables"])

    def read(self, name: str, schema: str, parts: list[int] | None = None) -> DataFrame:
        """The newest version of a table, or some parts of it; empty when never written."""
        stored = self.staged.get(name) or self.tables.get(name) or {}
        if isinstance(stored, dict):
            folders = [f for part, f in stored.items() if parts is None or int(part) in parts]
        else:
            folders = [stored]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a complete new version of a table and return it as stored."""
        folder = f"{name}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        self.staged[name] = folder
        self.made.add(folder)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")

    def stage_parts(self, name: str, df: DataFrame, part: Column, touched: list[int]) -> DataFrame:
        """Replace the ``touched`` parts of a table by ``df``'s rows and return these as stored."""
        return self._replace_parts(name, df.withColumn("_part", part).hint("rebalance", "_part"), touched)

    def _replace_parts(self, name: str, rows: DataFrame, touched: list[int]) -> DataFrame:
        """Replace the ``touched`` parts by rows that name theirs in ``_part``; each task writes its own files."""
        folder = f"{name}/v-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy("_part").parquet(f"{self.path}/{folder}")
        names = [n for n in list_dir(self.spark, f"{self.path}/{folder}") if n.startswith("_part=")]
        written = {n.removeprefix("_part="): f"{folder}/{n}" for n in names}
        before = self.staged.get(name) or self.tables.get(name) or {}
        self.staged[name] = {p: f for p, f in before.items() if int(p) not in touched} | written
        self.made.update(written.values())
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "_part")
        return self.read(name, schema, touched)

    def stage_changes(self, name: str, changed: DataFrame, keys: list[str], batch: int) -> DataFrame:
        """Add a batch's changed rows to a table kept as changes; return them as stored.

        They all belong to one part, so they are written where they are, without a shuffle.
        After ``MOST_CHANGES`` batches the changes become one part of the
        newest rows, so each row is rewritten once in as many batches."""
        earlier = list(map(int, self.tables.get(name) or {}))
        one_part = {"_batch": F.lit(int(batch)), "_part": F.lit(int(batch))}
        stored = self._replace_parts(name, changed.withColumns(one_part), [int(batch)])
        if len(earlier) >= MOST_CHANGES:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stored.schema)
            merged = latest_per_key(self.read(name, schema), keys, ["_batch"], stored.columns)
            self._replace_parts(name, merged.withColumn("_part", F.lit(int(batch))), [*earlier, int(batch)])
        return stored.drop("_batch")

    def stage_latest(self, name: str, updates: DataFrame, keys: list[str], version: list[str], schema: str) -> DataFrame:
        """Add to a table kept as changes, as the next batch, the rows that are newer by ``version``; return them as stored."""
        cols = schema_columns(schema)
        new = latest_per_key(updates, keys, version, cols)
        order = version + [c for c in cols if c not in keys and c not in version]
        if self.tables:
            old = self.read_changes(name, schema, keys).select(*keys, F.struct(*order).alias("_old"))
            new = new.join(old, keys, "left").filter(F.col("_old").isNull() | (F.struct(*order) > F.col("_old"))).select(*cols)
        return self.stage_changes(name, new, keys, self.batch + 1)

    def read_changes(self, name: str, schema: str, keys: list[str]) -> DataFrame:
        """The newest row of each key in a table kept as changes."""
        cols = schema_columns(schema)
        rows = self.read(name, f"{schema}, _batch int")
        if len(self.staged.get(name) or self.tables.get(name) or {}) < 2:  # one batch has each key once
            return rows.select(*cols)
        return latest_per_key(rows, keys, ["_batch"], [*cols, "_batch"]).select(*cols)

    def commit(self, batch: int) -> None:
        tables = {**self.tables, **self.staged}
        record = json.dumps({"batch": int(batch), "tables": tables})
        self.spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{self.path}/_commits/{int(batch):020d}-{uuid.uuid4().hex[:8]}")
        self.batch, self.tables, self.staged = int(batch), tables, {}
        current = {f for t in tables.values() for f in (t.values() if isinstance(t, dict) else [t])}
        for folder in self.made - current:
            remove_folder(self.spark, f"{self.path}/{folder}")
        self.made &= current
