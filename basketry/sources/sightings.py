"""The sighting log: validation, normalisation and the deciding status per pair.

A sighting reports that a plant is ``present`` in a region, or later that it is
``absent``.  For each ``(plant, region)`` the valid sighting with the latest
``observed_at`` decides, ties going to the larger ``sighting_id``; arrival order
never matters, so late and redelivered rows are handled by the rule itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.functions.text import CODE_PATTERN

SIGHTING_SCHEMA = (
    "sighting_id bigint, plant string, region string, status string, "
    "observed_at timestamp, received_at timestamp, source string, note string"
)
HISTORY_SCHEMA = "plant string, region string, status string, valid_from timestamp, valid_to timestamp"
STATE_SCHEMA = "plant string, region string, status string, observed_at timestamp, sighting_id bigint"
SIGHTED = "array<struct<region: string, observed_at: timestamp, sighting_id: bigint, status: string>>"


def norm_plant() -> Column:
    return F.lower(F.trim(F.col("plant")))


def norm_region() -> Column:
    return F.lower(F.trim(F.col("region")))


def rejection_reason() -> Column:
    """The first failed rule of a sighting, or null when it is valid."""
    return (
        F.when(F.col("plant").isNull() | (F.trim(F.col("plant")) == ""), F.lit("no_plant"))
        .when(
            F.col("region").isNull() | ~F.coalesce(norm_region().rlike(CODE_PATTERN), F.lit(False)),
            F.lit("bad_region"),
        )
        .when(F.col("observed_at").isNull(), F.lit("no_time"))
        .otherwise(F.lit(None).cast("string"))
    )


def quarantine(sightings: DataFrame) -> DataFrame:
    """``(sighting_id, reason, plant, region)`` for every failing sighting.

    Rows are checked before they are de-duplicated, so only the few failing
    rows reach the shuffle on sighting_id.
    """
    checked = sightings.select("sighting_id", rejection_reason().alias("reason"), "plant", "region")
    return checked.filter(F.col("reason").isNotNull()).distinct()


def valid(sightings: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid sightings with normalised plant and region.

    Redelivered copies are identical and count once.  ``dedupe=False`` suits
    consumers that a copy cannot change, such as the deciding status, and saves
    a shuffle over the whole log.
    """
    rows = sightings.filter(rejection_reason().isNull()).select(
        "sighting_id",
        norm_plant().alias("plant"),
        norm_region().alias("region"),
        "status",
        "observed_at",
        "received_at",
        "source",
    )
    return rows.distinct() if dedupe else rows


def deciding(valid_sightings: DataFrame) -> DataFrame:
    """The deciding sighting per ``(plant, region)``: latest observed_at, then
    largest sighting_id.  A max over a struct aggregates map-side, so a hot
    pair is reduced inside each task before the shuffle."""
    return (
        valid_sightings.groupBy("plant", "region")
        .agg(F.max(F.struct("observed_at", "sighting_id", "status")).alias("_d"))
        .select(
            "plant",
            "region",
            F.col("_d.status").alias("status"),
            F.col("_d.observed_at").alias("observed_at"),
            F.col("_d.sighting_id").alias("sighting_id"),
        )
    )


def _starts(*columns: pa.ChunkedArray) -> np.ndarray:
    """For each row whether it differs from the one before in any of the columns, which hold no nulls."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([pc.not_equal(c[1:], c[:-1]).to_numpy() for c in columns])
    return new


def _last(rows: pa.Table) -> pa.Table:
    """The deciding sighting per plant and region, ascending by both."""
    order = [(c, "ascending") for c in ("plant", "region", "observed_at", "sighting_id", "status")]
    rows = rows.take(pc.sort_indices(rows, sort_keys=order, null_placement="at_start"))
    return rows.filter(pa.array(np.append(_starts(rows["plant"], rows["region"])[1:], True)[: len(rows)]))


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _last(pa.Table.from_batches([batch])).to_batches()


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each plant from rows that arrive by plant."""
    def whole(rows: pa.Table) -> pa.RecordBatch:
        first = np.flatnonzero(_starts(rows["plant"]))
        each = rows.drop_columns("plant").to_struct_array().combine_chunks()
        sighted = pa.ListArray.from_arrays(pa.array(np.append(first, len(rows)), pa.int32()), each)
        return pa.RecordBatch.from_arrays([rows["plant"].take(pa.array(first)).combine_chunks(), sighted], ["plant", "sighted"])

    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = _last(rows if held is None else pa.concat_tables([held, rows]))
            last = int(np.flatnonzero(_starts(rows["plant"]))[-1])  # this plant may go on in the next batch
            if last:
                yield whole(rows[:last])
            held = rows[last:]
    if held is not None:
        yield whole(held)


def deciding_by_plant(valid_sightings: DataFrame) -> DataFrame:
    """``(plant, sighted)``: each plant's deciding sightings, ascending by region.

    Sightings are dealt out once, by plant.  Each batch of rows is reduced to
    its deciding ones before that, so a plant that is reported all the time
    brings few rows to its task, and a task holds one batch and one plant.
    """
    rows = valid_sightings.select("plant", "region", "observed_at", "sighting_id", "status")
    dealt = rows.mapInArrow(_reduce, rows.schema).repartition("plant").sortWithinPartitions("plant")
    return dealt.mapInArrow(_gather, f"plant string, sighted {SIGHTED}")


def present_pairs(state: DataFrame) -> DataFrame:
    """``(region, plant)`` pairs whose deciding status is present."""
    return state.filter(F.col("status") == "present").select("region", "plant")


def periods(observed: DataFrame) -> DataFrame:
    """``(plant, region, status, valid_from, valid_to)``: the spans over which a
    pair's status stayed the same, from one sighting per pair and time.

    Sightings that repeat the status before them are dropped within each month
    first, so a pair that is reported all the time brings few rows to one task.
    """
    def changes(rows: DataFrame, *within: str) -> DataFrame:
        before = F.lag("status").over(Window.partitionBy("plant", "region", *within).orderBy("observed_at"))
        return rows.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("status"))).drop("_before")

    monthly = changes(observed.withColumn("_month", F.trunc("observed_at", "month")), "_month")
    following = Window.partitionBy("plant", "region").orderBy("observed_at")
    return changes(monthly).select(
        "plant", "region", "status", F.col("observed_at").alias("valid_from"), F.lead("observed_at").over(following).alias("valid_to")
    )
