"""Every query that has reference SQL returns exactly what its SQL returns."""

from __future__ import annotations

import importlib

import pytest

from basketry.plans import reference_sql, reference_sql_names
from helpers import duck, spark_rows
from conftest import data_root

MODULES = [
    "basketry.plans.baskets",
    "basketry.plans.patterns",
    "basketry.plans.regions",
    "basketry.plans.sightings",
    "basketry.plans.orders",
    "basketry.streaming.sightings",
]


def job(name: str):
    for module in MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name):
    data_dir = f"{data_root()}/sf0.01"
    cols, got = spark_rows(job(name)(spark, data_dir))
    want_cols, want = duck(data_dir, reference_sql(name))
    assert cols == want_cols
    assert len(got) == len(want)
    assert got == want
