"""Text parsing rules, and plan shapes: evolution and storage conversion run no Python."""

from __future__ import annotations

import decimal

import pytest

from keyflux.functions.text import parse_decimal_text, parse_int_text, wrap_int32
from keyflux.plans import version_jobs


def test_decimal_text(spark):
    # Examples of valid and invalid decimal text.
    vals = ["0.25", "2.5E-1", " 0.25 ", "NaN", "1,5", "n/a", "", "-3", "1e3", "--", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    D = decimal.Decimal
    assert got == [D("0.25"), D("0.25"), None, None, None, None, None, D("-3"), D("1000"), None, None]


def test_int_text(spark):
    vals = ["10", "0042", " 7", "2147483648", "alpha", "-2147483648", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    assert [r[0] for r in df.select(parse_int_text("t")).collect()] == [10, 42, None, None, None, -2147483648, None]


def test_wrap(spark):
    df = spark.createDataFrame([(2 ** 31,), (-(2 ** 31) - 1,), (5,)], "v long")
    assert [r[0] for r in df.select(wrap_int32("v")).collect()] == [-(2 ** 31), 2 ** 31 - 1, 5]


@pytest.mark.parametrize("job", [version_jobs.evolve_add, version_jobs.evolve_union, version_jobs.unify_versions,
                                 version_jobs.evolve_alias,
                                 version_jobs.encode_records])
def test_projections_stay_in_the_jvm(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("PythonUDF", "ArrowEvalPython", "MapInArrow", "MapInPandas", "BatchEvalPython"):
        assert python_node not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = version_jobs.evolve_drop(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "zone" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(version_id), EqualTo(version_id,2)]" in plan
