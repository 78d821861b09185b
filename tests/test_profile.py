"""Column profiles against plain counting."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import pytest

from marketlens.plans.profile import column_profile, column_profile_of
from marketlens.sources.tables import TABLE_NAMES, Marketplace
from tests.conftest import data_root


def plain_profile(rows, name):
    values = [r[name] for r in rows]
    known = Counter("nan" if isinstance(v, float) and math.isnan(v) else v for v in values if v is not None)
    ranges = []
    for kind in ((int, float, Decimal), None, str):
        some = [v for v in known if v != "nan" or kind is str]
        some = [v for v in some if (isinstance(v, kind) if kind else not isinstance(v, int | float | Decimal | str))]
        some = [len(v) for v in some] if kind is str else some
        ranges += [min(some), max(some)] if some else [None, None]
    return (len(values), values.count(None), len(known), max(known.values(), default=0), *ranges)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, folder):
    base = f"{data_root()}/{folder}"
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_profile(spark, base).collect()}
    want = {}
    for table in TABLE_NAMES:
        df = Marketplace(spark, base).raw(table)
        rows = df.collect()
        want |= {(table, c): plain_profile(rows, c) for c in df.columns}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == tuple(float(v) if isinstance(v, Decimal) else v for v in row), key


def test_odd_values(spark):
    rows = [(0.0, "É"), (-0.0, "é"), (math.nan, ""), (math.nan, " "), (None, "")]
    table = spark.createDataFrame(rows, "x double, `a.b` string")
    got = {r.column_name: r for r in column_profile_of(table).collect()}
    assert tuple(got["x"])[1:7] == (5, 1, 2, 2, 0.0, 0.0)
    assert tuple(got["a.b"])[1:5] == (5, 0, 4, 2)
    assert (got["a.b"].min_length, got["a.b"].max_length) == (0, 1)
    assert [tuple(r)[1:] for r in column_profile_of(table.limit(0)).collect()] == [(0, 0, 0, 0, *[None] * 6)] * 2
