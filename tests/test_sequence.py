"""The two-level previous-row helper equals a plain lag over the whole key."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffline.plans.sequence import with_previous

rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 4), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_matches_plain_lag(spark, rows):
    data = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=day), i, v) for i, (k, day, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, day date, id bigint, v bigint")
    w = Window.partitionBy("k").orderBy("day", "id")
    expected = df.select("id", F.lag("v").over(w).alias("p"), (F.row_number().over(w) > 1).alias("h"))
    got = with_previous(df, "k", "day", "id", "v", "p", "h").select("id", "p", "h")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
