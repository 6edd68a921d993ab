import os

import numpy as np
import pandas as pd

from cumulake.plans import history, marts


def test_distinct_places_within_five_percent(spark, sf001):
    lake = pd.read_parquet(os.path.join(sf001, "lake_rows.parquet"))
    exact = lake.drop_duplicates(["report_date", "Province_State", "Country_Region", "Lat", "Long_"]).groupby("report_date").size()
    got = {r.report_date: r.approx_places for r in history.approx_distinct_places_by_date_query(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_increment_quantiles_rank_error(spark, sf001):
    full = marts.fulldataset_query(spark, sf001).where("Diff > 0").select("Country_Region", "Diff").toPandas()
    got = {r.Country_Region: r for r in history.approx_increment_quantiles_query(spark, sf001).collect()}
    groups = dict(tuple(full.groupby("Country_Region")))
    assert set(got) == set(groups)
    for country, g in groups.items():
        values = np.sort(g.Diff.to_numpy())
        n = len(values)
        r = got[country]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo <= hi, (country, q, v)
            nearest = min(max(q * n, lo), hi)
            # No integer rank lies within 0.01 n of q n for small n, so allow one rank.
            assert abs(nearest - q * n) <= max(0.01 * n, 1.0), (country, q, v, lo, hi, n)


def test_heavy_places_bounds(spark, sf001):
    recent = marts.cases_last_3m_query(spark, sf001).toPandas()
    share = recent.groupby("Province_State").Cases.sum() / recent.Cases.sum() * 100
    got = {r.Province_State: r.share for r in history.approx_heavy_places_query(spark, sf001).collect()}
    for label, s in share.items():
        if s > 1.1:
            assert label in got
        if s < 0.9:
            assert label not in got
    for label, s in got.items():
        assert abs(s - share[label]) <= 0.1


def test_forecast_quality_bar(spark, sf01_or_001):
    out = history.forecast_next_week_cases_query(spark, sf01_or_001).toPandas()
    assert (out.predicted >= 0).all()
    top = out.sort_values("actual", ascending=False).head(max(1, len(out) // 2))
    err = (top.predicted - top.actual).abs() / top.actual.where(top.actual > 0, 1)
    assert np.median(err) <= 0.5


