import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cumulake.functions.scalars import utc_date
from cumulake.plans import history, marts, models
from cumulake.sinks.workspace import saved


def test_waves_are_ordered_disjoint_and_add_up(spark, sf001):
    full = marts.fulldataset_query(spark, sf001)
    waves = models.wave_segmentation(full).toPandas()
    daily = models.country_daily_positive(full).toPandas()
    assert len(waves)
    for country, g in waves.groupby("Country_Region"):
        g = g.sort_values("wave")
        assert list(g.wave) == list(range(1, len(g) + 1))
        assert (g.start_date <= g.peak_date).all() and (g.peak_date <= g.end_date).all()
        assert (g.start_date.iloc[1:].to_numpy() > g.end_date.iloc[:-1].to_numpy()).all()
        d = daily[daily.Country_Region == country]
        for w in g.itertuples():
            inside = d[(d.Date >= w.start_date) & (d.Date <= w.end_date)]
            assert inside.cases.sum() == w.cases


def test_clusters_assign_each_position_to_its_nearest_centre(spark, sf01_or_001):
    out = models.location_clusters_query(spark, sf01_or_001, k=5).toPandas()
    assert out.cluster.nunique() <= 5 and len(out) == len(out[["Lat", "Long_"]].drop_duplicates())
    centres = out.groupby("cluster")[["center_lat", "center_lon"]].first()

    def unit(lat, lon):
        a, b = math.radians(lat), math.radians(lon)
        return np.array([math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)])

    for r in out.itertuples():
        p = unit(r.Lat, r.Long_)
        dists = {c: np.linalg.norm(p - unit(v.center_lat, v.center_lon)) for c, v in centres.iterrows()}
        assert dists[r.cluster] <= min(dists.values()) + 1e-6


def test_anomalies_match_brute_force(spark, sf0001):
    full = marts.fulldataset_query(spark, sf0001)
    daily = history.daily_new_cases(full).where("new_cases IS NOT NULL").toPandas()
    flagged = set()
    for _key, g in daily.groupby(["Coordinates", "Province_State"]):
        x = g.new_cases.to_numpy()
        m = np.quantile(x, 0.5, method="inverted_cdf")
        mad = np.quantile(np.abs(x - m), 0.5, method="inverted_cdf")
        score = (x - m) / max(1.4826 * mad, 1.0)
        for row, s in zip(g.itertuples(), score):
            if abs(s) > 6.0:
                flagged.add((row.Coordinates, row.Province_State, row.Date))
    got = {(r.Coordinates, r.Province_State, r.Date) for r in models.report_anomaly_model(full).collect()}
    assert got == flagged


def test_revision_risk_beats_chance_on_held_out_rows(spark, sf01_or_001):
    full = marts.fulldataset_query(spark, sf01_or_001)
    rows = models.revision_training_rows(full).where("revised IS NOT NULL")
    cut = F.date_sub(F.lit("2022-09-01").cast("date"), 0)
    assembler = VectorAssembler(inputCols=models.REVISION_FEATURES, outputCol="features")
    train = assembler.transform(rows.where(utc_date("Last_Update") < cut))
    test = assembler.transform(rows.where(utc_date("Last_Update") >= cut))
    model = LogisticRegression(featuresCol="features", labelCol="revised", maxIter=50, regParam=0.01).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="revised").evaluate(model.transform(test))
    assert auc > 0.6
    scored = models.revision_risk_model_query(spark, sf01_or_001).toPandas()
    assert scored.risk.between(0, 1).all()
    assert not scored.duplicated(["Coordinates", "Province_State"]).any()




def test_revision_risk_keeps_no_uncompressed_copy_of_the_history(spark, sf0001, monkeypatch):
    kept = []

    def recorded(df):
        kept.append(saved(df))
        return kept[-1]

    monkeypatch.setattr(models, "saved", recorded)
    full = marts.fulldataset_query(spark, sf0001)
    assert models.revision_risk_model(full).count() > 0
    assert max((df.count() for df in kept), default=0) < full.count() / 2
