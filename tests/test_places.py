import os
import unicodedata

import pandas as pd

from cumulake.plans import marts, places
from oracle import rows_of, spark_rows


def test_name_variants_match_plain_python(spark, odd):
    lake = pd.read_parquet(os.path.join(odd, "lake_rows.parquet"))
    counts = []
    for column in ("Province_State", "Country_Region"):
        values = lake[column].dropna()
        per_label = values.value_counts()
        forms = {label: " ".join(unicodedata.normalize("NFKC", label).casefold().split()) for label in per_label.index}
        by_form = {}
        for label, form in forms.items():
            by_form.setdefault(form, []).append(label)
        for form, labels in by_form.items():
            if len(labels) >= 2:
                counts += [(column, form, label, int(per_label[label])) for label in labels]
    got = spark_rows(places.place_name_variants_query(spark, odd))
    assert got == rows_of(counts)
    assert got


def test_identity_resolution_matches_union_find(spark, sf001):
    full = marts.fulldataset_query(spark, sf001).select("Province_State", "Country_Region", "Coordinates").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in full.itertuples():
        label = ("L", r.Province_State, r.Country_Region)
        find(label)
        if r.Coordinates != "":
            a, b = find(label), find(("C", r.Coordinates))
            if a != b:
                parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = []
    for nodes in members.values():
        coords = sorted(n[1].encode("utf-8") for n in nodes if n[0] == "C")
        labels = [n for n in nodes if n[0] == "L"]
        least = coords[0].decode("utf-8") if coords else None
        want += [(n[1], n[2], least, len(labels)) for n in labels]
    got = spark_rows(places.place_identity_resolution_query(spark, sf001))
    assert got == rows_of(want)
