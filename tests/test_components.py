from cumulake.operators.components import connected_components
from cumulake.plans import places


def test_components_of_a_long_chain(spark):
    order = [(7919 * i) % 3000 for i in range(3000)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (5000, 4000), (4000, 4000), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(3000)}, 4000: 4000, 5000: 4000}


def test_a_long_chain_of_labels_is_one_place(spark):
    rows = [(f"p{i}", "c", f"{k:05d},0") for i in range(1500) for k in (i, i + 1)] + [("alone", None, ""), (None, "far", "99999,9")]
    placed = spark.createDataFrame(rows, "Province_State string, Country_Region string, Coordinates string")
    found = {r.Province_State: (r.component, r.labels) for r in places.place_identity_resolution(placed).collect()}
    assert found == {**{f"p{i}": ("00000,0", 1500) for i in range(1500)}, "alone": (None, 1), None: ("99999,9", 1)}
