"""Connected components of small graphs, with repeated, odd and missing links."""

from __future__ import annotations

from tradelens.operators.graphs import components


def test_components(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, 5), (7, 9), (9, 8), (None, 3), (70, 20)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {**{i: 20 for i in [*range(20, 61), 70]}, 7: 7, 8: 7, 9: 7}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
