"""Differences between stored versions against a plain comparison."""

from __future__ import annotations

import shutil

import pytest

from tradelens.operators.differences import differences, store_sections

COLUMNS = "id bigint, name string, nick string, price bigint"


def compared(spark, folder, old, new):
    for name, rows in (("old", old), ("new", new)):
        store_sections(spark.createDataFrame([(k, *v) for k, v in rows.items()], COLUMNS), f"{folder}/{name}", "id", 10, 20)
    found = differences(spark, f"{folder}/old", f"{folder}/new", "id", spark.createDataFrame([], COLUMNS).schema)
    return {r["id"]: (r["change"], r["columns"]) for r in found.collect()}


def test_every_kind_of_difference(spark, scratch_dir):
    old = {k: (f"n{k}", None, k) for k in range(-20, 500)}
    new = dict(old)
    del new[7]
    new[499] = ("other", None, 1)
    new[30] = (None, "n30", 30)  # the same values in other columns
    new[9000] = (None, None, None)
    assert compared(spark, scratch_dir, old, new) == {
        7: ("removed", []), 499: ("changed", ["name", "price"]), 30: ("changed", ["name", "nick"]), 9000: ("added", [])}


@pytest.mark.parametrize("old,new", [({}, {}), ({}, {1: ("a", None, 1)}), ({1: ("a", None, 1)}, {})])
def test_empty_versions(spark, scratch_dir, old, new):
    assert set(compared(spark, scratch_dir, old, new)) == set(old) ^ set(new)


def test_equal_sections_are_not_read(spark, scratch_dir):
    old = {k: ("n", None, k) for k in range(100)}
    compared(spark, scratch_dir, old, old | {55: ("m", None, 55)})
    for side in ("old", "new"):  # copies that lack the rows of all other sections give the same
        for part in ("checksums", "rows/__section=5"):
            shutil.copytree(f"{scratch_dir}/{side}/{part}", f"{scratch_dir}/part-{side}/{part}")
    found = differences(spark, f"{scratch_dir}/part-old", f"{scratch_dir}/part-new", "id", spark.createDataFrame([], COLUMNS).schema)
    assert [tuple(r) for r in found.collect()] == [(55, "changed", ["name"])]
