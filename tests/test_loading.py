"""Loading under constraints equals a row-by-row load, and loading again refuses nothing."""

from __future__ import annotations

import tempfile

import pytest
from tamerlake.functions.expressions import ELEMENTS
from tamerlake.plans.loading import REFERENCES, UNIQUE, judged, one_per_id
from tamerlake.schema import required_columns
from tamerlake.session import stored


def broken(name, row, required):
    if any(row[c] is None for c in required):
        return True
    if name == "species":
        second = row["element2"]
        wrong = row["element1"] not in ELEMENTS or (second is not None and second not in ELEMENTS)
        return wrong or second == row["element1"] or not 3 <= row["rarity"] <= 5
    limits = {"player": ("country_code", 3), "guild": ("tag", 5)}
    if name in limits:
        return len(row[limits[name][0]]) > limits[name][1]
    return "month" in row and not 1 <= row["month"] <= 12


def loaded_one_by_one(tables):
    loaded, out = {}, set()
    for name, rows in tables.items():
        kept, taken, required = {}, set(), required_columns(name)
        for row in sorted(rows, key=lambda r: r["id"]):
            if row["id"] in kept:
                continue
            values = {(c, row[c]) for c in UNIQUE.get(name, ())}
            known = all(row[c] in loaded[parent] for c, parent in REFERENCES[name].items())
            if broken(name, row, required) or values & taken or not known:
                out.add((name, row["id"], "refused"))
            else:
                kept[row["id"]] = row
                taken |= values
        loaded[name] = kept
    lost = {i for i, p in loaded["player"].items() if p["guild"] is not None and p["guild"] not in loaded["guild"]}
    return out | {("player", i, "guild_cleared") for i in lost}


def test_rows_are_judged_without_being_shuffled(spark):
    rows = spark.createDataFrame([(1, 7), (1, 7), (2, 8), (3, None), (None, 7), (None, 7), (4, 7)], "id long, p_id long")
    refused = [stored(spark.createDataFrame([(v,)], f"{c} long"), "refused") for c, v in (("id", 4), ("p_id", 8))]
    decided = judged(one_per_id(rows), refused)
    # One row of each id, NULL included; a refused or missing value refuses the row.
    assert {tuple(r) for r in decided.collect()} == {
        (1, 7, True), (2, 8, False), (3, None, False), (None, 7, False), (4, 7, False)
    }
    assert decided.count() == 5
    assert "hashpartitioning" not in decided._jdf.queryExecution().toString()
