"""Versions of rows across snapshots."""

from datetime import date

import pytest

from tillwright.operators.history import merge_snapshot, read_history, start_history

D1, D2, D3 = date(2025, 1, 1), date(2025, 1, 5), date(2025, 1, 9)


def test_versions_across_three_snapshots(spark, scratch):
    path = f"{scratch}/history"

    def table(*rows):
        return spark.createDataFrame(list(rows), "name string, store_id long, old string")

    start_history(table(("a", 1, None), ("b", 2, "x"), ("gone", 3, "x"), (None, 4, None)), path, D1)
    second = table(("a", 1, None), ("B", 2, "x"), (None, 4, None), ("new", 5, "x"))
    merge_snapshot(second, path, D2, "store_id")
    merge_snapshot(second, path, D2, "store_id")  # changes nothing
    merge_snapshot(table(("a", 1, "y"), ("B", 2, "x"), ("back", 3, "x"), (None, 4, None)), path, D3, "store_id")
    found = {(r.store_id, r.valid_from): (r.name, r.old, r.valid_to) for r in read_history(spark, path, second.schema).collect()}
    assert found == {
        (1, D1): ("a", None, D3), (1, D3): ("a", "y", None),
        (2, D1): ("b", "x", D2), (2, D2): ("B", "x", None),
        (3, D1): ("gone", "x", D2), (3, D3): ("back", "x", None),
        (4, D1): (None, None, None), (5, D2): ("new", "x", D3),
    }
    with pytest.raises(ValueError):
        merge_snapshot(second, path, D2, "store_id")
