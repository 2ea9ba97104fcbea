"""Tests that shards are balanced and that resharding moves few rows."""

from collections import Counter

import pytest

from riskframe.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.helpers import assert_rows_equal


def test_slots_are_assigned_in_proportion_to_shard_weights():
    assert set(Counter(build_lookup_table(10, 1009)).values()) == {100, 101}
    assert Counter(build_lookup_table({7: 1, 9: 3}, 1009)) == {7: 253, 9: 756}


@pytest.mark.parametrize("changed", [21, dict.fromkeys(set(range(20)) - {7}, 1)])
def test_adding_or_removing_shard_reassigns_few_slots(changed):
    before = build_lookup_table(20, 10_007)
    after = build_lookup_table(changed, 10_007)
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 1.4 / 20


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), ({1: 0}, 7), (3, 9), (8, 7), (1, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_rows_are_evenly_distributed_and_written_to_assigned_shards(spark, tmp_path):
    df = spark.range(8000).selectExpr("nullif(id, 5) AS id")
    lookup_table = build_lookup_table(4, 1009)
    assigned_rows = assign_shards(df, ["id"], 4, 1009).collect()
    assert all(row.shard == lookup_table[row.slot] for row in assigned_rows)
    assert list(Counter(row.shard for row in assigned_rows).values()) == pytest.approx(
        [2000] * 4, rel=0.08
    )
    write_shards(df, str(tmp_path / "shards"), ["id"], 4, 1009)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "shards")), assigned_rows)
