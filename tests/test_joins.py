"""Test broadcast size limits and the fallback join strategies for larger inputs."""

import pytest

from gaugehouse.operators.joins import (
    broadcast_if_small,
    cross_join_catalog,
    join_lookup,
    narrowed_to,
)
from tests.support import collect_sorted_rows, build_default_catalog


def test_broadcasts_only_within_row_limit(spark, capsys):
    for limit, expect_broadcast in [(10, True), (9, False)]:
        df = broadcast_if_small(spark.range(10), limit)
        df.explain("extended")
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast
        assert df.count() == 10
        filtered_df = narrowed_to(spark.range(50), spark.range(10), ["id"], limit)
        assert filtered_df.count() == (10 if expect_broadcast else 50)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salts_skewed_key_when_lookup_is_too_large_to_broadcast(spark, how):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 40, 1)) AS key"
    )
    lookup_df = spark.range(0, 30, 2).selectExpr("id AS key", "-id AS detail")
    salted_df = join_lookup(
        skewed_df, lookup_df, ["key"], how, max_rows=3, busy_rows=200
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_paged_catalog_cross_join_matches_unpaged_result(spark):
    df = spark.range(3)
    catalog_df = build_default_catalog(spark)
    expected = collect_sorted_rows(cross_join_catalog(df, catalog_df))
    assert len(expected) == 21
    assert (
        collect_sorted_rows(cross_join_catalog(df, catalog_df, page_size=2)) == expected
    )
