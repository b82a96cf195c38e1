"""Tests for table clustering: row preservation, data skipping on lookups, and subsequent writes."""

import pytest

from matchloom.operators.z_order import with_z_value
from matchloom.plans.storage.layout import (
    LAYOUTS,
    cluster_new_rows,
    cluster_tables,
    colocate_match_tables,
)
from tests.support import match

LOOKUPS = [
    (table, column) for table, layout in LAYOUTS.items() for column in layout.lookups
]


def test_z_value_interleaves_quantile_bits(spark):
    grid_df = spark.range(16).selectExpr(
        "pow(10, id DIV 4) AS x", "substring('abcd', int(id % 4) + 1, 1) AS y", "id"
    )
    z_ordered_ids = [
        row.id
        for row in with_z_value(grid_df, ["x", "y"], "z", 16).orderBy("z").collect()
    ]
    assert z_ordered_ids == [0, 1, 4, 5, 2, 3, 6, 7, 8, 9, 12, 13, 10, 11, 14, 15]
