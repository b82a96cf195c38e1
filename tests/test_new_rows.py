"""Tests for selecting rows from a load and assigning sequential IDs without shuffling them."""

import random
from matchloom.operators.numbering import number_selected_rows
from matchloom.workspace import Scratch, create_report_df
from tests.support import rows_of, with_settings


def test_selected_rows_get_sequential_ids_across_bitmap_words_and_partitions(spark):
    positions = [-(2**63), *range(-200, 700), 2**44, 2**44 + 63, 2**63 - 1]
    selected = sorted(
        {*random.Random(0).sample(positions, 500), -(2**63), -1, 63, 64, 2**63 - 1}
    )
    rows_df, selected_df = (
        create_report_df(spark, zip([*values, None]), "place bigint")
        for values in (positions, selected)
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), Scratch(spark) as scratch:
        actual = rows_of(
            number_selected_rows(rows_df, selected_df, "place", "id", scratch, start=41)
        )
        assert number_selected_rows(
            rows_df, selected_df.limit(0), "place", "id", scratch
        ).isEmpty()
    assert actual == [
        (position, row_id) for row_id, position in enumerate(selected, start=41)
    ]
