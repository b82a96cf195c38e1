"""Test the table store: commits, branches, partial rewrites, snapshots and initialization."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from matchloom.plans.champions.patch_stats import refresh_champion_patch_stats
from matchloom.plans.storage.integrity import audit_constraints
from matchloom.schema import CORE_TABLES, SUMMARY_TABLES
from matchloom.sources import files
from tests.support import match


def patches(spark, *names):
    return spark.range(1).select(explode(lit(list(names))).alias("patch"))


def local_files(df):
    return [files.from_uri(uri).removeprefix("file:") for uri in df.inputFiles()]


def test_parent_tables_are_declared_before_child_tables():
    assert len(CORE_TABLES + SUMMARY_TABLES) == 15
    assert all(
        table.parent in (None, *CORE_TABLES[:index])
        for index, table in enumerate(CORE_TABLES)
    )
