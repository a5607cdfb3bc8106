"""Tests that cleanup removes intermediate staging tables and leaves other data intact."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import collect_sorted_tuples
from waitline.sources.scratch import stage_to_parquet, stage_result


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_stage_result_removes_only_intermediate_tables(spark):
    input_df = stage_to_parquet(spark.range(3))
    intermediate_files = []

    def build():
        doubled_df = stage_result(
            spark, lambda: stage_to_parquet(input_df).selectExpr("2 * id AS id")
        )
        intermediate_files.extend(get_input_files(doubled_df))
        return doubled_df.filter("id > 0")

    assert collect_sorted_tuples(stage_result(spark, build)) == [(2,), (4,)]
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert input_df.count() == 3


def test_stage_result_removes_intermediate_tables_on_failure(spark):
    intermediate_files = []

    def build():
        intermediate_files.extend(get_input_files(stage_to_parquet(spark.range(3))))
        raise ValueError

    with pytest.raises(ValueError):
        stage_result(spark, build)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
