"""Tests comparing distributed percentile ranks and running totals with pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df
from waitline.operators.ranking import (
    add_approx_percentiles,
    add_percentiles,
    add_running_totals,
)


@pytest.fixture(scope="module")
def population():
    """Return sample data with skewed group sizes; a third of the values are 0, and some are tiny, huge or missing."""
    rng = np.random.default_rng(3)
    size = 6000
    edge_values = rng.choice([0.0, 0.0, 0.0, -0.0, np.nan, 1e-300, -1e300, 1e300], size)
    return pd.DataFrame(
        {
            "id": rng.permutation(size),
            "group": [0, 1, 1, 2, 2, 2, *rng.choice([3, 4, 4, 4], size - 6)],
            "x": np.where(
                rng.random(size) < 0.66, edge_values, rng.normal(0, 50, size)
            ),
            "n": rng.geometric(0.3, size),
        }
    )


def test_ties_get_average_rank(spark):
    df = create_df(spark, enumerate([1, 2, 2, 5, None]), "id int, x int")
    ranked_df = add_percentiles(df, ["id"], {"p": F.col("x")})
    assert [row.p for row in sorted(ranked_df.collect())] == [
        0.25,
        0.625,
        0.625,
        1.0,
        None,
    ]


def test_percentiles_match_pandas(spark, population):
    measures = {"px": F.col("x"), "pn": F.col("n")}
    ranked_pdf = add_percentiles(
        spark.createDataFrame(population), ["id"], measures, ["group"]
    ).toPandas()
    assert len(ranked_pdf) == len(population)
    for name in ("x", "n"):
        np.testing.assert_array_equal(
            ranked_pdf[f"p{name}"], ranked_pdf.groupby("group")[name].rank(pct=True)
        )


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, population):
    df = spark.createDataFrame(population).repartition(7)
    ranked_pdf = add_approx_percentiles(
        df, {"px": F.col("x"), "pn": F.col("n")}, ["group"]
    ).toPandas()
    for name in ("x", "n"):
        np.testing.assert_allclose(
            ranked_pdf[f"p{name}"],
            ranked_pdf.groupby("group")[name].rank(pct=True),
            atol=0.005,
        )
        for _, group in (
            ranked_pdf.dropna(subset=name).sort_values(name).groupby("group")
        ):
            assert (
                group[f"p{name}"].is_monotonic_increasing
                and group[f"p{name}"].between(0, 1).all()
            )
            assert (group.groupby(name)[f"p{name}"].nunique() == 1).all()


def test_running_totals_match_pandas_across_range_partitions(spark, population):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = {"place": F.lit(1), "running": F.col("n")}
        totals_df = add_running_totals(
            spark.createDataFrame(population),
            [F.desc("n"), F.col("id")],
            totals,
            ["group"],
        )
        result_pdf = totals_df.toPandas().sort_values(
            ["n", "id"], ascending=[False, True]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = result_pdf.groupby("group").n
    assert (result_pdf.place == groups.cumcount() + 1).all()
    assert (result_pdf.running == groups.cumsum()).all()
    assert (result_pdf.running_overall == groups.transform("sum")).all()
