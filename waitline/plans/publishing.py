"""Publish the dashboard views for SQL users."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waitline.operators.kpi_views import build_view_definitions
from waitline.settings import STANDARD, Standard
from waitline.sources.warehouse import Warehouse

PUBLISHED_TABLES = ("rtt_processed", "trust_risk_scores")


def publish_views(
    warehouse: Warehouse, standard: Standard = STANDARD, database: str | None = None
) -> list[str]:
    """Register the two stored tables, create or replace the five views and return the view names.

    Tables and views are session-scoped unless an existing catalog ``database`` is given. The views
    are not materialized and reference the tables by name, so they reflect every rebuild.
    """
    definitions = build_view_definitions(standard)
    qualified_names = {
        name: f"{database}.{name}" if database else name
        for name in (*PUBLISHED_TABLES, *definitions)
    }
    for name in PUBLISHED_TABLES:
        warehouse.table(name).register(database)
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    for view, query in definitions.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE {view_type} {qualified_names[view]} AS {query.format(**qualified_names)}"
        )
    return [qualified_names[view] for view in definitions]


def describe_views(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Return control totals for each view: row count, column count and the sum of ``total_waiting``."""

    def describe_view(name: str) -> DataFrame:
        view = spark.table(name)
        return view.selectExpr(
            f"'{name}' AS view_name",
            "count(*) AS row_count",
            f"{len(view.columns)} AS column_count",
            "if(count(total_waiting) = 0, 0, try_sum(total_waiting)) AS total_waiting",
        )

    return reduce(DataFrame.unionByName, map(describe_view, view_names))
