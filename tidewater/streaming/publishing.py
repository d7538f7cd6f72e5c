"""Bronze, the typed tables and the reports under names that any SQL user can read.

Each name is a view over the table's folder.  Spark lists the folder anew for
every query, so a name shows what later loads add without being published again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from tidewater.sources.files import has_data_files
from tidewater.sources.versions import current_rows_sql
from tidewater.streaming.refresh import POPULARITY_SCHEMA, WHOLE_REPORTS, Layout, name_typed_tables

REPORTS = {
    "daily_user_rating": "user_id bigint, user_login string, pr_count bigint, review_count bigint, issue_count bigint, "
                         "push_count bigint, total_events bigint, activity_score bigint, day string",
    "pr_cycle_weekly": "org_name string, year int, week int, pr_closed bigint, avg_cycle int, avg_open_to_review int, "
                       "avg_review_to_close int, growth_score decimal(18,3)",
    "repo_popularity": POPULARITY_SCHEMA,
}


def publish_tables(spark: SparkSession, layout: Layout) -> list[str]:
    """Name all tables of ``layout`` in the current database; returns the names.

    Typed tables that no load has filled yet are created.  Bronze and the
    reports exist from the first refresh on; before it their names are empty
    until they are published again.
    """
    tables = {"bronze": (layout.bronze, StructType([BRONZE_SCHEMA[c] for c in BRONZE_COLUMNS]))}
    tables |= {name: (layout.report(name), StructType.fromDDL(ddl)) for name, ddl in REPORTS.items()}
    for name, (path, schema) in tables.items():
        filled = has_data_files(spark, path)
        columns = ", ".join(f"CAST({f'`{f.name}`' if filled else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in schema)
        source = current_rows_sql(path) if name in WHOLE_REPORTS else f"FROM parquet.`{path}`"
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} {source if filled else 'WHERE false'}")
    return [*tables, *name_typed_tables(spark, layout)]


def published(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and columns of each named table, as a reader of the name sees them."""
    def seen(name: str) -> DataFrame:
        table = spark.table(name)
        columns = F.array(*[F.lit(c) for c in sorted(table.columns)])
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", columns.alias("column_names"))
    return reduce(DataFrame.unionByName, [seen(name) for name in names])
