"""Rename jobs to match the catalogue after their items are renamed or moved."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from refreshops.operators.joins import flag_matches, skew_join

_ITEM_COLUMNS = ("workspace_id", "workspace_name", "object_name")


def propose_renames(
    drifted_jobs: DataFrame, *tables_with_names: DataFrame
) -> DataFrame:
    """Return each drifted job's ``old_name``, ``new_name``, ``item`` and conflict (``obstacle``).

    A new name conflicts if it is proposed for another job or appears in any column of the tables.
    """
    proposals = drifted_jobs.filter("catalog_name != job_name").selectExpr(
        "job_name AS old_name", "catalog_name AS new_name", "item"
    )
    existing_names = (
        df.selectExpr("explode(array(*)) AS new_name") for df in tables_with_names
    )
    flagged = flag_matches(
        proposals, reduce(DataFrame.union, existing_names), ["new_name"], "taken"
    )
    return skew_join(
        flagged, proposals.groupBy("new_name").count(), "new_name"
    ).selectExpr(
        *proposals.columns,
        "CASE WHEN taken THEN 'name_taken' WHEN count > 1 THEN 'name_contested' END AS obstacle",
    )


def rename(df: DataFrame, renames: DataFrame, *columns: str) -> DataFrame:
    """Replace each ``old_name`` from ``renames`` with its ``new_name`` in the given columns."""
    renamed = df
    for column in columns:
        name_mapping = renames.selectExpr(f"old_name AS {column}", "new_name")
        joined = skew_join(renamed, name_mapping, column, "left")
        renamed = joined.withColumn(column, coalesce("new_name", column)).select(
            *df.columns
        )
    return renamed


def rename_configured_jobs(refresh_jobs: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename the configured jobs and update their item metadata from the catalogue."""
    joined = refresh_jobs.join(renames, col("job_name") == col("old_name"), "left")
    updates = {name: coalesce(f"item.{name}", name) for name in _ITEM_COLUMNS}
    updates["job_name"] = coalesce("new_name", "job_name")
    return joined.withColumns(updates).select(*refresh_jobs.columns)
