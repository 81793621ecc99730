"""Extract data source lineage for items from the scanner's nested responses.

A scan lists workspaces, their artifacts and each artifact's *usages*. A usage references an
*instance* in the same scan, which describes the data source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    sort_array,
    when,
)

from refreshops.functions.connections import (
    parse_connection_settings,
    is_sharepoint,
    format_source_connection,
    resolve_source_type,
)
from refreshops.functions.text import build_job_name
from refreshops.operators.joins import skew_join
from refreshops.operators.ordering import get_first_per_key, get_last_per_key

# A scanned workspace's artifact lists in processing order, mapped to their item type.
ARTIFACT_LISTS = {
    "datasets": "SemanticModel",
    "dataflows": "Dataflow",
    "Dataflow": "Dataflow",
}
# An artifact's usage lists in processing order, mapped to whether their sources are misconfigured.
USAGE_LISTS = {"datasourceUsages": False, "misconfiguredDatasourceUsages": True}


def extract_usages(scans: DataFrame) -> DataFrame:
    """Return one row per usage, numbered within its scan, for artifacts with an ID and a name.

    The nested arrays are flattened within each scan row and numbered by array position, which
    avoids a shuffle or sort.
    """
    object_id_sql = "if(item.objectId != '', item.objectId, item.id)"

    def build_item_usages_sql(object_type: str) -> str:
        return ", ".join(
            f"""transform({_compact_array_sql(f"item.{name}")}, usage -> struct(
                    {object_id_sql} AS object_id, '{object_type}' AS object_type,
                    item.name AS item_name, workspace.name AS workspace_name,
                    usage.datasourceInstanceId AS datasource_id, {is_misconfigured} AS misconfigured))"""
            for name, is_misconfigured in USAGE_LISTS.items()
        )

    workspace_usages_sql = ", ".join(
        f"""flatten(transform(
                filter({_compact_array_sql(f"workspace.{name}")},
                       item -> {object_id_sql} != '' AND item.name != ''),
                item -> concat({build_item_usages_sql(object_type)})))"""
        for name, object_type in ARTIFACT_LISTS.items()
    )
    scan_usages_sql = f"flatten(transform({_compact_array_sql('workspaces')}, workspace -> concat({workspace_usages_sql})))"
    return scans.selectExpr(
        "scan_id", f"posexplode({scan_usages_sql}) AS (position, usage)"
    ).select(
        "scan_id",
        expr("position + 1L AS usage_no"),
        "usage.object_id",
        "usage.object_type",
        build_job_name(
            "usage.item_name", "usage.object_type", "usage.workspace_name"
        ).alias("fallback_name"),
        "usage.datasource_id",
        "usage.misconfigured",
    )


def instances(scans: DataFrame) -> DataFrame:
    """Return the last entry per scan and data source ID, with its type and connection string."""
    latest = get_last_per_key(
        _extract_instances(scans), ["scan_id", "datasource_id"], ["position"]
    )
    scanned_type = col("scanned_type")
    settings = col("settings")
    return latest.withColumn("settings", parse_connection_settings("details")).select(
        "scan_id",
        "datasource_id",
        resolve_source_type(scanned_type, settings).alias("datasource_type"),
        format_source_connection(scanned_type, settings).alias("datasource_connection"),
        "misconfigured",
    )


def extract_instance_settings(scans: DataFrame) -> DataFrame:
    """Explode each source's settings into ``key``/``value`` rows; one null pair if it has none."""
    key_value_pairs = explode_outer(parse_connection_settings("details"))
    return _extract_instances(scans).select("datasource_id", key_value_pairs)


def pivot_settings(
    settings: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Pivot ``key``/``value`` rows to one row per group, or one row if ``group_cols`` is empty.

    Each of ``keys`` becomes a column with its max value; ``setting_keys`` counts all distinct keys.
    """
    pivot_cols = (
        F.max(when(col("key") == key, col("value"))).alias(key) for key in keys
    )
    return settings.groupBy(*group_cols).agg(
        *pivot_cols, count_distinct("key").alias("setting_keys")
    )


def job_sources(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first usage per item and data source, with the job name from the catalog.

    Items missing from the catalog fall back to a name built from the scan.
    """
    first_usages = get_first_per_key(
        extract_usages(scans).drop("misconfigured"),
        ["object_id", "datasource_id"],
        ["scan_id", "usage_no"],
    )
    enriched_usages = skew_join(
        first_usages, instances(scans), ["scan_id", "datasource_id"], "left"
    )
    catalog_names = catalog.groupBy("object_id").agg(
        F.min("job_name").alias("catalog_name")
    )
    return skew_join(enriched_usages, catalog_names, "object_id", "left").selectExpr(
        "coalesce(catalog_name, fallback_name) AS job_name",
        "object_id",
        "object_type",
        "datasource_type",
        "datasource_connection",
        "datasource_id",
    )


def build_item_overview(catalog: DataFrame, sources: DataFrame) -> DataFrame:
    """Summarize each ``object_id`` in either table: job name, workspace, row counts and sources."""
    catalog_items = catalog.selectExpr(
        "object_id", "job_name", "workspace_id", "true AS listed"
    )
    combined = catalog_items.unionByName(sources, allowMissingColumns=True)
    return combined.groupBy("object_id").agg(
        F.min("job_name").alias("job_name"),
        F.min("workspace_id").alias("workspace_id"),
        count("listed").alias("catalog_rows"),
        expr("count_if(listed IS NULL) AS source_rows"),
        sort_array(collect_set("datasource_type")).alias("datasource_types"),
        sort_array(collect_set("datasource_connection")).alias(
            "datasource_connections"
        ),
    )


def compare_sources(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each job's source row count and throttling status in ``before`` and ``after``."""
    compare_cols = ("job_name", is_sharepoint("datasource_type").alias("throttles"))
    combined = before.select(*compare_cols, lit(False).alias("new")).union(
        after.select(*compare_cols, lit(True))
    )
    return (
        combined.dropna(subset="job_name")
        .groupBy("job_name")
        .agg(
            expr("count_if(NOT new) AS sources_before"),
            expr("count_if(new) AS sources_after"),
            expr("count_if(NOT new AND throttles) > 0 AS throttled_before"),
            expr("count_if(new AND throttles) > 0 AS throttled_after"),
        )
    )


def _compact_array_sql(array_sql: str) -> str:
    """Build SQL that drops an array's null elements and treats a null array as empty."""
    return f"coalesce(filter({array_sql}, element -> element IS NOT NULL), array())"


def _extract_instances(scans: DataFrame) -> DataFrame:
    valid_sql = _compact_array_sql("instances")
    misconfigured_sql = _compact_array_sql("misconfigured_instances")
    exploded = scans.selectExpr("*", f"size({valid_sql}) AS sound_count").selectExpr(
        "scan_id",
        "sound_count",
        f"posexplode(concat({valid_sql}, {misconfigured_sql})) AS (position, instance)",
    )
    return exploded.filter("instance.datasourceId != ''").selectExpr(
        "scan_id",
        "position",
        "position >= sound_count AS misconfigured",
        "instance.datasourceId AS datasource_id",
        "instance.datasourceType AS scanned_type",
        "instance.connectionDetails AS details",
    )
