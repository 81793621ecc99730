"""Build the tenant's workspace and item catalog from raw listing API pages.

With admin rights the whole tenant is listed at once (``admin_*`` endpoints). Without them a
member lists its own workspaces and then the items of each (``member_*`` endpoints).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from refreshops.functions.documents import once, parse_json_object
from refreshops.functions.labels import normalize_headers
from refreshops.functions.text import build_job_name, null_if_empty
from refreshops.operators.joins import flag_matches, skew_join
from refreshops.operators.ordering import get_last_per_key

# JSON keys that may hold each endpoint's entries; the first non-null list is used.
ENTRY_LIST_KEYS = {
    "admin_workspaces": ("workspaces", "value"),
    "admin_items": ("itemEntities", "value"),
    "member_workspaces": ("value",),
    "member_items": ("value",),
}
ADMIN_ENDPOINTS = ("admin_workspaces", "admin_items")
MEMBER_ENDPOINTS = ("member_workspaces", "member_items")

# Item types available in the configuration UI, and those with a snapshot table.
REFRESHABLE_TYPES = ("Dataflow", "DataPipeline", "Notebook", "SemanticModel")
SNAPSHOT_TABLES = {
    "SemanticModel": "semantic_models",
    "Dataflow": "dataflows",
    "DataPipeline": "pipelines",
}

_ENTRY_SCHEMA = """struct<id:string, name:string, displayName:string, type:string, state:string,
    workspaceId:string, description:string>"""
_LISTING_ORDER = ("page_id", "position")


def entries(pages: DataFrame, endpoint: str) -> DataFrame:
    """Explode an endpoint's pages into entries with their fields, ``display_name`` and position."""
    exploded = pages.filter(col("endpoint") == endpoint).select(
        "page_id",
        "fetched_at",
        col("workspace_id").alias("asked_for"),
        posexplode(_parse_entry_list(endpoint)).alias("position", "entry"),
    )
    name_cols = [null_if_empty("entry.name")] if endpoint in ADMIN_ENDPOINTS else []
    display_name = coalesce(*name_cols, "entry.displayName").alias("display_name")
    return exploded.select(
        *_LISTING_ORDER, "fetched_at", "asked_for", "entry.*", display_name
    )


def validate_pages(pages: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Return the entry count of each page from ``endpoints``, or why it has no entry list."""
    endpoint = col("endpoint")
    entry_counts = (
        when(endpoint == name, array_size(_parse_entry_list(name)))
        for name in endpoints
    )
    pages_with_counts = pages.filter(endpoint.isin(*endpoints)).withColumn(
        "entries", once(coalesce(*entry_counts))
    )
    problem = (
        when(isnotnull("entries"), None)
        .when(null_if_empty("body").isNull(), "empty")
        .when(
            parse_json_object("body", "struct<continuationUri:string>").isNull(),
            "malformed",
        )
        .otherwise("no_list")
        .alias("problem")
    )
    return pages_with_counts.select(
        "page_id", "endpoint", "workspace_id", "entries", problem
    )


def get_shared_workspaces(pages: DataFrame) -> DataFrame:
    """Return the latest entry for each non-personal workspace in the tenant."""
    shared_workspaces = entries(pages, "admin_workspaces").filter(
        "type IS DISTINCT FROM 'Personal'"
    )
    return _get_latest_workspaces(shared_workspaces)


def build_admin_catalog(pages: DataFrame) -> DataFrame:
    """Return the items in all shared workspaces with their job names, keeping duplicates."""
    items = entries(pages, "admin_items").withColumnRenamed(
        "workspaceId", "workspace_id"
    )
    return _build_catalog(items, get_shared_workspaces(pages))


def build_member_catalog(pages: DataFrame) -> DataFrame:
    """Return the items in the requesting member's workspaces with their job names."""
    items = entries(pages, "member_items").withColumnRenamed(
        "asked_for", "workspace_id"
    )
    return _build_catalog(
        items, _get_latest_workspaces(entries(pages, "member_workspaces"))
    )


def get_snapshot_items(pages: DataFrame) -> DataFrame:
    """Return the latest entry for each item whose type has a snapshot table, in any workspace."""
    items = entries(pages, "admin_items").filter(col("type").isin(*SNAPSHOT_TABLES))
    snapshot_rows = items.dropna(subset=["id", "workspaceId"]).selectExpr(
        "type",
        "workspaceId AS workspace_id",
        "id AS item_id",
        "display_name",
        "if(type = 'SemanticModel', description, NULL) AS description",
        "fetched_at AS harvested_at",
        *_LISTING_ORDER,
    )
    latest = get_last_per_key(
        snapshot_rows, ["type", "workspace_id", "item_id"], _LISTING_ORDER
    )
    return latest.drop(*_LISTING_ORDER)


def count_by_type(catalog: DataFrame) -> DataFrame:
    """Count items and distinct workspaces per item type."""
    return catalog.groupBy("type").agg(
        count("*").alias("item_count"),
        count_distinct("workspace_id").alias("workspace_count"),
    )


def flag_configured(catalog: DataFrame, refresh_jobs: DataFrame) -> DataFrame:
    """Return distinct refreshable items, flagged as ``configured`` if they have a job.

    Staging items are excluded: they are internal to the platform and never refreshed manually.
    """
    is_staging = coalesce(col("display_name").rlike("(?i)staging"), lit(False))
    refreshable_items = catalog.filter(
        col("type").isin(*REFRESHABLE_TYPES) & ~is_staging
    ).distinct()
    flagged = flag_matches(refreshable_items, refresh_jobs, ["job_name"], "configured")
    return flagged.select(*catalog.columns, "configured")


def find_drifted_jobs(refresh_jobs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return jobs whose item is missing from the catalog, or has been moved or renamed.

    The ``item`` struct holds the item's current workspace and name in the catalog.
    """
    items = entries(pages, "admin_items").withColumnRenamed(
        "workspaceId", "workspace_id"
    )
    catalog_items = _add_job_names(items, get_shared_workspaces(pages)).selectExpr(
        "id AS object_id",
        "job_name AS catalog_name",
        "struct(workspace_id, workspace_name, display_name AS object_name) AS item",
        *_LISTING_ORDER,
    )
    latest_items = get_last_per_key(catalog_items, ["object_id"], _LISTING_ORDER)
    jobs_with_items = skew_join(refresh_jobs, latest_items, "object_id", "left")
    return jobs_with_items.selectExpr(
        "job_name",
        "object_id",
        """CASE WHEN item IS NULL THEN 'missing' WHEN item.workspace_id != workspace_id THEN 'moved'
                WHEN catalog_name != job_name THEN 'renamed' END AS drift""",
        "catalog_name",
        "item",
    ).dropna(subset="drift")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to unique snake_case names."""
    return df.toDF(*normalize_headers(df.columns))


def _parse_entry_list(endpoint: str) -> Column:
    keys = ENTRY_LIST_KEYS[endpoint]
    fields_ddl = ", ".join(f"{key}:array<{_ENTRY_SCHEMA}>" for key in keys)
    page_array = array(parse_json_object("body", f"struct<{fields_ddl}>"))
    return transform(page_array, lambda page: coalesce(*(page[key] for key in keys)))[0]


def _get_latest_workspaces(workspace_entries: DataFrame) -> DataFrame:
    workspaces = workspace_entries.dropna(subset="id").selectExpr(
        "id AS workspace_id",
        "display_name",
        "type",
        "state",
        "fetched_at AS harvested_at",
        *_LISTING_ORDER,
    )
    return get_last_per_key(workspaces, ["workspace_id"], _LISTING_ORDER).drop(
        *_LISTING_ORDER
    )


def _add_job_names(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return the items in known workspaces with their workspace and job names.

    Apps are excluded because they only expose other items and are listed many times.
    """
    workspace_names = workspaces.selectExpr(
        "workspace_id", "display_name AS workspace_name"
    )
    matched_items = skew_join(
        items.filter("type != 'App'"), workspace_names, "workspace_id"
    )
    return matched_items.withColumn(
        "job_name", build_job_name("display_name", "type", "workspace_name")
    )


def _build_catalog(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    return _add_job_names(items, workspaces).selectExpr(
        "id AS object_id",
        "display_name",
        "type",
        "workspace_id",
        "workspace_name",
        "job_name",
    )
