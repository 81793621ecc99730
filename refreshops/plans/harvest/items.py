"""Build the item catalog and snapshot tables from the raw listing pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from refreshops.operators import catalog
from refreshops.session import run_concurrently, stage
from refreshops.sources import DataDir, Tables, TableStore

log = logging.getLogger(__name__)


def catalog_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``item_catalog`` with all shared workspace items, assigning each a job name.

    Unreadable pages are recorded in ``unreadable_pages``. If no items are found, the harvest is
    treated as failed and the existing catalog is kept.
    """
    return write_catalog(Tables(spark, data_dir), TableStore(spark, out_dir))


def catalog_load_member(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Run ``catalog_load`` without admin rights, using the per-workspace listing pages."""
    return write_catalog(
        Tables(spark, data_dir), TableStore(spark, out_dir), as_member=True
    )


def workspace_snapshot(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``workspaces`` with the latest listing of the tenant's shared workspaces."""
    workspaces = catalog.get_shared_workspaces(Tables(spark, data_dir)["listing_pages"])
    return TableStore(spark, out_dir).replace("workspaces", workspaces)


def artifact_snapshots(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``semantic_models``, ``dataflows`` and ``pipelines``, even with empty results."""
    items = stage(catalog.get_snapshot_items(Tables(spark, data_dir)["listing_pages"]))
    TableStore(spark, out_dir).commit(
        **{
            table: items.filter(col("type") == item_type)
            for item_type, table in catalog.SNAPSHOT_TABLES.items()
        }
    )
    return items


def listing_page_health(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each listing page's entry count or validation error, to identify pages to refetch."""
    return catalog.validate_pages(
        Tables(spark, data_dir)["listing_pages"], list(catalog.ENTRY_LIST_KEYS)
    )


def catalog_type_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count catalog items and their workspaces by item type."""
    return catalog.count_by_type(
        catalog.build_admin_catalog(Tables(spark, data_dir)["listing_pages"])
    )


def catalog_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List refreshable items and flag those whose job name is already configured."""
    tables = Tables(spark, data_dir)
    items = catalog.build_admin_catalog(tables["listing_pages"])
    return catalog.flag_configured(items, tables["refresh_jobs"])


def catalog_not_configured(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List refreshable items with no configured job, as candidates for new jobs."""
    return catalog_coverage(spark, data_dir).filter("NOT configured").drop("configured")


def config_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find active jobs whose target item was deleted, moved or renamed."""
    tables = Tables(spark, data_dir)
    active_jobs = tables["refresh_jobs"].filter("deleted IS NULL")
    return catalog.find_drifted_jobs(active_jobs, tables["listing_pages"]).drop("item")


def write_catalog(
    tables: Tables, store: TableStore, as_member: bool = False
) -> DataFrame:
    """Run the catalog step of a harvest and return the catalog in effect afterwards."""
    pages = tables["listing_pages"]
    if as_member:
        items, endpoints = catalog.build_member_catalog(pages), catalog.MEMBER_ENDPOINTS
    else:
        items, endpoints = catalog.build_admin_catalog(pages), catalog.ADMIN_ENDPOINTS
    page_health = catalog.validate_pages(pages, endpoints)
    if (skipped_files := tables.passed_over("listing_pages")) is not None:
        page_health = page_health.unionByName(skipped_files, allowMissingColumns=True)
    item_catalog, _ = run_concurrently(
        store.spark,
        lambda: store.replace(
            "item_catalog", catalog.normalize_columns(items), unless_empty=True
        ),
        lambda: _report_unreadable_pages(store, page_health),
    )
    return item_catalog


def _report_unreadable_pages(store: TableStore, page_health: DataFrame) -> None:
    unreadable = store.replace(
        "unreadable_pages", page_health.dropna(subset="problem").drop("entries")
    )
    page_count, workspace_count = unreadable.agg(
        count("*"), count_distinct("workspace_id")
    ).first()
    if page_count:
        log.warning(
            "%d listing pages, %d workspaces' own among them, are unreadable and left out: see %s",
            page_count,
            workspace_count,
            store.folder.path("unreadable_pages"),
        )
