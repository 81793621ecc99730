"""Extract the data sources of the tenant's items from the scanner responses."""

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import datasources
from refreshops.plans.harvest.items import write_catalog
from refreshops.sources import DataDir, Tables, TableStore
from refreshops.sources.publishing import publish
from refreshops.sources.tables import select_declared_columns, create_empty_table

log = logging.getLogger(__name__)

INVENTORY_KEYS = ("server", "database", "url", "path")

# Spark and Parquet messages that indicate a non-retryable read error.
_PERMANENT_ERROR_PATTERN = re.compile(
    "FILE_NOT_EXIST|is not a Parquet file|corrupted file|PARQUET_COLUMN_DATA_TYPE_MISMATCH"
    "|MALFORMED_RECORD_IN_PARSING|TProtocolException"
)


def scan_usages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every use of a data source by a semantic model or dataflow, in scan order."""
    return datasources.extract_usages(Tables(spark, data_dir)["scan_results"])


def datasource_instances(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the type and a human-readable connection string for each scanned data source."""
    return datasources.instances(Tables(spark, data_dir)["scan_results"])


def connection_settings_pivot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a data source inventory with the main connection settings pivoted into columns."""
    settings = datasources.extract_instance_settings(
        Tables(spark, data_dir)["scan_results"]
    )
    return datasources.pivot_settings(settings, ["datasource_id"], INVENTORY_KEYS)


def job_sources_load(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_member: bool = False,
) -> DataFrame:
    """Overwrite ``item_catalog``, then overwrite ``job_sources`` with each job's data sources.

    Sources are supplementary: if the scans are unreadable, the catalog is kept and the sources
    table is written empty with its full schema, so downstream consumers keep working.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    return _write_sources(tables, store, write_catalog(tables, store, as_member))


def harvest_reload(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_member: bool = False,
) -> DataFrame:
    """Harvest the catalog and sources, reload ``refresh_job_sources``, and return a per-job diff.

    The steps run in this order, and a failure aborts the remaining steps.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    previous_sources = tables.get("refresh_job_sources")
    if previous_sources is None:
        previous_sources = create_empty_table(spark, "refresh_job_sources")
    return datasources.compare_sources(
        previous_sources, reload_sources(tables, store, as_member)
    )


def catalog_publish(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_member: bool = False,
    database: str = "default",
) -> DataFrame:
    """Run a harvest and register ``item_catalog`` and ``item_sources`` in the Spark catalog.

    Both are external tables in ``database``, backed by files in ``out_dir``. If no items are found,
    the published catalog is kept. Returns each item's data sources, read from the published tables.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    catalog_table = f"{database}.item_catalog"
    sources_table = f"{database}.item_sources"
    items = write_catalog(tables, store, as_member)
    if spark.catalog.tableExists(catalog_table) and items.isEmpty():
        items = store.replace("item_catalog", spark.table(catalog_table))
    _write_sources(tables, store, items)
    return datasources.build_item_overview(
        publish(store, "item_catalog", catalog_table),
        publish(store, "job_sources", sources_table),
    )


def reload_sources(
    tables: Tables, store: TableStore, as_member: bool = False
) -> DataFrame:
    """Run a full harvest and overwrite ``refresh_job_sources`` with the result."""
    sources = _write_sources(tables, store, write_catalog(tables, store, as_member))
    return store.replace(
        "refresh_job_sources", select_declared_columns(sources, "refresh_job_sources")
    )


def _write_sources(tables: Tables, store: TableStore, catalog: DataFrame) -> DataFrame:
    try:
        if (skipped_files := tables.passed_over("scan_results")) is not None:
            if count := store.replace("unreadable_scans", skipped_files).count():
                log.warning(
                    "%d scan files are empty or misnamed: see unreadable_scans", count
                )
        sources = datasources.job_sources(tables["scan_results"], catalog)
        return store.replace("job_sources", sources)
    except (FileNotFoundError, Py4JJavaError, PySparkException) as error:
        if not _is_unreadable_scan_error(error):
            raise
        log.warning(
            "the scans cannot be read, so job_sources is left empty: %.500s", error
        )
        return store.replace(
            "job_sources", create_empty_table(store.spark, "refresh_job_sources")
        )


def _is_unreadable_scan_error(error: Exception) -> bool:
    """Check for missing or corrupt scan files; storage failures must not empty the table."""
    message = str(error)
    scan_read_match = re.search("FAILED_READ_FILE.*scan_results", message)
    return isinstance(error, FileNotFoundError) or bool(
        scan_read_match and _PERMANENT_ERROR_PATTERN.search(message)
    )
