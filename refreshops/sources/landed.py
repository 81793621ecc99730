"""Read raw API responses from the landing folder, one per file, as feed tables.

The file name is the response's sequence number in fetch order, and the modification time is its
fetch time. Empty or misnamed files are skipped; ``passed_over`` lists them.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, regexp_replace, when

from refreshops.functions.documents import parse_json_object
from refreshops.functions.text import null_if_empty
from refreshops.functions.times import to_utc_ntz
from refreshops.sources.schemas import (
    SCANNED_INSTANCES_SCHEMA,
    SCANNED_WORKSPACES_SCHEMA,
)

_NUMBERED_FILE_PATTERN = r"/[0-9]{1,18}\.json$"
_PAGE_PATH_PATTERN = r"/((?:admin|member)_(?:workspaces|items))/(?:([^/]+)/)?[^/]+$"
_SCAN_RESPONSE_SCHEMA = f"""struct<workspaces:{SCANNED_WORKSPACES_SCHEMA}, datasourceInstances:{SCANNED_INSTANCES_SCHEMA},
    misconfiguredDatasourceInstances:{SCANNED_INSTANCES_SCHEMA}>"""


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages saved as ``ENDPOINT/NUMBER.json`` or ``member_items/WORKSPACE_ID/NUMBER.json``."""
    return _read_responses(spark, folder).select(
        col("number").alias("page_id"),
        regexp_extract("path", _PAGE_PATH_PATTERN, 1).alias("endpoint"),
        null_if_empty(regexp_extract("path", _PAGE_PATH_PATTERN, 2)).alias(
            "workspace_id"
        ),
        "fetched_at",
        "body",
    )


def scan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read scanner responses saved as ``NUMBER.json``, treating malformed ones as empty scans."""
    responses = _read_responses(spark, folder).withColumn(
        "reply", parse_json_object("body", _SCAN_RESPONSE_SCHEMA)
    )
    return responses.select("number", "fetched_at", "reply.*").toDF(
        "scan_id", "scanned_at", "workspaces", "instances", "misconfigured_instances"
    )


READERS = {"listing_pages": listing_pages, "scan_results": scan_results}


def passed_over(spark: SparkSession, folder: str) -> DataFrame:
    """Return each skipped ``file`` and its ``problem``: ``misnamed`` or ``empty``."""

    def uri_to_path(uri_column: str) -> Column:
        return regexp_replace(uri_column, r"^[\w+.-]+:(//[^/]*)?", "").alias("file")

    # Spark includes zero-byte files in its file listing, but scans return no rows for them.
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listed_files = spark.createDataFrame(
        pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    )
    valid_files = files.select(uri_to_path("_metadata.file_path")).filter(
        col("file").rlike(_NUMBERED_FILE_PATTERN)
    )
    skip_reason = when(col("file").rlike(_NUMBERED_FILE_PATTERN), "empty").otherwise(
        "misnamed"
    )
    skipped_files = listed_files.select(uri_to_path("uri")).join(
        valid_files, "file", "left_anti"
    )
    return skipped_files.withColumn("problem", skip_reason)


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="[0-9]*.json"
    )
    return files.filter(
        col("_metadata.file_path").rlike(_NUMBERED_FILE_PATTERN)
    ).select(
        expr("bigint(substring_index(_metadata.file_name, '.', 1)) AS number"),
        col("_metadata.file_path").alias("path"),
        to_utc_ntz("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
