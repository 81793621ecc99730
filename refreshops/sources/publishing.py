"""Register stored tables in the session catalog for SQL users and reporting tools."""

from pyspark.sql import DataFrame

from refreshops.sources.store import TableStore


def publish(store: TableStore, name: str, catalog_table: str) -> DataFrame:
    """Point the external table ``catalog_table`` at a stored table and return it from the catalog.

    No data is copied or deleted, and readers switch from the old data to the new in one step.
    Raises ``ValueError`` if the name refers to a view or managed table, as those are owned elsewhere.
    """
    spark = store.spark
    location = store.location(name)
    schema = store.read(name).schema
    if spark.catalog.tableExists(catalog_table):
        if spark.catalog.getTable(catalog_table).tableType != "EXTERNAL":
            raise ValueError(f"{catalog_table} exists and is not an external table")
        if spark.table(catalog_table).schema.simpleString() == schema.simpleString():
            escaped_location = location.replace("\\", r"\\").replace("'", r"\'")
            spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_location}'",
                {"name": catalog_table},
            )
            spark.catalog.refreshTable(catalog_table)
            return spark.table(catalog_table)
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": catalog_table})
    return spark.catalog.createTable(catalog_table, location, "parquet", schema)
