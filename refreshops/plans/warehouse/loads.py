"""Incrementally load staged sales into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import sales
from refreshops.sources import DataDir, Tables, TableStore
from refreshops.sources.flow_log import logged_run
from refreshops.sources.store import TableChange, append_or_upsert


def sales_load(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append staged sales to ``sales``, routing rows whose amount overflows to ``rejected_sales``.

    Each staged file is loaded only once, so the job is safe to restart or rerun as files arrive.
    Logs its start and outcome to ``own_calls`` and returns the warehouse table.
    """
    store = TableStore(spark, out_dir)
    with logged_run(store, "sales_load"):
        staged = sales.add_sale_ids(Tables(spark, data_dir)["sales_staging"])
        store.commit(
            sales=_build_incremental_append(
                store, "sales", sales.convert_valid_sales(staged)
            ),
            rejected_sales=_build_incremental_append(
                store, "rejected_sales", sales.find_amount_overflows(staged)
            ),
        )
    return store.read("sales").select("sale_id", "sale_date", "amount", "created_at")


def _build_incremental_append(
    store: TableStore, name: str, df: DataFrame
) -> TableChange:
    return append_or_upsert(
        sales.exclude_loaded_files(store.read(name), df) if store.exists(name) else df
    )
