"""Convert staged sales to the warehouse schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    concat_ws,
    count,
    expr,
    isnull,
    md5,
    regexp_replace,
    xxhash64,
)

from refreshops.functions.times import nearest_second
from refreshops.operators.joins import skew_join

_AMOUNT = "try_cast(amount AS decimal(10,2))"
_AMOUNT_FITS = f"amount IS NULL OR {_AMOUNT} IS NOT NULL"


def add_sale_ids(staged_sales: DataFrame) -> DataFrame:
    """Add a ``sale_id`` and a ``staged_file`` fingerprint to rows read directly from Parquet.

    Staged rows have no natural key and may be identical, so the ID combines a fingerprint of the
    file's name and contents with the row index. Unlike a random ID, it is stable when a task or the
    load is retried, the file is redelivered or the staging directory moves.
    """
    with_metadata = staged_sales.select(
        "*",
        regexp_replace("_metadata.file_path", r"^.*/sales_staging[^/]*", "").alias(
            "file"
        ),
        "_metadata.row_index",
    )
    # The hash ignores nulls, so pair each value with a null indicator.
    hash_inputs = (
        part for name in staged_sales.columns for part in (isnull(name), name)
    )
    content_hash = bit_xor(xxhash64("row_index", *hash_inputs))
    fingerprint = md5(concat_ws("|", "file", count("*"), content_hash))
    with_fingerprint = skew_join(
        with_metadata,
        with_metadata.groupBy("file").agg(fingerprint.alias("staged_file")),
        "file",
    )
    return with_fingerprint.selectExpr(
        "concat(staged_file, '-', row_index) AS sale_id",
        *staged_sales.columns,
        "staged_file",
    )


def convert_valid_sales(staged_sales: DataFrame) -> DataFrame:
    """Drop overflowing rows, then round ``amount`` to the cent and ``sale_date`` to the second."""
    conversions = {"sale_date": nearest_second("sale_date"), "amount": expr(_AMOUNT)}
    return staged_sales.filter(_AMOUNT_FITS).withColumns(conversions)


def find_amount_overflows(staged_sales: DataFrame) -> DataFrame:
    """Return the rows whose amount overflows the warehouse's decimal type, unchanged."""
    return staged_sales.filter(f"NOT ({_AMOUNT_FITS})")


def exclude_loaded_files(target: DataFrame, staged_sales: DataFrame) -> DataFrame:
    """Return the rows whose ``staged_file`` is not already present in ``target``."""
    return skew_join(
        staged_sales,
        target.select("staged_file").distinct(),
        "staged_file",
        "left_anti",
    )
