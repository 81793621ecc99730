"""Aggregate expressions for summarising groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct, when

from refreshops.functions import ColumnOrName


def unique_value_or_default(value: ColumnOrName, default: object = None) -> Column:
    """Return the group's only distinct value, else ``default``. Null counts as a distinct value.

    Comparing min and max avoids a distinct count and the extra shuffle it requires.
    """
    value_struct = struct(value)
    return when(F.min(value_struct) == F.max(value_struct), F.max(value)).otherwise(
        default
    )


def collect_sorted_names(name: ColumnOrName) -> Column:
    """Collect the group's non-null names into an array sorted by code point.

    Use only when the array itself is an output value, since it must fit in a single row.
    """
    return sort_array(collect_list(name))
