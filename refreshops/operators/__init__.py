"""DataFrame-to-DataFrame transformations that take no paths and write no tables.

Data can be heavily skewed towards a single job, workspace, site or run, so operators aggregate
before joining, join raw rows with ``joins.skew_join``, and use ``ordering`` instead of windows
partitioned by these keys.
"""
