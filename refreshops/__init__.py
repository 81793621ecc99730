"""Spark jobs for an analytics tenant's refresh operations.

``plans`` and ``streaming`` contain the runnable jobs, each a function of ``(spark, data_dir)``.
Jobs read and write through ``sources`` and are composed from ``operators`` and ``models``
(DataFrame transformations) and ``functions`` (Column expressions).
"""
