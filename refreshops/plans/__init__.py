"""Batch jobs. Each is a function that takes ``(spark, data_dir)`` and returns its result.

Jobs that write tables accept ``out_dir``, which defaults to a new directory under the cluster's
shared directory. Inputs are never modified: a job that updates a control table writes a working
copy derived only from the inputs, so rerunning it after an interruption is idempotent.

Where a job's result can be expressed in plain SQL, a ``.sql`` file of the same name accompanies it.
"""
