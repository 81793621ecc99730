"""Migrations that span the whole control store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refreshops.functions.text import name_key
from refreshops.operators import catalog, renames
from refreshops.operators.joins import skew_join
from refreshops.plans.config.edits import config_apply_jobs
from refreshops.plans.runlog.logging_calls import log_calls_apply
from refreshops.session import stage
from refreshops.sources import DataDir, TableStore, WorkingCopies
from refreshops.sources.tables import build_search_path

# Reference counts reported per job: output column -> (table, job name column).
_COUNTED_REFERENCES = {
    "runs": ("executions", "job_name"),
    "sources": ("refresh_job_sources", "job_name"),
    "precedents": ("refresh_job_precedence", "job_name"),
    "dependants": ("refresh_job_precedence", "precedent_job_name"),
}


def job_rename_migration(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Rename jobs whose items were renamed or moved, preserving history and dependencies.

    The five control tables containing job names are updated in one commit. A job whose new name is
    already in use, or also proposed for another job, is left unchanged and listed in
    ``unmigrated_jobs``. Returns a post-migration summary of each candidate job.
    """
    copies = WorkingCopies(spark, data_dir, out_dir)
    tables = copies.tables
    active_jobs = tables["refresh_jobs"].filter("deleted IS NULL")
    drifted_jobs = stage(
        catalog.find_drifted_jobs(active_jobs, tables["listing_pages"])
    )
    existing_names = (
        tables[name].select("job_name") for name in ("refresh_jobs", "jobs")
    )
    proposed = stage(
        renames.propose_renames(
            drifted_jobs, *existing_names, tables["refresh_job_precedence"]
        )
    )
    valid_renames = proposed.filter("obstacle IS NULL")

    def apply_renames(df: DataFrame) -> DataFrame:
        return renames.rename(
            df, valid_renames, *(c for c in df.columns if c.endswith("job_name"))
        )

    copies.update(
        "refresh_jobs", lambda jobs: renames.rename_configured_jobs(jobs, valid_renames)
    )
    for name in ("refresh_job_precedence", "refresh_job_sources", "jobs"):
        copies.update(name, apply_renames)
    old_names = valid_renames.selectExpr("old_name AS job_name")
    copies.update_log(
        apply_renames, lambda log: skew_join(log, old_names, "job_name", "left_semi")
    )
    store = copies.commit(
        unmigrated_jobs=proposed.dropna(subset="obstacle").drop("item")
    )

    outcomes = proposed.selectExpr(
        "old_name",
        "new_name",
        "obstacle IS NULL AS migrated",
        "if(obstacle IS NULL, new_name, old_name) AS job_name",
    )
    item_cols = ("job_name", "workspace_id", "workspace_name", "object_name")
    report = outcomes.join(store.read("refresh_jobs").select(*item_cols), "job_name")
    for count_col, (table, name) in _COUNTED_REFERENCES.items():
        counts = store.read(table).groupBy(name).count().toDF("job_name", count_col)
        report = report.join(counts, "job_name", "left")
    return report.drop("job_name").fillna(0, list(_COUNTED_REFERENCES))


def control_store_case_blind(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Apply requests and then both call feeds, ignoring case and trailing spaces in keys.

    Updated rows keep their original spelling. Returns a summary of the four output tables, grouped
    by normalized job name.
    """
    store = TableStore(spark, out_dir)
    search_path = build_search_path(store, data_dir)
    out_dir = store.folder.path()
    configured_jobs = config_apply_jobs(spark, search_path, out_dir, case_blind=True)
    run_log = log_calls_apply(
        spark, search_path, out_dir, with_mixed_calls=True, case_blind=True
    )

    def aggregate_by_name(df: DataFrame, **metrics: str) -> DataFrame:
        agg_exprs = (F.expr(expr).alias(name) for name, expr in metrics.items())
        return df.groupBy(name_key("job_name").alias("name_key")).agg(*agg_exprs)

    summaries = (
        aggregate_by_name(
            configured_jobs,
            configured_name="min(job_name)",
            priority="min(priority)",
            deleted="min(deleted)",
        ),
        aggregate_by_name(
            store.read("jobs"), state_name="min(job_name)", state_result="min(result)"
        ),
        aggregate_by_name(store.read("refresh_job_precedence"), precedents="count(*)"),
        aggregate_by_name(
            run_log, runs="count(*)", open_runs="count_if(end_time IS NULL)"
        ),
    )
    joined = reduce(lambda left, right: left.join(right, "name_key", "full"), summaries)
    return joined.fillna(0, ["precedents", "runs", "open_runs"])
