"""Analyze the dependency graph's structure. Deleted jobs are included unless noted otherwise."""

from pyspark.sql import DataFrame, SparkSession

from refreshops.operators import dependencies
from refreshops.sources import DataDir, Tables


def refresh_tree(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every path from a root job (one with no precedents), for an indented tree view.

    A dense graph has far more paths than jobs; use ``dependency_levels`` to get depths without
    enumerating paths.
    """
    tables = Tables(spark, data_dir)
    return dependencies.build_tree_paths(
        tables["refresh_jobs"], tables["refresh_job_precedence"]
    )


def dependency_levels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each job's minimum and maximum depth in the dependency tree."""
    tables = Tables(spark, data_dir)
    return dependencies.compute_levels(
        tables["refresh_jobs"], tables["refresh_job_precedence"]
    )


def unreachable_jobs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find jobs the tree silently omits because only cycles or unknown jobs are upstream."""
    tables = Tables(spark, data_dir)
    return dependencies.find_unreachable_jobs(
        tables["refresh_jobs"], tables["refresh_job_precedence"]
    )


def dependency_cycles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find groups of jobs deadlocked by circular dependencies."""
    return dependencies.find_cycles(Tables(spark, data_dir)["refresh_job_precedence"])


def dependency_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group jobs into connected components that can run independently."""
    tables = Tables(spark, data_dir)
    return dependencies.find_independent_groups(
        tables["refresh_jobs"], tables["refresh_job_precedence"]
    )


def redundant_precedents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find dependencies that can all be removed together without changing reachability."""
    return dependencies.find_redundant_dependencies(
        Tables(spark, data_dir)["refresh_job_precedence"]
    )


def inherited_priority(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Assign each active job the most urgent priority among itself and its active dependants."""
    tables = Tables(spark, data_dir)
    active_jobs = tables["refresh_jobs"].filter("deleted IS NULL")
    return dependencies.compute_inherited_priorities(
        active_jobs, tables["refresh_job_precedence"]
    )
