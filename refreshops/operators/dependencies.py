"""Job dependency graph analysis: depth, cycles, connected components, impact and priority.

A *root* is a job with no precedents at all. Edges point from a precedent to the jobs that depend
on it.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    size,
    struct,
)

from refreshops.operators.graph import (
    Graph,
    connected_components,
    find_cyclic_components,
    compute_earliest_finishes,
    find_min_upstream_node,
    compute_shortest_distances,
    remove_cycle_edges,
)
from refreshops.operators.joins import skew_join
from refreshops.operators.reach import Reach
from refreshops.session import stage, stage_and_count

# Tree view formatting: the separator between job names in a path, and the indent per level.
PATH_SEPARATOR = " > "
INDENT = "  · "

# Maximum combined node and edge count for broadcasting a graph: about 50 MB with numeric IDs.
BROADCAST_LIMIT = 750_000


def build_job_graph(jobs: DataFrame, precedence: DataFrame) -> Graph:
    """Build a graph of ``jobs`` and the dependencies between them, with node IDs in row order.

    Iterating over numeric IDs instead of names of up to 200 characters keeps shuffled rows small.
    """
    nodes, node_count = stage_and_count(
        jobs.withColumn("node", monotonically_increasing_id())
    )
    is_large = node_count + precedence.count() > BROADCAST_LIMIT
    edges = precedence
    for name_col, endpoint in (("job_name", "dst"), ("precedent_job_name", "src")):
        node_ids = nodes.selectExpr(f"job_name AS {name_col}", f"node AS {endpoint}")
        edges = skew_join(edges, node_ids, name_col, may_broadcast=not is_large)
    return Graph(nodes, stage(edges.select("src", "dst")), BROADCAST_LIMIT, is_large)


def build_tree_paths(refresh_jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    """Enumerate all simple paths (no repeated job) from a root through configured jobs."""

    def extend_paths(messages: DataFrame) -> DataFrame:
        return messages.filter("stays OR NOT array_contains(path, dst)").selectExpr(
            "dst AS node",
            "if(stays, path, array_append(path, dst)) AS path",
            "NOT stays AS active",
        )

    # Paths consist of names, so names serve as node IDs. They need a lower broadcast limit.
    dependencies = skew_join(precedence, refresh_jobs, "job_name", "left_semi")
    graph = Graph(
        refresh_jobs.selectExpr("job_name AS node"),
        dependencies.selectExpr("precedent_job_name AS src", "job_name AS dst"),
        BROADCAST_LIMIT // 8,
    )
    frontier = _find_roots(graph, refresh_jobs, precedence).selectExpr(
        "job_name AS node", "array(job_name) AS path", "true AS active"
    )
    completed_paths, frontier_size = [], 1
    while frontier_size:
        paths, frontier_size = graph.advance(frontier, extend_paths, apart=["path"])
        completed_paths.append(
            paths.filter("NOT active").selectExpr("node AS job_name", "path")
        )
        frontier = paths.filter("active")

    level = size("path") - 1
    return skew_join(
        reduce(DataFrame.union, completed_paths), refresh_jobs, "job_name"
    ).select(
        level.alias("level"),
        "job_name",
        concat(repeat(lit(INDENT), level), "object_name").alias("indented_name"),
        "object_type",
        "workspace_name",
        "priority",
        array_join("path", PATH_SEPARATOR).alias("full_path"),
    )


def compute_levels(refresh_jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    """Compute each reachable job's minimum and maximum depth from a root.

    ``max_level`` is null for jobs in or downstream of a cycle.
    """
    graph = build_job_graph(refresh_jobs.select("job_name"), precedence)
    reachable_nodes = _compute_root_distances(graph, precedence)
    reachable_edges = graph.join(
        graph.edges, reachable_nodes.selectExpr("node AS src"), "src", "left_semi"
    )
    longest_paths = compute_earliest_finishes(
        replace(graph, nodes=reachable_nodes, edges=reachable_edges),
        reachable_nodes.selectExpr("node", "1 AS duration", "false AS held"),
    )
    node_levels = graph.join(
        graph.nodes, graph.join(reachable_nodes, longest_paths, "node"), "node"
    )
    return node_levels.selectExpr(
        "job_name", "distance AS min_level", "finish - 1 AS max_level"
    )


def find_unreachable_jobs(refresh_jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    """Return jobs unreachable from any root, with counts of unknown and unreachable precedents."""
    graph = build_job_graph(
        refresh_jobs.select("job_name", "workspace_name"), precedence
    )
    unreachable_nodes = graph.nodes.join(
        _compute_root_distances(graph, precedence), "node", "left_anti"
    )
    return _with_precedent_counts(unreachable_nodes, graph, precedence).selectExpr(
        "job_name",
        "workspace_name",
        "named - linked AS unknown_precedents",
        "linked AS unreachable_precedents",
    )


def find_cycles(precedence: DataFrame) -> DataFrame:
    """Return jobs in dependency cycles, with their component's ID (minimum job name) and size."""
    graph = _build_precedence_graph(precedence)
    return _describe_components(graph, find_cyclic_components(graph)).toDF(
        "job_name", "cycle_id", "cycle_size"
    )


def find_independent_groups(
    refresh_jobs: DataFrame, precedence: DataFrame
) -> DataFrame:
    """Return each job with its connected component's ID (minimum job name) and size."""
    graph = build_job_graph(refresh_jobs.select("job_name"), precedence)
    return _describe_components(graph, connected_components(graph)).toDF(
        "job_name", "group_id", "group_size"
    )


def count_blocked_jobs(
    failed: DataFrame, pending: DataFrame, precedence: DataFrame
) -> DataFrame:
    """For each pending job in ``failed``, count the pending jobs it blocks and their max depth."""
    graph = build_job_graph(pending.select("job_name"), precedence)
    origins = stage(
        graph.nodes.join(failed, "job_name", "left_semi").toDF("job_name", "origin")
    )
    reach = Reach.explore(
        graph, origins.selectExpr("origin AS node", "origin", "0 AS distance")
    )
    impact = (
        reach.counts_by_distance()
        .groupBy("origin")
        .agg(
            expr("sum(nodes) - 1 AS held_up"),
            expr("sum(if(distance = 1, nodes, 0)) AS held_directly"),
            expr("max(distance) AS depth"),
        )
    )
    return origins.join(impact, "origin").drop("origin")


def compute_source_impact(
    sources: DataFrame, jobs: DataFrame, precedence: DataFrame
) -> DataFrame:
    """Compute downstream job and workspace counts and max depth for each source a job reads."""
    graph = build_job_graph(
        jobs.select("job_name", "workspace_id", "priority"), precedence
    )
    source_key = struct("datasource_type", "datasource_connection").alias("source")
    source_readers = (
        skew_join(sources, graph.nodes, "job_name")
        .select(source_key, "node")
        .distinct()
    )
    reader_counts = source_readers.groupBy("source").count()
    origins = stage(reader_counts.withColumn("origin", monotonically_increasing_id()))
    start_nodes = skew_join(source_readers, origins, "source").selectExpr(
        "node", "origin", "0 AS distance"
    )
    reach = Reach.explore(graph, stage(start_nodes))
    impact = (
        reach.counts_by_distance()
        .groupBy("origin")
        .agg(F.sum("nodes"), F.max("distance"))
    )
    return (
        origins.join(impact.toDF("origin", "affected_jobs", "depth"), "origin")
        .join(reach.values_met(graph.nodes, "workspace_id").drop("least"), "origin")
        .join(reach.values_met(graph.nodes, "priority").drop("distinct"), "origin")
        .selectExpr(
            *("source.*", "count AS readers", "affected_jobs"),
            *("`distinct` AS affected_workspaces", "least AS top_priority", "depth"),
        )
    )


def compute_earliest_waves(
    refresh_jobs: DataFrame, precedence: DataFrame, completed: DataFrame
) -> DataFrame:
    """Compute the first ``wave`` in which each pending job can be ready; null if it never can."""
    completed_names = stage(completed.select("job_name"))
    precedent_col = "precedent_job_name"
    pending = refresh_jobs.select("job_name", "priority").join(
        completed_names, "job_name", "left_anti"
    )
    unmet_dependencies = skew_join(
        precedence, completed_names.toDF(precedent_col), precedent_col, "left_anti"
    )
    graph = build_job_graph(pending, unmet_dependencies)
    tasks = _with_precedent_counts(graph.nodes, graph, unmet_dependencies).selectExpr(
        "node", "1 AS duration", "named > linked AS held"
    )
    schedule = graph.nodes.join(compute_earliest_finishes(graph, stage(tasks)), "node")
    return schedule.selectExpr("job_name", "priority", "finish AS wave")


def compute_finish_times(jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    """Compute each job's earliest finish and critical-path precedent from ``own_micros``."""
    graph = build_job_graph(jobs.select("job_name", "own_micros"), precedence)
    tasks = graph.nodes.selectExpr("node", "own_micros AS duration", "false AS held")
    finish_times = graph.join(
        graph.nodes, compute_earliest_finishes(graph, tasks), "node"
    )
    critical_precedents = (
        graph.join(graph.edges, finish_times.withColumnRenamed("node", "src"), "src")
        .groupBy(col("dst").alias("node"))
        .agg(expr("min(struct(-finish, job_name)).job_name AS slowest"))
    )
    return graph.join(finish_times, critical_precedents, "node", "left").selectExpr(
        "job_name",
        "own_micros",
        "finish AS finish_micros",
        "if(finish IS NULL, NULL, slowest) AS critical_precedent",
    )


def find_redundant_dependencies(precedence: DataFrame) -> DataFrame:
    """Return transitively implied dependencies and the length of their shortest indirect path.

    Dependencies within cycles are excluded. An indirect path needs another edge out of the job and
    another into the precedent, so the search starts only from jobs with such a dependency and goes
    no further upstream than its precedent.
    """
    reversed_dag = _renumber_topologically(
        remove_cycle_edges(_build_precedence_graph(precedence)).reversed()
    )
    candidates = edges = reversed_dag.edges
    for endpoint in ("src", "dst"):
        branching_nodes = edges.groupBy(endpoint).count().filter("count > 1")
        candidates = reversed_dag.join(
            candidates, branching_nodes, endpoint, "left_semi"
        )
    candidates = stage(candidates.selectExpr("src AS origin", "dst AS node"))
    first_hops = edges.selectExpr("dst AS node", "src AS origin", "1 AS distance")
    search_bounds = candidates.groupBy("origin").agg(F.max("node").alias("horizon"))
    start_nodes = stage(
        reversed_dag.join(first_hops, search_bounds, "origin").filter("node < horizon")
    )
    redundant_edges = Reach.explore(reversed_dag, start_nodes).distances_of(candidates)
    named_edges = _add_job_names(
        redundant_edges, reversed_dag, origin="job_name", node="precedent_job_name"
    )
    return named_edges.selectExpr(
        "job_name", "precedent_job_name", "distance AS detour_length"
    )


def compute_inherited_priorities(jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    """Compute the most urgent priority among each job and its downstream jobs, and its origin."""
    order_cols = ("priority", "job_name")
    graph = build_job_graph(jobs.select(*order_cols).orderBy(*order_cols), precedence)
    with_min_downstream = graph.join(
        graph.nodes, find_min_upstream_node(graph.reversed()), "node"
    )
    priority_lookup = graph.nodes.select("node", *order_cols).toDF(
        "least", "effective_priority", "donor"
    )
    return graph.join(with_min_downstream, priority_lookup, "least").selectExpr(
        "job_name",
        "priority",
        "effective_priority",
        "if(effective_priority < priority, donor, NULL) AS inherited_from",
    )


def _build_precedence_graph(precedence: DataFrame) -> Graph:
    """Build a graph of all dependencies, including those that reference unconfigured jobs."""
    job_names = precedence.selectExpr(
        "explode(array(job_name, precedent_job_name)) AS job_name"
    )
    return build_job_graph(job_names.distinct(), precedence)


def _renumber_topologically(dag: Graph) -> Graph:
    """Reassign node IDs in topological order, so that every edge points to a higher ID."""
    tasks = dag.nodes.selectExpr("node", "1 AS duration", "false AS held")
    node_levels = dag.join(dag.nodes, compute_earliest_finishes(dag, tasks), "node")
    sorted_nodes = node_levels.orderBy("finish", "node").selectExpr(
        "job_name", "node AS was"
    )
    nodes = stage(sorted_nodes.withColumn("node", monotonically_increasing_id()))
    edges = dag.edges
    for endpoint in ("src", "dst"):
        renumbered = dag.join(
            edges, nodes.selectExpr(f"was AS {endpoint}", "node"), endpoint
        )
        edges = renumbered.drop(endpoint).withColumnRenamed("node", endpoint)
    return replace(
        dag, nodes=nodes.drop("was"), edges=stage(edges.select("src", "dst"))
    )


def _add_job_names(rows: DataFrame, graph: Graph, **aliases: str) -> DataFrame:
    """Add a job name column for each node ID column in ``aliases``, named by its alias."""
    for id_col, alias in aliases.items():
        job_names = graph.nodes.selectExpr(f"node AS {id_col}", f"job_name AS {alias}")
        rows = graph.join(rows, job_names, id_col)
    return rows


def _find_roots(graph: Graph, jobs: DataFrame, precedence: DataFrame) -> DataFrame:
    return graph.join(
        jobs, precedence.select("job_name").distinct(), "job_name", "left_anti"
    )


def _compute_root_distances(graph: Graph, precedence: DataFrame) -> DataFrame:
    roots = _find_roots(graph, graph.nodes, precedence).selectExpr(
        "node", "0 AS distance"
    )
    return compute_shortest_distances(graph, roots)


def _with_precedent_counts(
    jobs: DataFrame, graph: Graph, precedence: DataFrame
) -> DataFrame:
    """Add each job's declared precedent count (``named``) and graph in-degree (``linked``)."""
    declared_counts = precedence.groupBy("job_name").agg(count("*").alias("named"))
    in_degrees = graph.edges.groupBy("dst").count().toDF("node", "linked")
    jobs_with_counts = jobs.join(declared_counts, "job_name", "left").join(
        in_degrees, "node", "left"
    )
    return jobs_with_counts.fillna(0, ["named", "linked"])


def _describe_components(graph: Graph, components: DataFrame) -> DataFrame:
    """Return each component member's job name, with the component's minimum job name and size."""
    members = graph.nodes.join(components, "node")
    summaries = members.groupBy("component").agg(
        F.min("job_name").alias("least_name"), count("*").alias("size")
    )
    return skew_join(members, summaries, "component").select(
        "job_name", "least_name", "size"
    )
