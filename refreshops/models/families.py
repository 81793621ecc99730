"""Cluster failure messages into families with a common cause.

Each message is tokenized into a word list. Families are the connected components of the similarity
graph over these lists, so their number depends on the data. Messages that match no known list are
clustered into new families in the same way.

Candidate generation misses no pairs: two similar lists always share one of their rarest words
(prefix filtering, Chaudhuri, Ganti and Kaushik, 2006), so each such word is a bucket key. A list is
first compared with its buckets' exemplars, which cheaply resolves the many near-duplicates of a
message, and then with any other members that could still change its result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, xxhash64

from refreshops.functions.messages import extract_cause_text, tokenize_cause
from refreshops.functions.statuses import FAILURE_RESULTS
from refreshops.functions.text import unquoted
from refreshops.operators import attempts, runs
from refreshops.operators.dependencies import BROADCAST_LIMIT
from refreshops.operators.graph import Graph, connected_components
from refreshops.operators.joins import skew_join
from refreshops.session import stage, stage_and_count

# Minimum Dice coefficient for two word lists to be considered similar.
MIN_SIMILARITY = 0.6

_DICE_SIMILARITY_EXPR = (
    "2 * size(array_intersect(words, other)) / (size(words) + size(other))"
)
# Upper bound on the similarity of two lists whose rarest shared word is the bucket key.
_SIMILARITY_UPPER_BOUND_EXPR = (
    "2 * least(rest, other_rest) / (size(words) + size(other))"
)
_MOST_FREQUENT_WORDS_EXPR = "min(struct(-failures, words)).words"


def get_failure_messages(executions: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Return ``error_message`` and timestamp ``at`` for failed runs and calls with a message."""
    failed_runs = runs.filter_by_result(executions, FAILURE_RESULTS).selectExpr(
        "coalesce(error_message, '') AS error_message",
        "coalesce(start_time, created_at) AS at",
    )
    failed_calls = attempt_log.filter(
        ~unquoted("phase").eqNullSafe(attempts.SKIP_PHASE)
    )
    return failed_runs.union(failed_calls.select("error_message", "logged_at").dropna())


def with_words(messages: DataFrame) -> DataFrame:
    """Add a ``words`` column with the tokenized cause of each ``error_message``."""
    return messages.withColumn(
        "words", tokenize_cause(extract_cause_text("error_message"))
    )


@dataclass(frozen=True)
class FamilyModel:
    """Clustering model. ``lists`` stores ``words``, ``failures`` and ``family`` per known list."""

    lists: DataFrame

    @classmethod
    def fit(cls, messages: DataFrame) -> "FamilyModel":
        """Fit the model on rows with ``words`` and a ``failures`` count."""
        # Always include a family for failures with an empty word list.
        empty_words = messages.sparkSession.sql(
            "SELECT array() AS words, 1 AS failures"
        )
        counts = (
            messages.select("words", "failures")
            .union(empty_words)
            .groupBy("words")
            .sum()
        )
        word_lists = stage(counts.toDF("words", "failures"))
        return cls(word_lists.join(_cluster_into_families(word_lists), "words"))

    def assign(self, messages: DataFrame) -> DataFrame:
        """Add ``family``, ``new_family`` and the ``similarity`` to the nearest known list.

        For new families, no known list reaches the threshold, and ``similarity`` is the best score
        among the candidates compared.
        """
        word_lists = messages.groupBy("words").agg(count("*").alias("failures"))
        known = self.lists.selectExpr("words", "family", "1D AS similarity")
        nearest, new_count = stage_and_count(
            word_lists.join(known, "words", "left"), "family IS NULL"
        )
        is_new = f"similarity < {MIN_SIMILARITY}"
        if new_count:
            unseen = nearest.filter("family IS NULL").select("words", "failures")
            matched = unseen.join(
                _find_nearest_family(unseen, self.lists), "words", "left"
            )
            nearest = nearest.filter("family IS NOT NULL").unionByName(matched)
            nearest, new_count = stage_and_count(
                nearest.fillna({"similarity": 0}), is_new
            )
        if new_count:
            unmatched = nearest.filter(is_new).drop("family")
            new_families = unmatched.join(_cluster_into_families(unmatched), "words")
            nearest = nearest.filter(f"NOT {is_new}").unionByName(new_families)
        assigned = nearest.selectExpr(
            "words", "family", f"{is_new} AS new_family", "similarity"
        )
        return skew_join(messages, assigned, "words")


def _count_words(word_lists: DataFrame) -> DataFrame:
    return stage(
        word_lists.selectExpr("explode(words) AS bucket").groupBy("bucket").count()
    )


def _bucket_by_prefix_words(word_lists: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Assign each list a ``bucket`` per word that could be the rarest shared with a similar list.

    ``rest`` is the suffix length from that word onwards, with words sorted by ascending frequency.
    """
    nodes = word_lists.withColumn("node", xxhash64("words"))
    words = nodes.selectExpr("node", "explode(words) AS bucket")
    rarest_first = expr(
        "sort_array(collect_list(struct(count, bucket))).bucket AS ranked"
    )
    ranked = (
        skew_join(words, word_counts, "bucket", "left")
        .groupBy("node")
        .agg(rarest_first)
    )
    exploded = nodes.join(ranked, "node").selectExpr(
        "*", "posexplode(ranked) AS (pos, bucket)"
    )
    members = exploded.selectExpr(*nodes.columns, "bucket", "size(words) - pos AS rest")
    return stage(members.filter(f"2 * rest / (size(words) + rest) >= {MIN_SIMILARITY}"))


def _find_nearest_family(word_lists: DataFrame, known: DataFrame) -> DataFrame:
    """Return each list's ``words`` with its best known match's ``family`` and ``similarity``."""

    def select_best_matches(pairs: DataFrame) -> DataFrame:
        best_match = expr("max(struct(similarity, family)) AS best")
        return pairs.groupBy("words").agg(best_match).select("words", "best.*")

    counts = _count_words(known)
    score_exprs = ("words", f"{_DICE_SIMILARITY_EXPR} AS similarity", "family")
    probes = _bucket_by_prefix_words(word_lists, counts)
    members = _bucket_by_prefix_words(known, counts)
    buckets = members.groupBy("bucket").agg(
        expr("min(struct(-failures, words AS other, family)) AS exemplar"),
        expr("min(size(words)) AS shortest"),
    )
    exemplar_pairs = skew_join(
        probes, buckets.select("bucket", "exemplar.*", "shortest"), "bucket"
    )
    initial_matches = stage(
        select_best_matches(exemplar_pairs.selectExpr(*score_exprs))
    )

    scored_probes = skew_join(
        exemplar_pairs.drop("other", "family"), initial_matches.drop("family"), "words"
    )
    candidates = scored_probes.filter(
        "2 * rest / (size(words) + greatest(rest, shortest)) > similarity"
    )
    others = members.selectExpr(
        "bucket", "words AS other", "rest AS other_rest", "family"
    )
    can_improve = f"{_SIMILARITY_UPPER_BOUND_EXPR} > similarity AND {_SIMILARITY_UPPER_BOUND_EXPR} >= {MIN_SIMILARITY}"
    pairs = skew_join(candidates, others, "bucket").filter(can_improve)
    return select_best_matches(
        initial_matches.union(
            pairs.filter(f"{_DICE_SIMILARITY_EXPR} > similarity").selectExpr(
                *score_exprs
            )
        )
    )


def _links(pairs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges from ``node`` to ``dst`` for similar pairs, and the edge count."""
    similar_pairs = pairs.filter(
        f"node != dst AND {_DICE_SIMILARITY_EXPR} >= {MIN_SIMILARITY}"
    )
    return stage_and_count(similar_pairs.selectExpr("node AS src", "dst").distinct())


def _pair_with_exemplars(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's most frequent word list."""
    exemplars = members.groupBy("bucket").agg(
        expr(f"{_MOST_FREQUENT_WORDS_EXPR} AS other")
    )
    return skew_join(members, exemplars.withColumn("dst", xxhash64("other")), "bucket")


def _find_cross_node_pairs(members: DataFrame) -> DataFrame:
    """Return the candidate pairs in each bucket that are not yet merged into the same ``node``.

    A bucket's largest node is on only one side of the join, which avoids self-joining its members.
    """
    sizes = members.groupBy("bucket", "node").count()
    largest = sizes.groupBy("bucket").agg(
        expr("max(struct(count, node)).node AS largest")
    )
    members = stage(skew_join(members, largest, "bucket"))
    others = members.filter("node != largest").selectExpr(
        "bucket", "words AS other", "rest AS other_rest", "node AS dst"
    )
    pairs = skew_join(members, others, "bucket")
    return pairs.filter(
        f"(node = largest OR node < dst) AND {_SIMILARITY_UPPER_BOUND_EXPR} >= {MIN_SIMILARITY}"
    )


def _cluster_into_families(word_lists: DataFrame) -> DataFrame:
    """Return each list's ``words`` and ``family``, named after the family's most frequent list."""

    def relabel_nodes(df: DataFrame, components: DataFrame) -> DataFrame:
        joined = skew_join(df, components, "node")
        return joined.drop("node").withColumnRenamed("component", "node")

    members = _bucket_by_prefix_words(
        word_lists.select("words", "failures"), _count_words(word_lists)
    )
    nodes = word_lists.selectExpr("xxhash64(words) AS node", "words", "failures")
    for generate_pairs in (_pair_with_exemplars, _find_cross_node_pairs):
        edges, edge_count = _links(generate_pairs(members))
        if edge_count:
            graph = Graph(
                stage(nodes.select("node").distinct()), edges, BROADCAST_LIMIT
            )
            components = stage(connected_components(graph))
            nodes = relabel_nodes(nodes, components)
            members = relabel_nodes(members, components)
    family_names = nodes.groupBy("node").agg(
        expr(f"array_join({_MOST_FREQUENT_WORDS_EXPR}, ' ') AS family")
    )
    return skew_join(nodes, family_names, "node").select("words", "family")
