"""Equi-joins that keep partitions balanced when join keys are skewed."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from refreshops.session import get_shuffle_partitions, stage, stage_and_count

# A key gets one salt bucket per this many rows, and only the most frequent keys are salted.
ROWS_PER_LANE = 20_000
MAX_HOT_KEYS = 10_000
# Hot keys are detected from a sample. This affects partitioning only, never the join result.
_SAMPLE_FRACTION = 0.01
# Maximum size, in 64-bit words, of a Bloom filter broadcast by ``split_join_candidates``. Ten
# million keys give about 1% false positives, which are shuffled needlessly but change no result.
SIEVE_WORDS = 1 << 21


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join that splits hot keys in ``rows`` across tasks.

    Spark broadcasts a side if its measured size allows it. Otherwise adaptive query execution
    (AQE) splits hot keys, but only if both sides are shuffled for this join alone; an aggregation
    or another join on the same key would reuse the shuffle. Adding the key's hash to the join keys
    prevents that reuse. If AQE cannot detect skew in this session, hot keys are salted instead.

    If ``may_broadcast`` is false, both sides are shuffled so neither is collected to the driver.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Equal values have the same hash only if they also have the same type.
    dtypes = dict(rows.dtypes)
    hash_col = "_spread"
    while hash_col in (*dtypes, *other.columns):
        hash_col += "_"
    key_hash = F.hash(*(F.col(key).try_cast(dtypes[key]) for key in join_keys)).alias(
        hash_col
    )
    rows = rows.select("*", key_hash)
    other = other.select("*", key_hash)
    if not _aqe_handles_skew(rows.sparkSession):
        rows, other = _salt_hot_keys(rows, other, hash_col)
    if not may_broadcast:
        other = other.hint("merge")
    return rows.join(other, [*join_keys, hash_col], how).drop(hash_col)


def split_join_candidates(
    rows: DataFrame, join_targets: Sequence[tuple[DataFrame, Sequence[Column]]]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible join matches and definite non-matches without shuffling them.

    Each entry in ``join_targets`` is a table and its join key with ``rows``. The table's keys are
    aggregated into a Bloom filter of bounded size, so there are no false negatives.
    """
    word_index = pmod("_hash", lit(SIEVE_WORDS)).alias("_word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 48, 56)
    )
    flagged = rows.withColumn("_passes", lit(False))
    for other, key in join_targets:
        # Equal values have the same hash only if they also have the same type.
        key_schema = rows.select(*key).schema
        cast_key = (
            col.try_cast(field.dataType)
            for col, field in zip(key, key_schema, strict=True)
        )
        key_hash = xxhash64(*cast_key).alias("_hash")
        bloom_filter = (
            other.select(key_hash)
            .groupBy(word_index)
            .agg(expr(f"bit_or({bitmask}) AS _set"))
        )
        probe_side = flagged.select("*", key_hash).select("*", word_index)
        flagged = probe_side.join(broadcast(bloom_filter), "_word", "left").select(
            *rows.columns,
            expr(f"_passes OR (({bitmask}) & ~coalesce(_set, 0L)) = 0 AS _passes"),
        )
    return flagged.filter("_passes").drop("_passes"), flagged.filter(
        "NOT _passes"
    ).drop("_passes")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, assuming those sharing a ``key`` are identical. Shuffles only duplicates."""
    duplicate_keys = stage(rows.groupBy(key).count().filter("count > 1").select(key))
    deduplicated = skew_join(rows, duplicate_keys, key, "left_semi").distinct()
    return (
        skew_join(rows, duplicate_keys, key, "left_anti")
        .union(deduplicated)
        .select(*rows.columns)
    )


def deduplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct rows, shuffling full rows only where ``key`` may be duplicated."""
    duplicate_keys = rows.groupBy(*key).count().filter("count > 1")
    candidates, unique_rows = split_join_candidates(
        rows, [(duplicate_keys, [F.col(name) for name in key])]
    )
    return unique_rows.union(candidates.distinct())


def flag_matches(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``other`` has a row with the same key."""
    other_keys = other.select(*on, lit(True).alias(flag_col)).distinct()
    return skew_join(rows, other_keys, on, "left").fillna({flag_col: False})


def _aqe_handles_skew(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed partitions in this session.

    With very many partitions, Spark records only their average size unless configured otherwise.
    """
    get_conf = spark.conf.get
    skew_join_enabled = all(
        get_conf(f"spark.sql.adaptive.{option}").lower() == "true"
        for option in ("enabled", "skewJoin.enabled")
    )
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return skew_join_enabled and (
        get_shuffle_partitions(spark) <= compression_threshold or tracks_skewed_blocks
    )


def _salt_hot_keys(
    rows: DataFrame, other: DataFrame, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate their matches in ``other`` per salt bucket."""
    buckets_needed = floor(count("*") / _SAMPLE_FRACTION / ROWS_PER_LANE)
    num_buckets = least(
        buckets_needed, lit(4 * get_shuffle_partitions(rows.sparkSession))
    ).alias("_lanes")
    skewed_keys = (
        rows.sample(_SAMPLE_FRACTION, seed=1)
        .groupBy(hash_col)
        .agg(num_buckets)
        .filter("_lanes > 1")
    )
    hot_keys, hot_key_count = stage_and_count(
        skewed_keys.orderBy(desc("_lanes")).limit(MAX_HOT_KEYS)
    )
    if not hot_key_count:
        return rows, other

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_buckets = df.join(broadcast(hot_keys), hash_col, "left").fillna(
            {"_lanes": 1}
        )
        salted = with_buckets.withColumn("_lane", salt)
        return salted.withColumn(hash_col, F.col(hash_col) + F.col("_lane")).drop(
            "_lanes", "_lane"
        )

    # Row values vary the salt within a partition, and the partition ID separates exact duplicates.
    # Unlike a random number, both are stable across task retries.
    hashable_cols = (
        rows[name]
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    )
    return (
        add_salt(rows, pmod(xxhash64(spark_partition_id(), *hashable_cols), "_lanes")),
        add_salt(other, expr("explode(sequence(0L, _lanes - 1))")),
    )
