"""Helpers for building and checking small test corpora. All test text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from refreshops.plans.statements import statement
from tests.support import collect_sorted_rows

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row found odds host path site page tokens template fingerprint mask key count group "
    "component_id kept probability spans candidate version n_words part turns place prefix rank "
    "rule verdict digest token_ids decoded first original _spread _slice"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add placeholder columns whose names collide with those the operators use."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Generate synthetic sentences with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du".split()
    terms = [
        "".join(syllables[int(digit)] for digit in str(n)) for n in range(vocabulary)
    ]
    sampled_words = rng.choices(
        terms, [1 / (rank + 10) for rank in range(vocabulary)], k=words
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in sampled_words)


def read_records(data_dir: str | Path, table: str) -> list[dict]:
    """Read a Parquet table from a corpus directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str | Path
) -> None:
    """Assert that the leading columns and their values match the statement's output in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.execute(statement(statement_name))
        columns = [column[0] for column in expected.description]
        assert result_df.columns[: len(columns)] == columns
        assert collect_sorted_rows(result_df, *columns) == sorted(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
