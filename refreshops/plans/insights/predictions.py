"""Train models on runs before ``training_end`` and apply them to the remaining (test) runs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from refreshops.functions.times import timestamp_ntz_lit
from refreshops.models import durations, failures, families
from refreshops.operators import runs
from refreshops.session import stage
from refreshops.settings import TRAINING_END
from refreshops.sources import DataDir, Tables, TableStore

log = logging.getLogger(__name__)


def duration_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the duration of each successful run in the test set, for cycle planning.

    Saves ``duration_model_jobs`` and ``duration_model_overall``; ``duration_model_score`` compares
    the prediction error against a per-job median baseline.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    timed_runs = runs.get_timed_runs(tables["executions"]).selectExpr(
        *runs.RUN_KEY, "duration_micros / 1000000 AS actual_seconds"
    )
    train_df, test_df = _split_train_test(timed_runs, training_end)
    model = durations.DurationModel.fit(train_df, tables["refresh_jobs"])
    store.commit(duration_model_jobs=model.jobs, duration_model_overall=model.overall)
    saved_model = durations.DurationModel(
        store.read("duration_model_jobs"), store.read("duration_model_overall")
    )
    predictions = saved_model.predict(test_df)
    _report_metrics(store, "duration_model_score", durations.score(predictions))
    return predictions.drop("baseline_seconds")


def failure_risk(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the failure probability of each run in the test set.

    Saves ``failure_model_jobs`` and ``failure_model_overall``; ``failure_model_score`` compares the
    prediction error against a baseline of each job's smoothed failure rate.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    train_df, test_df = _split_train_test(
        runs.get_finished_runs(tables["executions"]), training_end
    )
    model = failures.FailureModel.fit(
        train_df, tables["refresh_jobs"], tables["refresh_job_sources"]
    )
    store.commit(failure_model_jobs=model.jobs, failure_model_overall=model.overall)
    saved_model = failures.FailureModel(
        store.read("failure_model_jobs"), store.read("failure_model_overall")
    )
    predictions = saved_model.predict(test_df)
    _report_metrics(store, "failure_model_score", failures.score(predictions))
    return predictions.drop("baseline")


def error_families(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Cluster the distinct error messages from runs and service calls into families by cause.

    Families are learned from failures before ``training_end``, and ``new_family`` flags a cause not
    seen in training. Saves ``family_model``, and writes ``error_messages`` and the per-family
    summary ``error_families``.
    """
    tables = Tables(spark, data_dir)
    store = TableStore(spark, out_dir)
    errors = families.get_failure_messages(
        tables["executions"], tables["refresh_attempt_log"]
    )
    test_count = count_if(col("at") >= timestamp_ntz_lit(training_end))
    message_counts = errors.groupBy("error_message").agg(
        (count("*") - test_count).alias("earlier_failures"),
        test_count.alias("later_failures"),
    )
    messages = stage(families.with_words(message_counts))
    train_df = messages.selectExpr("words", "earlier_failures AS failures").filter(
        "failures > 0"
    )
    model_df = store.replace("family_model", families.FamilyModel.fit(train_df).lists)
    assignments = families.FamilyModel(model_df).assign(messages).drop("words")
    assignments = store.replace("error_messages", assignments)
    summary = assignments.groupBy("family", "new_family").agg(
        count("*").alias("messages"),
        F.sum("earlier_failures").alias("earlier_failures"),
        F.sum("later_failures").alias("later_failures"),
    )
    store.replace("error_families", summary)
    return assignments


def _split_train_test(
    df: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split runs at ``training_end``. Both sets are reused, so stage them to scan the log once."""
    staged = stage(df)
    is_train = col("start_time") < timestamp_ntz_lit(training_end)
    return staged.filter(is_train), staged.filter(~is_train)


def _report_metrics(store: TableStore, table_name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", table_name, store.replace(table_name, metrics).first().asDict())
