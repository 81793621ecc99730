"""Predict refresh failures.

A job's failure probability is its observed failure rate, shrunk towards a group prior. Jobs are
grouped by item type and whether they read from SharePoint. The prior strength is selected by
leave-one-out cross-validation, which has a closed form in each job's run and failure counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from refreshops.operators.joins import skew_join
from refreshops.operators.readiness import flag_throttled
from refreshops.session import stage
from refreshops.sources.tables import create_single_row_df

# Prior strength, as a pseudo-count of runs: the baseline's value and the model's search grid.
BASELINE_PRIOR_STRENGTH = 5
CANDIDATE_PRIOR_STRENGTHS = (BASELINE_PRIOR_STRENGTH, 2, 3, 8, 13, 21)

# Each group's rate is in turn shrunk towards the global rate, weighted as this many jobs.
_GROUP_PRIOR_STRENGTH = 30


@dataclass(frozen=True)
class FailureModel:
    """Failure model with a per-job ``probability`` in ``jobs`` and a default in ``overall``.

    ``overall`` has one row, used for unseen jobs. Both include a ``baseline`` without group priors.
    """

    jobs: DataFrame
    overall: DataFrame

    @classmethod
    def fit(
        cls, runs: DataFrame, refresh_jobs: DataFrame, sources: DataFrame
    ) -> "FailureModel":
        """Fit the model on runs with ``job_name`` and ``failed``."""
        counts = runs.groupBy("job_name").agg(
            count("*").alias("runs"), count_if("failed").alias("failures")
        )
        with_type = counts.join(
            refresh_jobs.select("job_name", "object_type"), "job_name", "full"
        )
        # A job's weight (``say``) in its group's rate grows with its run count but stays below 1.
        jobs = stage(
            flag_throttled(with_type.fillna(0), sources).selectExpr(
                "job_name",
                "struct(object_type, throttled) AS peers",
                "runs",
                "failures",
                f"runs / (runs + {BASELINE_PRIOR_STRENGTH}) AS say",
                f"failures / (runs + {BASELINE_PRIOR_STRENGTH}) AS failing_say",
            )
        )
        pooled_rate, weighted_rate = jobs.selectExpr(
            "zeroifnull(try_divide(sum(failures), sum(runs)))",
            "zeroifnull(try_divide(sum(failing_say), sum(say)))",
        ).first()
        prior = (F.sum("failing_say") + _GROUP_PRIOR_STRENGTH * weighted_rate) / (
            F.sum("say") + _GROUP_PRIOR_STRENGTH
        )
        with_prior = skew_join(
            jobs, jobs.groupBy("peers").agg(prior.alias("prior")), "peers"
        )
        strength = _select_prior_strength(with_prior)
        rates = with_prior.withColumn("pooled", lit(pooled_rate)).selectExpr(
            "job_name",
            f"(failures + {strength} * prior) / (runs + {strength}) AS probability",
            f"(failures + {BASELINE_PRIOR_STRENGTH} * pooled) / (runs + {BASELINE_PRIOR_STRENGTH}) AS baseline",
        )
        overall = {
            "probability": weighted_rate,
            "baseline": pooled_rate,
            "strength": strength,
        }
        return cls(rates, create_single_row_df(runs.sparkSession, **overall))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``probability`` and ``baseline`` by joining on ``job_name``."""
        defaults = self.overall.select("probability", "baseline").first().asDict()
        return skew_join(runs, self.jobs, "job_name", "left").fillna(defaults)


def score(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) for the model and the baseline."""
    return predictions.selectExpr(
        "count(*) AS runs",
        "avg(pow(probability - int(failed), 2)) AS model_error",
        "avg(pow(baseline - int(failed), 2)) AS baseline_error",
    )


def _select_prior_strength(jobs: DataFrame) -> int:
    """Return the prior strength that minimizes the leave-one-out squared error."""
    error_exprs = (
        f"""zeroifnull(sum(
                failures * pow(1 - (failures - 1 + {k} * prior) / (runs - 1 + {k}), 2)
                + (runs - failures) * pow((failures + {k} * prior) / (runs - 1 + {k}), 2)))"""
        for k in CANDIDATE_PRIOR_STRENGTHS
    )
    error_by_strength = dict(
        zip(CANDIDATE_PRIOR_STRENGTHS, jobs.selectExpr(*error_exprs).first())
    )
    return min(CANDIDATE_PRIOR_STRENGTHS, key=error_by_strength.get)
