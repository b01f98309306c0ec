"""Predict job failure and duration from the features available at start time.

Both models are ridge-regularised linear models over hashed categorical features. Feature hashing
needs no vocabulary, so it scales to any number of workflows and hosts, and unseen values have no
effect.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    struct,
    trim,
    unix_micros,
    when,
)

from rowtide.catalog import JOB
from rowtide.frames import cached, first_per_key, local_frame, union_all
from rowtide.functions.times import utc_hour_of_day
from rowtide.operators.changes import LOG_ORDER, has_key, decode_typed_changes
from rowtide.storage.scratch import staged

_CATEGORIES = ("dag_id", "job_type", "executor_class", "hostname", "unixname")
_FEATURES = [f"{name}_feature" for name in (*_CATEGORIES, "start")]
_HOURS_PER_SHIFT = 4

# Hash buckets per distinct feature value. The total is bounded to keep the model small.
_SLOTS_PER_VALUE = 16
_MIN_SLOTS, _MAX_SLOTS = 1 << 13, 1 << 22
# Ridge penalties, expressed as the weight of the zero-effect prior relative to a single job.
_FAILURE_PENALTY = 3.0
_DURATION_PENALTY = 0.5
_SOLVER = {"standardization": False, "weightCol": "weight", "maxIter": 50, "tol": 1e-4}

# Clamp log durations to these quantiles, since a 1970 start date yields a duration of decades.
_OUTLIER_QUANTILES = [0.005, 0.995]
_DEFAULT_DURATION_SECONDS = 60.0
_LOG_SECONDS_LIMIT = 30.0


def summarise_job_history(versions: DataFrame) -> DataFrame:
    """Aggregate a landed table to one row per job, with its earliest non-null attributes.

    ``failed`` is 1 if any version failed, else 0 if any succeeded, else null. ``seconds`` is the
    time from the earliest start to the latest end, or null if that is not positive.
    """

    def earliest_non_null(name: str) -> Column:
        timestamped_value = struct("latest_heartbeat", name)
        return F.min(when(col(name).isNotNull(), timestamped_value))[name].alias(name)

    seconds = (unix_micros(F.max("end_date")) - unix_micros(F.min("start_date"))) / 1e6
    return (
        versions.filter(has_key(JOB))
        .groupBy("id")
        .agg(
            *map(earliest_non_null, _CATEGORIES),
            F.min("start_date").alias("start_date"),
            expr(
                "max(CASE state WHEN 'failed' THEN 1D WHEN 'success' THEN 0D END) AS failed"
            ),
            when(seconds > 0, seconds).alias("seconds"),
        )
    )


def extract_new_jobs(records: DataFrame) -> DataFrame:
    """Return the first insert for each job in the feed."""
    spec = JOB.narrowed(*_CATEGORIES, "start_date")
    inserts = decode_typed_changes(records, spec).filter(
        has_key(spec) & (col("op") == "c")
    )
    return first_per_key(inserts.select(*spec.columns, *LOG_ORDER), ["id"], LOG_ORDER)


def _with_features(jobs: DataFrame) -> DataFrame:
    hour_bucket = floor(utc_hour_of_day(col("start_date")) / _HOURS_PER_SHIFT).cast(
        "string"
    )
    values = [*(lower(trim(name)) for name in _CATEGORIES), hour_bucket]
    return jobs.withColumns(dict(zip(_FEATURES, values)))


def _clamp(name: str, low: float, high: float) -> Column:
    return least(greatest(name, lit(low)), lit(high))


def _aggregate_examples(jobs: DataFrame, label: Column, *extra_keys: str) -> DataFrame:
    """Collapse jobs with identical features into one weighted example with the mean label.

    This gives the same fit as training on the individual jobs.
    """
    grouped = _with_features(jobs).groupBy(*_FEATURES, *extra_keys)
    return grouped.agg(
        avg(label).alias("label"), count("*").cast("double").alias("weight")
    )


def _fit(
    examples: DataFrame, prior: list[dict], estimator_cls: type, penalty: float
) -> PipelineModel:
    """Fit a model on weighted examples, plus featureless pseudo-examples that encode a prior."""
    prior_examples = local_frame(
        examples.sparkSession, prior, "label double, weight double"
    )
    with staged(union_all([examples, prior_examples]).hint("rebalance")) as training:
        stats = training.agg(F.sum("weight"), *map(approx_count_distinct, _FEATURES))
        total_weight, *cardinalities = stats.first()
        num_features = min(
            max(1 << (_SLOTS_PER_VALUE * sum(cardinalities)).bit_length(), _MIN_SLOTS),
            _MAX_SLOTS,
        )
        hasher = FeatureHasher(
            numFeatures=num_features, inputCols=_FEATURES, outputCol="features"
        )
        model = estimator_cls(regParam=penalty / total_weight, **_SOLVER).fit(
            hasher.transform(training)
        )
    return PipelineModel([hasher, model])


@dataclass(frozen=True)
class _BaseJobModel:
    stages: PipelineModel

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.stages.save(path)


class FailureModel(_BaseJobModel):
    """Logistic regression that predicts whether a job will fail."""

    @classmethod
    def train(cls, versions: DataFrame) -> Self:
        """Train on the finished jobs in a landed table."""
        finished_jobs = summarise_job_history(versions).dropna(subset="failed")
        examples = _aggregate_examples(finished_jobs, col("failed"), "failed")
        # A pseudo-count of 0.5 per class keeps the fit defined on single-class or empty history.
        prior = [{"label": label, "weight": 0.5} for label in (0.0, 1.0)]
        return cls(_fit(examples, prior, LogisticRegression, _FAILURE_PENALTY))

    def score(self, jobs: DataFrame) -> DataFrame:
        """Add ``failure_probability`` to a batch or streaming DataFrame of typed job rows."""
        probability = vector_to_array(col("probability"))[1].alias(
            "failure_probability"
        )
        return self.stages.transform(_with_features(jobs)).select(
            *jobs.columns, probability
        )


class DurationModel(_BaseJobModel):
    """Linear regression on log duration, so feature effects are multiplicative."""

    @classmethod
    def train(cls, versions: DataFrame) -> Self:
        """Train on the jobs in a landed table that have a positive duration."""
        labelled_jobs = (
            summarise_job_history(versions)
            .withColumn("label", log("seconds"))
            .dropna(subset="label")
        )
        with cached(labelled_jobs):
            default_bounds = [math.log(_DEFAULT_DURATION_SECONDS)] * 2
            low, high = (
                labelled_jobs.approxQuantile("label", _OUTLIER_QUANTILES, 1e-4)
                or default_bounds
            )
            examples = _aggregate_examples(labelled_jobs, _clamp("label", low, high))
            prior = [{"label": (low + high) / 2, "weight": 0.01}]
            return cls(_fit(examples, prior, LinearRegression, _DURATION_PENALTY))

    def score(self, jobs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to a batch or streaming DataFrame of typed job rows."""
        log_seconds = _clamp("prediction", -_LOG_SECONDS_LIMIT, _LOG_SECONDS_LIMIT)
        predictions = self.stages.transform(_with_features(jobs))
        return predictions.select(
            *jobs.columns, exp(log_seconds).alias("predicted_seconds")
        )
