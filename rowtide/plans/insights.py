"""Jobs that report on the scheduler's workload and fit models to historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import JOB
from rowtide.models import spec_advice, traffic
from rowtide.models.jobs import DurationModel, FailureModel, extract_new_jobs
from rowtide.operators import history, workload
from rowtide.operators.changes import decode_typed_changes
from rowtide.operators.replicas import get_current_rows
from rowtide.plans import inputs, outputs

FORECAST_DAY = date(2025, 1, 4)


def job_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures and durations by DAG and day from the replicated job table."""
    spec = JOB.narrowed("dag_id", "state", "start_date", "end_date")
    changes_df = decode_typed_changes(inputs.records(spark, data_dir, "job_feed"), spec)
    return workload.compute_run_statistics(get_current_rows(changes_df, spec))


def job_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job state transitions and the time spent in the previous state."""
    transitions_df = history.summarize_transitions(
        inputs.records(spark, data_dir, "job_feed"), JOB, "state"
    )
    return transitions_df.withColumnsRenamed(
        {"from_value": "from_state", "to_value": "to_state", "row_count": "job_count"}
    )


def host_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak job concurrency from the archived row versions."""
    return workload.compute_peak_concurrency(
        inputs.table(spark, data_dir, "job_archive")
    )


def predict_job_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a job failure model on the archive, save it, and score the feed's new jobs."""
    model = FailureModel.train(inputs.table(spark, data_dir, "job_archive"))
    model.save(outputs.create_output_path(spark, "failure-model"))
    predictions_df = model.score(
        extract_new_jobs(inputs.records(spark, data_dir, "job_feed"))
    )
    return predictions_df.select("id", "dag_id", "failure_probability")


def predict_job_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a job duration model on the archive, save it, and score the feed's new jobs."""
    model = DurationModel.train(inputs.table(spark, data_dir, "job_archive"))
    model.save(outputs.create_output_path(spark, "duration-model"))
    predictions_df = model.score(
        extract_new_jobs(inputs.records(spark, data_dir, "job_feed"))
    )
    return predictions_df.select("id", "dag_id", "predicted_seconds")


def forecast_feed_volume(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each topic's hourly record count for a day, to plan the landing job's capacity."""
    return traffic.forecast_volume(
        inputs.read_raw_records(spark, data_dir, *inputs.CHANGE_FEEDS), day
    )


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a topic had an outage, a burst, a mass delete or unusual lag."""
    return traffic.detect_anomalies(
        inputs.records(spark, data_dir, *inputs.CHANGE_FEEDS)
    )


def suggest_table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest types, keys, a partition column and foreign keys for shop tables without a spec."""
    records_df = inputs.records(spark, data_dir, "shop_feed")
    return spec_advice.suggest_fields(records_df, inputs.specs(spark, data_dir))
