"""Idempotent full refresh of the survey's standard outputs in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from tallyloom.analyses.salary_means import salary_by_language
from tallyloom.jobs.disclosure import public_use_file
from tallyloom.jobs.exports import clean_responses
from tallyloom.jobs.intake import validate_survey_files
from tallyloom.models.salary import train_salary_model
from tallyloom.operators.responses import split_duplicate_responses
from tallyloom.sources.filesystem import is_complete
from tallyloom.sources.results import IncompleteResultError
from tallyloom.sources.tables import create_local_df, write_table

# Job name -> (DDL of the column to read, SQL expression summed for the control total).
_CONTROL_TOTAL_SPECS = {
    "validate_survey_files": ("n_ok bigint", "n_ok"),
    "clean_responses": ("salary_status string", "salary_status = 'valid'"),
    "public_use_file": ("country string", "country IS NOT NULL"),
    "salary_prediction": ("split string", "split = 'train'"),
    "salary_by_language": ("n bigint", "n"),
}


def survey_refresh(lines: DataFrame, responses: DataFrame, output: str) -> DataFrame:
    """Rebuild the validation report, clean table, public-use file, salary model and language ranking in ``output``.

    Each output goes to a subdirectory named after its job, and the model to ``salary_model``. The ``status``
    table records whether they all come from one completed run. Returns :func:`read_control_totals`.
    """
    write_outputs(lines, responses, output)
    _set_status(lines.sparkSession, output, complete=True)
    return read_control_totals(lines.sparkSession, output)


def write_outputs(lines: DataFrame, responses: DataFrame, output: str) -> None:
    """Mark the refresh as incomplete, then overwrite each job's output."""
    _set_status(lines.sparkSession, output, complete=False)
    validate_survey_files(lines, f"{output}/validate_survey_files")
    deliveries = split_duplicate_responses(responses, store=True)
    clean_responses(responses, f"{output}/clean_responses", deliveries=deliveries)
    public_use_file(responses, f"{output}/public_use_file", deliveries=deliveries)
    predictions = train_salary_model(
        responses, f"{output}/salary_model", deliveries=deliveries
    ).scores
    write_table(predictions, f"{output}/salary_prediction", replace=True)
    write_table(
        salary_by_language(responses), f"{output}/salary_by_language", replace=True
    )


def read_control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return ``n_rows`` and a ``control_total`` for each ``job`` of a completed refresh, for reconciliation.

    The totals count valid lines, valid salaries, unsuppressed countries, training rows and ranked salaries.
    """
    status_path = f"{path}/status"
    if (
        not is_complete(spark, status_path)
        or not spark.read.parquet(status_path).first().complete
    ):
        raise IncompleteResultError(f"{path} holds no complete refresh")
    totals = create_local_df(
        spark, [], "job string, n_rows bigint, control_total bigint"
    )
    for job, (schema, expression) in _CONTROL_TOTAL_SPECS.items():
        df = spark.read.schema(schema).parquet(f"{path}/{job}")
        totals = totals.union(
            df.agg(
                lit(job), count("*"), zeroifnull(F.sum(expr(expression).cast("bigint")))
            )
        )
    return totals


def _set_status(spark: SparkSession, output: str, complete: bool) -> None:
    write_table(
        create_local_df(spark, [(complete,)], "complete boolean"),
        f"{output}/status",
        replace=True,
    )
