"""Choosing the responses that count.

A response can be delivered twice (rows equal in all columns), and a respondent can submit again
in the same wave (a new ``response_id``). Both are resolved by aggregation, never by a window over
raw rows, so a shared kiosk account or a storm of copies shrinks on the map side.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, struct, when, zeroifnull

from tallyloom.functions.text import ColumnOrName
from tallyloom.operators.cleaning import (
    drop_missing,
    trim_and_drop_missing,
    parse_number,
)
from tallyloom.operators.joins import fits_broadcast
from tallyloom.session import PLANNING_SHARE, shuffle_partitions
from tallyloom.workspace import materialize

SUBMISSION_COLUMNS = ("response_id", "respondent_id", "wave", "received_at")

# Fewer sampled rows than this do not show that an account is busy.
_MIN_SAMPLE_COUNT = 10


class ResponseSplit(NamedTuple):
    """All rows of a responses table: those whose id is known to come only ``once``, and the ``others``."""

    once: DataFrame
    others: DataFrame


def filter_valid_salaries(
    responses: DataFrame, known: Sequence[str] = (), positive: bool = False
) -> DataFrame:
    """The rows with a valid ``salary``, now a number, that also answer the ``known`` columns, now trimmed."""
    paid = parse_number(drop_missing(responses, ["salary"]), "salary", on_error="drop")
    return trim_and_drop_missing(
        paid.filter(col("salary") > 0) if positive else paid, known
    )


def distinct_responses(responses: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """One row per ``response_id``. Only the listed columns are shuffled."""
    return responses.select("response_id", *columns).distinct()


def distinct_wide_responses(
    responses: DataFrame,
    *columns: ColumnOrName,
    deliveries: ResponseSplit | None = None,
) -> DataFrame:
    """The rows of :func:`distinct_responses`, for many columns.

    Only the rows whose id repeats are shuffled, unless those ids are too many to broadcast. Finding them runs a job,
    which is saved by passing the :func:`split_deliveries` of the same ``responses``.
    """
    once, others = deliveries or split_duplicate_responses(responses)
    return once.select("response_id", *columns).union(
        distinct_responses(others, *columns)
    )


def split_duplicate_responses(
    responses: DataFrame, store: bool = False
) -> ResponseSplit:
    """Count the ids, and set apart the rows whose id repeats; all rows, if those ids are too many to broadcast.

    With ``store`` the repeated rows are picked out now, so that several readers need not each scan for them.
    """
    key = zeroifnull("response_id")
    repeated = materialize(
        responses.groupBy(key.alias("_id"))
        .count()
        .filter(col("count") > 1)
        .select("_id")
    )
    if not fits_broadcast(repeated):
        return ResponseSplit(responses.limit(0), responses)
    once, more = (
        responses.join(broadcast(repeated), key == col("_id"), how)
        for how in ("anti", "semi")
    )
    return ResponseSplit(once, materialize(more) if store else more)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Each respondent's last response of each wave, and every anonymous response, once.

    The last is the one with the greatest ``received_at``, then the greatest ``response_id``.
    """
    anonymous = when(col("respondent_id").isNull(), col("response_id"))
    answers = [
        column for column in responses.columns if column not in SUBMISSION_COLUMNS
    ]
    latest = responses.groupBy(
        "respondent_id", "wave", anonymous.alias("_anonymous")
    ).agg(F.max(struct("received_at", "response_id", *answers)).alias("_latest"))
    return latest.select("respondent_id", "wave", "_latest.*").select(
        *responses.columns
    )


def pair_consecutive_waves(responses: DataFrame, answers: Sequence[str]) -> DataFrame:
    """One row per respondent and wave in which they returned after the wave just before.

    Has ``respondent_id``, ``wave``, each answer, and the earlier wave's as ``previous_<answer>``.

    One shuffle by respondent serves both to pick the latest responses and to pair them. So that no task gets all rows
    of a shared account, a job first looks for such accounts, and theirs shrink to one per wave beforehand.
    """
    identified = responses.filter(col("respondent_id").isNotNull()).select(
        *SUBMISSION_COLUMNS, *answers
    )
    # One stage does the work of two, so it gets the partitions of both. That keeps each task's sort small.
    partitions = 2 * shuffle_partitions(responses.sparkSession)
    is_busy = col("respondent_id").isin(_find_hot_accounts(identified, partitions))
    together = identified.filter(~is_busy).union(
        latest_responses(identified.filter(is_busy))
    )
    latest = latest_responses(together.repartition(partitions, "respondent_id"))
    # By now a respondent has one row per wave, which bounds the window.
    history = Window.partitionBy("respondent_id").orderBy("wave")
    previous = {
        f"previous_{column}": lag(column).over(history) for column in ("wave", *answers)
    }
    returning = latest.withColumns(previous).filter(
        col("previous_wave") + 1 == col("wave")
    )
    return returning.drop("response_id", "received_at", "previous_wave")


def _find_hot_accounts(responses: DataFrame, partitions: int) -> list[int]:
    """The accounts that would more than fill an average partition, so there are fewer of them than partitions.

    They are told from a sample, which decides how rows are shuffled and never a result.
    """
    sample = responses.select("respondent_id").sample(PLANNING_SHARE, seed=0)
    counts = materialize(sample.groupBy("respondent_id").count())
    average = counts.select(F.sum("count")).scalar() / partitions
    busy = counts.filter((col("count") > average) & (col("count") >= _MIN_SAMPLE_COUNT))
    return [row.respondent_id for row in busy.collect()]
