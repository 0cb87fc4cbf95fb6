"""Run the headline analyses on a directory of survey CSV files and write the results."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom import layout
from tallyloom.analyses import headline
from tallyloom.sources.csv_files import CsvOptions, read_survey
from tallyloom.sources.filesystem import require_disjoint_paths
from tallyloom.sources.results import write_result_set, write_results
from tallyloom.workspace import checkpoint, materialize


@dataclass(frozen=True)
class ReportOptions(CsvOptions):
    """Filters, limits and CSV read options for the headline analyses.

    Here ``strict`` also fails the run if an analysis would use an unparseable salary.
    """

    cohort: str = layout.PROFESSIONAL_DEVELOPER
    majors: Sequence[str] = layout.COMPUTING_MAJORS
    top_ides: int = headline.TOP_IDES
    top_languages: int = headline.TOP_LANGUAGES
    country: str = layout.UNITED_STATES
    min_count: int = layout.MIN_GROUP_SIZE


@dataclass(frozen=True)
class Analysis:
    """A headline analysis function, its required fields, and the options passed as extra arguments.

    If the analysis filters records on one answer, ``selects`` names the option holding the filter value.
    ``sorts`` marks functions that already materialize their result while numbering the rows.
    """

    function: Callable[..., DataFrame]
    fields: Sequence[str]
    arguments: Sequence[str]
    selects: str | None = None
    sorts: bool = False

    def compute(self, survey: DataFrame, options: ReportOptions) -> DataFrame:
        result = self.function(
            survey, *[getattr(options, name) for name in self.arguments]
        )
        return result if self.sorts else checkpoint(result)


ANALYSES = {
    analysis.function.__name__: analysis
    for analysis in (
        Analysis(
            headline.cs_background_ratio,
            ["professional", "major"],
            ["cohort", "majors"],
            selects="cohort",
        ),
        Analysis(headline.top_ides, ["ides"], ["top_ides"]),
        Analysis(headline.top_languages, ["languages"], ["top_languages"]),
        Analysis(
            headline.salary_by_country,
            ["country", "salary"],
            ["min_count", "strict"],
            sorts=True,
        ),
        Analysis(
            headline.salary_by_education,
            ["country", "education", "salary"],
            ["country", "min_count", "strict"],
            selects="country",
            sorts=True,
        ),
        Analysis(
            headline.salary_by_country_all,
            ["country", "salary"],
            ["strict"],
            sorts=True,
        ),
        Analysis(
            headline.salary_by_parents_education,
            ["parents_education", "salary"],
            ["strict"],
            sorts=True,
        ),
    )
}


def run_analysis(
    name: str,
    spark: SparkSession,
    source: str,
    output: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Run one analysis on the CSV directory ``source``, write one text file in ``output``, and return the result.

    The result is fully computed before writing, so invalid input leaves any existing output intact.
    """
    require_disjoint_paths(spark, source, output)
    analysis = ANALYSES[name]
    filter_value = getattr(options, analysis.selects) if analysis.selects else None
    result = analysis.compute(
        read_survey(spark, source, _required_fields([name]), options, filter_value),
        options,
    )
    write_results(_ensure_place_column(result), output, ["place"])
    return result


def run_report(
    spark: SparkSession,
    source: str,
    output: str,
    analyses: Sequence[str] = tuple(ANALYSES),
    options: ReportOptions = ReportOptions(),
) -> None:
    """Publish several analyses together, each in ``<output>/analysis=<name>``.

    The CSV input is parsed once, and the analyses run concurrently on only the required columns.
    If any of them fails, nothing is published.
    """
    if not analyses or not set(analyses) <= set(ANALYSES):
        raise ValueError(f"choose one or more analyses from {', '.join(ANALYSES)}")
    require_disjoint_paths(spark, source, output)
    survey = materialize(
        read_survey(spark, source, _required_fields(analyses), options)
    )

    def compute_analysis(name: str) -> DataFrame:
        return _ensure_place_column(ANALYSES[name].compute(survey, options))

    with ThreadPoolExecutor(len(analyses)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(compute_analysis), name)
            for name in analyses
        }
    write_result_set(
        {name: future.result() for name, future in futures.items()}, output
    )


def _required_fields(analyses: Sequence[str]) -> dict[int, str]:
    return layout.positions_of(
        *[field for name in analyses for field in ANALYSES[name].fields]
    )


def _ensure_place_column(result: DataFrame) -> DataFrame:
    """Add the ``place`` rank column if it is missing, as in the single-row ratio result."""
    return (
        result
        if "place" in result.columns
        else result.select(lit(1).alias("place"), "*")
    )
