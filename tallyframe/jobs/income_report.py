"""Income report: high-income rates and statistical comparisons of high and low earners."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from tallyframe.datasets import census
from tallyframe.operators.cleaning import conform_columns
from tallyframe.operators.profiling import rank_by_rate
from tallyframe.operators.reporting import (
    SUMMARY_METRICS,
    analysis_report,
    group_label_stats,
)
from tallyframe.plans.parallelism import run_concurrently
from tallyframe.sources.releases import new_release, publish

# Values for one report section, keyed by subject and then by metric.
Section = Mapping[str, Mapping[str, float | None]]


def publish_report(records: DataFrame, output: str) -> DataFrame:
    """Apply lenient cleaning, then compute summary statistics, correlations and t-tests.

    Publishes the ``figures`` table, its Markdown rendering ``report.md`` and ``education_rates``.
    Returns ``figures``.
    """
    cleaned_df = census.clean_leniently(conform_columns(records, census.COLUMNS))
    label_stats = group_label_stats(cleaned_df, "education", "high")
    report_df, rates_df = run_concurrently(
        records.sparkSession,
        [
            partial(
                analysis_report,
                cleaned_df,
                census.MEASURE_COLUMNS,
                "education",
                "high",
                label_stats,
            ),
            partial(_compute_education_rates, label_stats),
        ],
    )
    with new_release(records.sparkSession, output) as release:
        figures_df = release.write_tables(figures=report_df, education_rates=rates_df)[
            "figures"
        ]
        release.write_document("report.md", render_markdown(figures_df.collect()))
    return figures_df


def publish_education_rates(records: DataFrame, output: str) -> DataFrame:
    """Publish and return only ``education_rates``, sorted by ascending high-income rate."""
    rates_df = _compute_education_rates(
        group_label_stats(census.clean_leniently(records), "education", "high")
    )
    return publish(output, education_rates=rates_df)["education_rates"]


def render_markdown(metric_rows: Iterable[Row]) -> str:
    """Render the report as Markdown. The input is a few dozen rows regardless of data volume."""
    sections = defaultdict(lambda: defaultdict(dict))
    for section, subject, metric, value in metric_rows:
        sections[section][subject][metric] = value

    ttest_metrics = ("t", "p", "mean_high", "mean_low", "significant")
    top_education = sections["top_education"]
    tables_by_title = {
        "Overview": _render_table(
            sections["overview"], ["all"], ("rows", "high_percent")
        ),
        "Summary statistics": _render_table(
            sections["summary"], census.MEASURE_COLUMNS, SUMMARY_METRICS
        ),
        "Correlations": _render_table(
            sections["correlation"], census.MEASURE_COLUMNS, census.MEASURE_COLUMNS
        ),
        "Welch tests, high minus low income": _render_table(
            sections["ttest"], census.MEASURE_COLUMNS, ttest_metrics
        ),
        "Education with the highest high-income rate": _render_table(
            top_education, list(top_education), ("high_rate",)
        ),
    }
    introduction = (
        "# Income report\n\n"
        "Respondents without a country are left out. The figures show associations, not causes.\n"
    )
    return introduction + "".join(
        f"\n## {title}\n\n{body}\n" for title, body in tables_by_title.items()
    )


def _compute_education_rates(tallies: DataFrame) -> DataFrame:
    ranked_df = rank_by_rate(
        tallies.select("education", "row_count", "rate"), "education"
    )
    return ranked_df.withColumnRenamed("rate", "high_rate").orderBy("place")


def _render_table(
    section: Section, subjects: Sequence[str], metrics: Sequence[str]
) -> str:
    rows = [["", *metrics], [":--", *["--:"] * len(metrics)]]
    for subject in subjects:
        row_label = " ".join(subject.replace("|", r"\|").split())
        rows.append(
            [
                row_label,
                *(_format_cell(metric, section[subject][metric]) for metric in metrics),
            ]
        )
    return "\n".join(f"| {' | '.join(row)} |" for row in rows)


def _format_cell(metric: str, value: float | None) -> str:
    if value is None:
        return "n/a"
    if metric == "significant":
        return "yes" if value else "no"
    return format(value, {"p": ".3g", "high_rate": ".1%"}.get(metric, ",.15g"))
