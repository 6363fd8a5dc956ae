"""Test the batch jobs end to end through the CLI, on real files. Malformed inputs are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyframe.cli import main
from tallyframe.datasets import census, sales
from tallyframe.jobs import incremental_sales
from tallyframe.sources.releases import (
    Release,
    get_current_release,
    find_latest_release,
)
from tests.awkward_data import BOM, HEADER, census_line
from tests.support import (
    assert_rows,
    collect_values,
    write_files,
)

SALES_HEADER = "month,region,amount,category"


def lines(*texts):
    return "".join(f"{text}\r\n" for text in texts)


@pytest.fixture
def published(spark, output):
    """Return a function that reads a table from the current release."""
    return lambda name: get_current_release(spark, output).read_table(name)


@pytest.fixture
def census_csv(tmp_path):
    high_income = [
        census_line(age=str(50 + i), fnlwgt=str(i), education="a|b") for i in range(10)
    ]
    low_income = [
        census_line(age=str(20 + i), fnlwgt=str(i), income="<=50K") for i in range(30)
    ]
    incomplete_line = census_line(native_country="?", workclass="?")
    return write_files(
        tmp_path / "census",
        {"a.csv": lines(BOM + HEADER, *high_income, *low_income, incomplete_line)},
    )


def test_strict_load_is_atomic_per_delivery_and_reports_rejection_reasons(
    tmp_path, output, published
):
    files_with_header = {
        "good.csv": lines(HEADER, census_line(race=" ? ", income=">50K. ")),
        "long.csv": lines(HEADER, census_line(), census_line() + ", extra"),
        "narrow.csv": lines(HEADER.replace("sex, ", "").replace("age, ", "")),
        "junk.csv": lines(
            HEADER, census_line(income="b"), census_line(), census_line(income="a.")
        ),
        "void.csv": "",
    }
    headerless_files = dict.fromkeys(
        ["good.csv", "void.csv", "raw.csv"], lines(census_line(income="<=50K"))
    )
    args = [write_files(tmp_path / "headed", files_with_header), output]
    args += ["--headerless", write_files(tmp_path / "raw", headerless_files)]
    for _ in range(2):
        assert main(["load-census-strictly", *args]) == 0

    records_df = published("records").select("delivery_id", "race", "income", "label")
    assert_rows(
        records_df, [("good.csv", None, ">50K", 1), ("raw.csv", "rac", "<=50K", 0)]
    )
    assert list(
        map(tuple, published("refusals").filter("delivery_id < 'void'").collect())
    ) == [
        ("junk.csv", "bad_labels", "a"),
        ("junk.csv", "bad_labels", "b"),
        ("long.csv", "long_line", "3"),
        ("narrow.csv", "missing_columns", "age"),
        ("narrow.csv", "missing_columns", "sex"),
    ]


@pytest.mark.parametrize("command", ["load-census-strictly", "load-census-leniently"])
def test_same_file_name_in_different_folders_yields_separate_deliveries(
    tmp_path, output, published, command
):
    def reverse_fields(line):
        return ",".join(reversed(line.split(", ")))

    row = census_line(age="39", fnlwgt="77516")
    files = {
        "day=1/census.csv": lines(HEADER, row),
        "day=2/census.csv": lines(reverse_fields(HEADER), reverse_fields(row)),
        "late/a+b c/census.csv": lines(HEADER, row),
    }
    assert main([command, write_files(tmp_path / "in", files), output]) == 0
    records_df = published("records").select("delivery_id", "age", "fnlwgt")
    assert_rows(records_df, [(name, 39, 77516) for name in files])


def test_report_stores_skipped_lines(spark, tmp_path, output):
    overlong_line = census_line() + ", extra"
    source = write_files(
        tmp_path / "in", {"a.csv": lines(HEADER, "", overlong_line, census_line())}
    )
    assert main(["report-education-rates", source, output]) == 0
    skipped_df = get_current_release(spark, f"{output}/overlong").read_table("lines")
    assert_rows(skipped_df.drop("file"), [(3, overlong_line)])


def test_csv_files_with_unknown_schema_are_profiled_separately(
    tmp_path, output, published
):
    files = {
        "a.csv": lines("n, t", "1, x", "+03", "1,2,3"),
        "b.csv": lines("n,void", "0.5,NaN"),
    }
    assert main(["profile-csv", write_files(tmp_path / "in", files), output]) == 0
    expected = [(1, "n", "bigint", 2, 0, 2.0), (2, "t", "string", 2, 1, None)]
    expected += [(1, "n", "double", 1, 0, 0.5), (2, "void", None, 1, 1, None)]
    assert_rows(published("profile").drop("file"), expected)
    assert collect_values(published("quarantine"), "line") == ["1,2,3"]


def test_lenient_load_quarantines_overlong_lines(tmp_path, output, published):
    overlong_line = census_line() + ","
    text = lines(
        HEADER,
        census_line(occupation="?"),
        overlong_line,
        census_line(native_country="NA"),
    )
    source = write_files(tmp_path / "in", {"a.csv": text})
    assert main(["load-census-leniently", source, output]) == 0
    assert_rows(
        published("records").select("line_no", "occupation", "high"),
        [(2, "Unknown", 1)],
    )
    assert_rows(published("quarantine"), [("a.csv", True, 3, overlong_line)])


def test_invalid_input_logs_error_and_writes_no_output(spark, tmp_path, output, caplog):
    invalid_source = write_files(
        tmp_path / "in", {"a.csv": lines(HEADER.replace("race", "Race"))}
    )
    assert main(["report-income", str(tmp_path / "absent"), output]) == 1
    assert main(["train-classifier", invalid_source, output]) == 1
    assert main(["check-census-headers", invalid_source]) == 1
    assert caplog.messages == [
        f"Input not found: {tmp_path / 'absent'}",
        *["Required columns are missing: race"] * 2,
    ]
    assert find_latest_release(spark, output) is None


def test_income_report_is_written_as_markdown(spark, census_csv, output, published):
    assert main(["report-income", census_csv, output]) == 0
    report = Path(get_current_release(spark, output).path("report.md")).read_text(
        encoding="utf-8"
    )
    assert "| all | 40 | 25 |" in report
    assert "| 54.5 | 34.5 | yes |" in report
    assert "| capital_gain | n/a | n/a | 7 | 7 | no |" in report
    assert r"| a\|b | 100.0% |" in report
    assert collect_values(published("education_rates"), "education") == ["edu", "a|b"]


@pytest.mark.parametrize(
    ("command", "table", "size"),
    [
        ("load-census", "records", 41),
        ("build-features", "features", 41),
        ("report-education-rates", "education_rates", 2),
        ("report-relationships", "panels", 25 + 16 + 49 + 6),
        ("report-weights", "weight_deciles", 10),
    ],
)
def test_census_jobs_accept_csv_input(
    census_csv, output, published, command, table, size
):
    assert main([command, census_csv, output]) == 0
    assert published(table).count() == size


def test_sales_validation_routes_each_line_to_exactly_one_output(
    spark, tmp_path, output
):
    rows = [
        "2025-01,n\xf6rth,15,tools",
        "2025-02,south,9.5,",
        ",east,7,toys",
        "2025-03,west,0,",
    ]
    source = write_files(tmp_path / "in", {"a.csv": lines(BOM + SALES_HEADER, *rows)})
    for _ in range(2):
        assert main(["validate-sales", source, output]) == 0

    def read_output_lines(pattern):
        files = Path(get_current_release(spark, output).folder).glob(pattern)
        return [
            line
            for file in files
            for line in file.read_text(encoding="utf-8").splitlines()
        ]

    accepted = {line.partition(",")[2] for line in read_output_lines("accepted/*.csv")}
    assert accepted == {
        f"row_no,{SALES_HEADER}",
        "1,2025-01,n\xf6rth,15.0,tools",
        "2,2025-02,south,9.5,",
    }
    rejected = [json.loads(line) for line in read_output_lines("rejected/*.json")]
    assert [(Path(r["file_id"]).name, r["row_no"], r["errors"]) for r in rejected] == [
        ("a.csv", 3, "month:value_error"),
        ("a.csv", 4, "amount:greater_than"),
    ]
    assert (
        rejected[1]["message"]
        == "amount:greater_than: amount must be greater than 0, but is '0'"
    )


def test_sales_validation_supports_multiline_fields(spark, tmp_path, output):
    rows = ['m,r,1,"two\r\nlines"', 'm,r,2,12" disc', "", 'm,"a\n\nb","1\n2",']
    source = write_files(tmp_path / "in", {"a.csv": lines(BOM + SALES_HEADER, *rows)})
    assert main(["validate-sales", source, output, "--multiline"]) == 0
    release = get_current_release(spark, output)
    columns = ["row_no", "start_line"]
    accepted_df = spark.read.csv(
        release.path("accepted"), header=True, multiLine=True, escape='"'
    )
    assert_rows(accepted_df.select(*columns), [("1", "2"), ("2", "4")])
    rejected_df = spark.read.json(release.path("rejected"))
    assert_rows(rejected_df.select(*columns, "amount"), [(3, 5, None), (4, 6, "1\n2")])


def test_json_totals_are_sorted_and_malformed_files_quarantined(
    tmp_path, output, published
):
    files = {
        "a.json": 'sales = [{"region": "a", "amount": 2}, {"region": "b", "amount": 9}]',
        "b.json": '[{"region": "a", "amount": 3}]',
        "c.json": "export failed",
        "d.json": "",
    }
    source = write_files(tmp_path / "in", files)
    assert main(["load-sales-json", source, output]) == 0
    assert_rows(
        published("records").select("record_no", "amount"), [(1, 2), (2, 9), (1, 3)]
    )
    assert main(["total-sales-json", source, output]) == 0
    assert collect_values(published("totals"), "total") == [9, 5]
    assert sorted(collect_values(published("quarantine"), "content")) == [
        "",
        "export failed",
    ]


def test_sales_files_are_ingested_exactly_once_after_failed_run(
    spark, tmp_path, output, published, monkeypatch
):
    folder = tmp_path / "in"
    write_files(folder, {"a [1].csv": lines(SALES_HEADER, "m,r,1,")})
    assert main(["add-sales-files", str(folder), output]) == 0

    new_content = lines(SALES_HEADER, "m,r,10,", "m,r,x,")
    write_files(folder, dict.fromkeys(["a [1].csv", "b.csv", "c.csv"], new_content))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        # Removing this method makes the run fail after writing its tables but before committing.
        patch.delattr(Release, "write_document")
        incremental_sales.add_folder(spark, str(folder), output)
    assert_rows(published("totals"), [("m", "r", 1, 1.0)])

    for _ in range(2):
        incremental_sales.add_folder(spark, str(folder), output, files_per_run=1)
    assert_rows(published("totals"), [("m", "r", 3, 21.0)])

    write_files(folder, {"clean.csv": lines(SALES_HEADER, "m,r,1,")})
    incremental_sales.add_folder(spark, str(folder), output)
    rejected = incremental_sales.read_quarantine(spark, output).collect()
    assert sorted((Path(row.file_id).name, row.errors) for row in rejected) == [
        ("b.csv", "amount:float_parsing"),
        ("c.csv", "amount:float_parsing"),
    ]
