"""Test the pipeline on synthetic cases and the queries on full datasets. The password is fake."""

import inspect
import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import queries, statements
from tallyframe.llm.bpe import decode_tokens
from tallyframe.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TABLES,
    edge_case_documents,
    random_prose,
    write_corpus,
)
from tests.support import assert_rows, collect_values

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    texts = enumerate(EDGE_CASE_TEXTS)
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            (doc_id, text, ["xx", None][doc_id % 2], None, None)
            for doc_id, text in texts
        ],
        labels=[
            (doc_id, None, [1, 0, None][doc_id % 3])
            for doc_id in range(len(EDGE_CASE_TEXTS))
        ],
        benchmark=[(1, "again " * 14), (None, "One"), (2, None)],
    )


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("bare"))


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(17)
    languages = ["ka", "ol"] * 15
    clean_texts = [random_prose(rng, 12, language) for language in languages]
    benchmark_item = random_prose(rng, 3)
    secret_prefix = random_prose(rng, 6)
    dirty_texts = [
        f"{secret_prefix} password=made-up-value",
        None,
        "12 34",
        clean_texts[0],
        f"{clean_texts[2]} Kari.",
        f"{random_prose(rng, 5)} {benchmark_item}",
    ]
    labelled = [*zip(clean_texts, languages), *[(text, None) for text in dirty_texts]]
    docs = [
        (doc_id, text, language, "web", None)
        for doc_id, (text, language) in enumerate(labelled)
    ]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_item)])
    tokens = corpus_pipeline.run(spark, data_dir)

    expected = [
        (doc_id, text, True)
        for doc_id, text in enumerate([*clean_texts, f"{secret_prefix} [SECRET]"])
    ]
    assert_rows(decode_tokens(tokens).select("doc_id", "decoded", "lossless"), expected)


@pytest.mark.parametrize(("position", "rows_left"), list(enumerate([8, 10, 8, 12, 12])))
def test_stage_handles_edge_cases_and_empty_input(spark, odd_dir, position, rows_left):
    docs = edge_case_documents(
        spark, "score", "origin", "n_hit", "secrets", "n_tokens", "decoded"
    )
    docs = docs.withColumns(
        {
            "lang": F.lit("xx"),
            "source": F.lit("web"),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    _, stage = corpus_pipeline.STAGES[position]
    result = stage(spark, docs, odd_dir)
    assert len(result.collect()) == rows_left
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
    assert stage(spark, docs.limit(0), odd_dir).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_edge_cases_and_empty_input(spark, odd_dir, bare_dir, query):
    rows = query(spark, odd_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(EDGE_CASE_TEXTS)))
    assert not any(value is None for row in rows for value in row)
    assert query(spark, bare_dir).collect() == []


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.document_shards, statements.DOCUMENT_SHARDS_SQL, id="shards"
        ),
        pytest.param(
            queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL, id="overlap"
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, statement, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(table.path(data_dir)).create_view(table.name)
        expected = conn.sql(statement)
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_secret_spans_are_sorted_by_start_offset(spark, tmp_path):
    docs = [(1, f"é token = {'0f' * 12}", None, None, None)]
    result = queries.document_secrets(spark, write_corpus(tmp_path, documents=docs))
    assert collect_values(result, "spans") == ["assign:2:34,hex:10:34"]
    assert_rows(result.select("n_assign", "n_access", "n_hex"), [(1, 0, 1)])
    assert result.filter("base_sha256 = sha2(spans, 256)").count() == 1


def test_readme_example_runs(spark, small_dir, output, capsys):
    readme = (Path(corpus_pipeline.__file__).parent / "README.md").read_text(
        encoding="utf-8"
    )
    example = re.search("```python\n(from tallyframe.llm.*?)```", readme, re.DOTALL)[1]
    docs = DOCUMENTS.read(spark, small_dir)
    benchmark = BENCHMARK.read(spark, small_dir)
    exec(example, {"docs": docs, "benchmark": benchmark, "output": output})
    assert "sum(n_tokens)" in capsys.readouterr().out
