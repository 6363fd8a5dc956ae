"""Test extendible hashing against the reference SQL and verify the written shards."""

import random
from pathlib import Path

import duckdb
import pytest

from tallyframe.llm import sharding
from tallyframe.llm.sharding import assign_shards, build_shard_directory, write_shards
from tallyframe.llm.statements import SHARDS_SQL_TEMPLATE
from tests.llm.samples import documents, edge_case_documents
from tests.support import assert_rows

TEXTS = ["é" * random.Random(seed).randrange(60) for seed in range(300)]


@pytest.mark.parametrize("spare_bits", [0, 2])
def test_splits_only_oversized_buckets(spark, either_size, monkeypatch, spare_bits):
    monkeypatch.setattr(sharding, "_SPARE_BITS", spare_bits)
    docs = documents(spark, [*TEXTS, None, "x" * 20_000])
    directory = build_shard_directory(docs, 500)
    assignments = (
        assign_shards(docs, directory)
        .select("doc_id", "shard")
        .join(directory, "shard")
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        expected = conn.sql(SHARDS_SQL_TEMPLATE.format(max_bytes=500)).fetchall()
    assert_rows(assignments.select("doc_id", *directory.columns), expected)
    assert_rows(
        directory.filter("n_bytes > 500").select("n_rows", "oversized"), [(1, True)]
    )


def test_shard_at_exact_size_limit_is_not_split(spark):
    assert_rows(
        build_shard_directory(documents(spark, ["ab", "cd"]), 4), [(1, 0, 2, 4, False)]
    )


def test_adding_documents_only_splits_existing_shards(spark):
    def get_shard_assignments(texts):
        docs = documents(spark, texts)
        return dict(
            assign_shards(docs, build_shard_directory(docs, 2_000))
            .drop("text")
            .collect()
        )

    before = get_shard_assignments(TEXTS[:250])
    after = get_shard_assignments(TEXTS)
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert set(before.values()) & set(after.values())


def test_written_shards_contain_all_edge_case_rows(spark, output):
    docs = edge_case_documents(spark, "shard", "depth", "address")
    shards, directory = write_shards(docs, output, 100)
    assert_rows(shards.drop("shard"), docs.drop("shard").collect())
    row_counts = shards.groupBy("shard").count()
    assert_rows(directory.select("shard", "n_rows"), row_counts.collect())
    assert len(list(Path(output).glob("v*/shards/shard=*"))) == directory.count()


def test_empty_input_produces_no_shards(spark, output):
    assert all(df.isEmpty() for df in write_shards(documents(spark, []), output))
