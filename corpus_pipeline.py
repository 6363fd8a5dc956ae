"""Convert raw documents to training tokens: python corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains documents.parquet and benchmark.parquet. Each stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` is that directory and ``docs`` is the full output of the
previous stage. Every result is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
executor never recomputes an earlier stage.

All stages except the last preserve their input columns, regardless of name, and every stage returns
an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.bpe import encode_texts
from tallyframe.llm.decontamination import drop_contaminated
from tallyframe.llm.jaccard_join import drop_near_duplicates
from tallyframe.llm.language import drop_rejected, fit_language_model
from tallyframe.llm.secret_scan import redact_secrets
from tallyframe.llm.tables import BENCHMARK, DOCUMENTS
from tallyframe.plans.parallelism import repartition_if_small
from tallyframe.plans.staging import stage
from tallyframe.session import create_session
from tallyframe.sources.releases import publish


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the non-null lang values and drop the documents it rejects.

    Documents with null text or no letters are dropped. A null lang alone does not cause rejection.
    """
    return drop_rejected(repartition_if_small(docs), fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest doc_id per cluster.

    Repeated rows count as duplicates, and a null doc_id sorts last. Documents with no words are
    never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty documents are kept."""
    return drop_contaminated(docs, BENCHMARK.read_as_stored(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute n_chars, which is null for null text. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, lang, source, n_tokens and token_ids per row. Null text yields no tokens.

    The lossless column indicates whether the token IDs decode back to the exact original text.
    """
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encode_texts(docs, round_trip=True).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", lossless.alias("lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("secret_scan", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the checkpointed tokens."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    publish(
        arguments.output,
        tokens=run(create_session("corpus pipeline"), arguments.data_dir),
    )
