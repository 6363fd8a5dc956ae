"""Queries that apply each corpus operator to a data directory, given ``(spark, data_dir)``.

Large results, such as token ids, are returned as SHA-256 digests so that runs are easy to compare.
``statements`` has the equivalent SQL for the queries that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import language, quality, toxicity
from tallyframe.llm.bpe import encode_texts
from tallyframe.llm.decontamination import find_contamination
from tallyframe.llm.jaccard_join import jaccard_join
from tallyframe.llm.secret_scan import PATTERN_KINDS, find_secrets
from tallyframe.llm.sharding import write_shards
from tallyframe.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tallyframe.llm.token_counts import count_tokens
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.parallelism import repartition_if_small
from tallyframe.sources.releases import resolve_output_folder

TOXICITY_THRESHOLD = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents that are too short or too repetitive are never kept."""
    base_failed = F.expr(quality.LENGTH_RULE.bad) | F.expr(quality.REPETITION_RULE.bad)
    return quality.score_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("good")).alias("kept"),
        "p_good",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each document's shard assignment."""
    shards, directory = write_shards(
        DOCUMENTS.read(spark, data_dir), resolve_output_folder(spark, output)
    )
    directory = directory.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    return lookup_join(shards.select("doc_id", "shard"), directory, ["shard"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    benchmark = BENCHMARK.read_as_stored(spark, data_dir)
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of pattern kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log probability under the default unigram model."""
    return count_tokens(_read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", "log_prob"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default tokenizer."""
    return encode_texts(
        _read_documents(spark, data_dir), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    labels = (
        LABELS.read(spark, data_dir).filter(~_is_holdout()).select("doc_id", "toxic")
    )
    model = toxicity.fit_toxicity_model(lookup_join(docs, labels, ["doc_id"]), docs)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json(F.struct("terms", "neighbours")).alias("evidence"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    model = language.fit_language_model(
        DOCUMENTS.read(spark, data_dir).filter(~_is_holdout())
    )
    return language.identify_language(_read_documents(spark, data_dir), model).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "text"
    )


def _is_holdout() -> Column:
    """Flag a deterministic third of the documents for evaluation; no model trains on them."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
