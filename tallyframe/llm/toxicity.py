"""Toxicity scoring by k-nearest neighbours, with the neighbours returned as evidence.

Texts are TF-IDF vectors compared by exact cosine similarity. Abuse is typically a few words in a
long text, so similarity over the full vocabulary would mostly reflect topic. As is usual for such
classifiers (Yang and Pedersen, 1997), feature selection therefore limits the vectors to terms that
predict the label. Neighbours cast similarity-weighted votes, and a sigmoid fitted on a held-out
calibration set converts the vote into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.errors import InputError
from tallyframe.functions.sql_text import column
from tallyframe.llm import batches
from tallyframe.llm.block_max import BlockMaxIndex
from tallyframe.llm.words import split_on_non_letters
from tallyframe.operators.splitting import stratified_sample
from tallyframe.plans.staging import fits_within_bytes, stage, staging_scope
from tallyframe.settings import BROADCAST_BYTES

MAX_EXAMPLES = 100_000
MAX_TERMS = 50_000
NUM_NEIGHBOURS = 15

# One in this many examples is held out of feature selection and used to calibrate the votes.
_CALIBRATION_STRIDE = 5

# Select a term if it ranks in the top _TERMS_PER_EXAMPLE of _MIN_TERM_VOTES or more toxic examples.
_TERMS_PER_EXAMPLE = 2
_MIN_TERM_VOTES = 2

# Weight of a prior "not toxic" vote, which limits the influence of distant neighbours.
_WILSON_Z = 1.0

_PREDICTION_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<example: long, similarity: double, label: int>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier: terms and IDF weights, indexed examples, and calibration parameters."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    keys: pa.Array
    labels: np.ndarray
    k: int
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, texts: pa.Array) -> list[pa.Array]:
        """Return the score, matched terms and nearest neighbours of each text."""
        rows, term_ids, counts = _count_terms(texts, self.terms)
        query_rows, examples, similarities = self.search(rows, term_ids, counts)
        votes = self.votes(query_rows, examples, similarities, len(texts))
        fields = [self.keys.take(examples), similarities, self.labels[examples]]
        neighbours = pa.StructArray.from_arrays(
            fields, ["example", "similarity", "label"]
        )
        return [
            _sigmoid(self.slope * votes + self.intercept),
            batches.group_values_by_row(rows, self.terms.take(term_ids), len(texts)),
            batches.group_values_by_row(query_rows, neighbours, len(texts)),
        ]

    def search(
        self,
        rows: np.ndarray,
        term_ids: np.ndarray,
        counts: np.ndarray,
        indexed: bool = False,
    ) -> tuple[np.ndarray, ...]:
        """Return each neighbour's row, example and similarity. ``indexed`` skips self-matches."""
        weights = _compute_normalised_tfidf(rows, term_ids, counts, self.idf)
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for row, start, size in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            row_slice = slice(start, start + size)
            examples, similarities = self.index.nearest(
                term_ids[row_slice], weights[row_slice], self.k + indexed
            )
            top_k = np.flatnonzero(examples != (row if indexed else -1))[: self.k]
            results.append(
                (np.full(len(top_k), row), examples[top_k], similarities[top_k])
            )
        return tuple(map(np.concatenate, zip(*results)))

    def votes(
        self,
        rows: np.ndarray,
        examples: np.ndarray,
        similarities: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        """Return each row's toxic vote share, weighting neighbours by squared cosine similarity."""
        toxic_weight = np.bincount(
            rows, similarities**2 * self.labels[examples], n_rows
        )
        return toxic_weight / (np.bincount(rows, similarities**2, n_rows) + _WILSON_Z)


def fit_toxicity_model(
    examples: DataFrame,
    corpus: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    k: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the model on labelled examples, with document frequencies from all of ``corpus``.

    Rows whose label is not 0 or 1 are ignored. The rest are sampled deterministically to at most
    ``max_examples`` and deduplicated by text, keeping the smallest integer key and labelling the
    example toxic if any duplicate is. The vectors have at most ``max_terms`` dimensions.
    """
    labelled = examples.select(
        column(key).cast("long").alias("key"),
        batches.sanitize_text(text).alias("text"),
        column(label).cast("int").alias("label"),
    ).filter(F.col("label").isin(0, 1))
    with staging_scope(examples.sparkSession):
        sample = stage(
            stratified_sample(labelled, "label", "key", max_examples)
            .groupBy("text")
            .agg(F.min("key").alias("key"), F.max("label").alias("label"))
            .withColumn("draw", F.xxhash64("text"))
            .withColumn("held_back", F.pmod("draw", F.lit(_CALIBRATION_STRIDE)) == 0)
        )
        terms = _select_terms(sample.filter(~F.col("held_back")), max_terms)
        vectors = stage(
            sample.withColumn("vector", _vectorise_text(sample, "text", terms)).drop(
                "text"
            )
        )
        if not fits_within_bytes(vectors, BROADCAST_BYTES):
            raise InputError(
                f"The index exceeds {BROADCAST_BYTES.key}; lower max_examples"
            )
        # Sort by first term so similar examples share an index block, which tightens its bounds.
        table = vectors.withColumn("first", F.get("vector.term", 0)).toArrow()
        table = table.sort_by([("first", "ascending"), ("draw", "ascending")])
    return _fit_calibrated_model(table, terms, _compute_idf(corpus, text, terms), k)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add score, the probability of toxicity, and the evidence columns terms and neighbours.

    neighbours lists the key, cosine similarity and label of the nearest examples, with ties broken
    by index order. A text with none of the model's terms, including a null or empty text, has no
    neighbours and gets the calibrated score for a zero vote. If the model has no examples, all
    scores are near 0.

    Texts are scored in full. Duplicate rows are preserved, existing columns with the output names
    are replaced, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = batches.apply_text_udf(
        docs, text, lambda texts: broadcast_model.value.judge(texts), _PREDICTION_SCHEMA
    )
    return batches.with_struct_fields(docs, prediction, "score", "terms", "neighbours")


def _select_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms that best predict toxicity, most predictive first.

    Near-duplicates of one toxic text make all of its rare words look predictive. Limiting each
    example to voting for its top few terms filters those words out.
    """
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    candidates = (
        _count_examples_per_word(examples)
        .withColumn("share", _wilson_lower_bound(F.col("toxic"), F.col("examples")))
        .filter((F.col("toxic") >= _MIN_TERM_VOTES) & (F.col("share") > base_rate))
        .orderBy(F.desc("share"), "word")
        .limit(max_terms)
        .toArrow()["word"]
        .combine_chunks()
    )
    top_terms = F.slice(
        _vectorise_text(examples, "text", candidates)["term"], 1, _TERMS_PER_EXAMPLE
    )
    term_votes = examples.filter(F.col("label") == 1).select(
        F.explode(top_terms).alias("term")
    )
    selected = (
        term_votes.groupBy("term").count().filter(F.col("count") >= _MIN_TERM_VOTES)
    )
    return candidates.take(np.sort(selected.toArrow()["term"].to_numpy()))


def _count_examples_per_word(examples: DataFrame) -> DataFrame:
    """Count the total and toxic examples that contain each word."""

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.iter_chunk_slices(batch["text"]):
                words = split_on_non_letters(batch["text"][chunk])
                labels = batch["label"][chunk].to_numpy()
                pair_keys = np.sort(words.codes.astype(int) * len(labels) + words.rows)
                codes, rows = np.divmod(
                    pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(labels)
                )
                toxic_counts = np.bincount(codes, labels[rows]).astype(int)
                columns = [words.distinct, np.bincount(codes), toxic_counts]
                yield pa.record_batch(columns, ["word", "examples", "toxic"])

    batches.ship_library(examples.sparkSession)
    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, "word string, examples long, toxic long"
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in ("examples", "toxic")]
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    margin = z * F.sqrt(successes * (1 - successes / trials) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _compute_idf(corpus: DataFrame, text: str, terms: pa.Array) -> np.ndarray:
    doc_terms = corpus.select(
        F.explode(_vectorise_text(corpus, text, terms)["term"]).alias("term")
    )
    term_counts = doc_terms.groupBy("term").count().toArrow()
    doc_freq = np.bincount(
        term_counts["term"].to_numpy(), term_counts["count"].to_numpy(), len(terms)
    )
    return 1 + np.log((1 + corpus.count()) / (1 + doc_freq))


def _vectorise_text(docs: DataFrame, text: str, terms: pa.Array) -> Column:
    """Return a sparse vector of (term, count) sorted by term, an index into ``terms``."""

    def vectorise(texts: pa.Array) -> list[pa.Array]:
        rows, *entries = _count_terms(texts, terms)
        entries = pa.StructArray.from_arrays(entries, ["term", "count"])
        return [batches.group_values_by_row(rows, entries, len(texts))]

    schema = "vector array<struct<term: long, count: long>>"
    return batches.apply_text_udf(docs, text, vectorise, schema)["vector"]


def _count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Return term counts as (row, term id, count) arrays, sorted by row and then term id."""
    words = split_on_non_letters(texts)
    stride = max(len(terms), 1)
    term_ids = words.places_in(terms)
    pair_keys, counts = np.unique(
        (words.rows * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    return *np.divmod(pair_keys, stride), counts


def _compute_normalised_tfidf(
    rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[term_ids]
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _fit_calibrated_model(
    examples: pa.Table, terms: pa.Array, idf: np.ndarray, k: int
) -> ToxicityModel:
    vectors = examples["vector"].combine_chunks()
    entries = [vectors.value_parent_indices(), *vectors.flatten().flatten()]
    rows, term_ids, counts = (array.to_numpy() for array in entries)
    index = BlockMaxIndex(
        rows,
        term_ids,
        _compute_normalised_tfidf(rows, term_ids, counts, idf),
        len(terms),
    )
    labels = examples["label"].to_numpy()
    is_holdout = examples["held_back"].to_numpy()
    model = ToxicityModel(
        terms, idf, index, examples["key"].combine_chunks(), labels, k
    )

    query_mask = is_holdout[rows]
    neighbours = model.search(
        rows[query_mask], term_ids[query_mask], counts[query_mask], indexed=True
    )
    slope, intercept = _fit_sigmoid(
        model.votes(*neighbours, len(labels))[is_holdout], labels[is_holdout]
    )
    return replace(model, slope=slope, intercept=intercept)


def _fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a Platt scaling slope and intercept, weakly regularised towards score ~= vote share."""
    prior, l2_penalty = np.array([8.0, -4.0]), 0.1
    features = np.column_stack([votes, np.ones_like(votes)])
    # Using an upper bound on the Hessian guarantees that every step lowers the loss.
    hessian_bound = features.T @ features / 4 + l2_penalty * np.eye(2)
    coefficients = prior
    for _ in range(500):
        gradient = features.T @ (
            _sigmoid(features @ coefficients) - labels
        ) + l2_penalty * (coefficients - prior)
        coefficients = coefficients - np.linalg.solve(hessian_bound, gradient)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
