"""Language identification by averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each text is represented by the mean embedding of the hashed byte n-grams of its words, and a linear
softmax classifier predicts the language from that mean. The model is trained by stochastic gradient
descent on a bounded sample, calibrated on a held-out part of that sample, and broadcast. Its size
depends on the number of hash buckets, not on the corpus size.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm import batches
from tallyframe.llm.words import TokenizedTexts, split_on_non_letters, to_utf8_buffer
from tallyframe.operators.splitting import SEED, stratified_sample
from tallyframe.plans.staging import stage, staging_scope

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 12 * batches.MEBIBYTE
TARGET_PRECISION = 0.99
MAX_FALSE_REJECTION_RATE = 0.005

_NGRAM_SIZES = (2, 3, 4)
_BUCKET_BITS = 18
_MAX_EMBEDDING_DIM = 16

# Train and calibrate on passages of 1 to this many words, so that the model handles short texts.
_MAX_PASSAGE_WORDS = 64
_TRAINING_BATCH_SIZE = 32
_STEPS_PER_LANGUAGE = 300
_EMBEDDING_LEARNING_RATE = 20.0
_OUTPUT_LEARNING_RATE = 0.01

_CALIBRATION_STRIDE = 5
_CALIBRATION_PASSAGES = 4_000

# An accepted language must be clearly more probable than all other languages combined.
_MIN_THRESHOLD = 0.55

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with a rejection threshold.

    ``embeddings`` has shape (dimensions, buckets) and ``output`` has shape (languages, dimensions).
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float = _MIN_THRESHOLD

    def predict(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return each text's predicted language, probability and low-confidence rejection flag."""
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            return [
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                ~has_letter,
            ]
        words = split_on_non_letters(texts)
        logits = self.logits(_Subwords(words.distinct), words.codes, words.offsets)
        predicted_ids = np.where(has_letter, logits.argmax(axis=1), len(self.languages))
        scores = _softmax(logits).max(axis=1) * has_letter
        class_names = pa.array([*self.languages, UNDETERMINED])
        return [class_names.take(predicted_ids), scores, scores <= self.threshold]

    def logits(
        self, subwords: "_Subwords", codes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute one row of logits per sequence of word codes, summing each distinct word once."""
        sums = []
        for dim_weights in self.embeddings:
            word_sums = batches.segment_sums(
                dim_weights[subwords.buckets], subwords.offsets, float
            )
            sums.append(batches.segment_sums(word_sums[codes], offsets, float))
        ngram_counts = batches.segment_sums(subwords.counts[codes], offsets, int)
        return (
            np.column_stack(sums) / np.maximum(ngram_counts, 1)[:, None] @ self.output.T
        )


def fit_language_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    target_precision: float = TARGET_PRECISION,
    max_false_rejections: float = MAX_FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Train a language classifier on a deterministic sample of full texts with non-null labels.

    The ``max_rows`` and ``max_bytes`` budgets are split equally across languages, with at least one
    text per language. The key is used only for sampling. Texts are deduplicated, and texts without
    letters are excluded.

    The threshold is the lowest that reaches ``target_precision`` on the accepted held-out texts.
    Label noise can make that unreachable, so the threshold is never raised far enough to reject
    more than a fraction ``max_false_rejections`` of the correctly classified texts.
    """
    sample = _sample_training_data(docs, key, text, label, max_rows, max_bytes)
    encoded_labels = sample["label"].combine_chunks().dictionary_encode()
    languages = encoded_labels.dictionary.to_pylist()
    labels = encoded_labels.indices.to_numpy()
    # A linear softmax gains nothing from more dimensions than it has classes.
    embedding_dim = min(len(languages), _MAX_EMBEDDING_DIM)
    rng = np.random.default_rng(SEED)
    # Zero-initialise the embeddings so that subwords unseen in training favour no language.
    model = LanguageModel(
        languages,
        np.zeros((embedding_dim, 2**_BUCKET_BITS), np.float32),
        np.linalg.qr(rng.normal(size=(len(languages), embedding_dim))).Q,
    )
    if not languages:
        return model

    words = split_on_non_letters(sample["text"].combine_chunks())
    sampler = _PassageSampler(words, labels, rng)
    is_holdout = sample["place"].to_numpy() % _CALIBRATION_STRIDE == 0
    _train(model, sampler, np.flatnonzero(~is_holdout))
    if not is_holdout.any():
        return model
    model = _calibrate_model(model, sampler, np.flatnonzero(is_holdout))
    probabilities = _softmax(
        model.logits(sampler.subwords, words.codes, words.offsets)
    )[is_holdout]
    holdout_results = (
        probabilities.max(axis=1),
        probabilities.argmax(axis=1) == labels[is_holdout],
    )
    return replace(
        model,
        threshold=_select_threshold(
            *holdout_results, target_precision, max_false_rejections
        ),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the columns lang_pred, score (its probability) and rejected.

    Ties go to the language that sorts first. A text is rejected unless its score exceeds the
    model's threshold, so texts in an unknown script are rejected. Null texts and texts without
    letters are ``UNDETERMINED`` with score 0 and are rejected. A model trained on no labelled rows
    predicts ``UNDETERMINED`` for every text, but does not reject texts that contain letters.

    Texts are not truncated. Duplicate rows are preserved, existing columns with the same names are
    overwritten, and empty input gives empty output.
    """
    prediction = _predict_language(docs, model, text)
    return batches.with_struct_fields(
        docs, prediction, "lang_pred", "score", "rejected"
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects."""
    return docs.filter(~_predict_language(docs, model, text)["rejected"])


class _Subwords:
    """The hash buckets of each word's byte n-grams, including word boundary markers."""

    def __init__(self, words: pa.Array) -> None:
        utf8_bytes, word_offsets = to_utf8_buffer(
            pc.binary_join_element_wise("<", words, ">", "")
        )
        padded = utf8_bytes + bytes(4)
        byte_windows = np.ndarray(len(utf8_bytes), "<u4", padded, strides=1).copy()
        bytes_left = np.repeat(word_offsets[1:].astype(np.int32), np.diff(word_offsets))
        bytes_left -= np.arange(len(utf8_bytes), dtype=np.int32)
        sizes = np.array(_NGRAM_SIZES)
        ngrams = (byte_windows[:, None] & (256**sizes - 1).astype(np.uint32))[
            bytes_left[:, None] >= sizes
        ]
        # Knuth's multiplicative hash.
        self.buckets = ngrams * np.uint32(2_654_435_761) >> np.uint32(32 - _BUCKET_BITS)
        self.counts = np.maximum(np.diff(word_offsets)[:, None] - sizes + 1, 0).sum(
            axis=1
        )
        self.offsets = batches.sizes_to_offsets(self.counts)


class _PassageSampler:
    """Samples random spans of consecutive words from labelled texts."""

    def __init__(
        self, words: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        self.subwords = _Subwords(words.distinct)
        self._words = words
        self._labels = labels
        self._random = rng

    def draw(
        self, text_indices: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample ``count`` passages from the given texts; return word codes, offsets and labels."""
        text_indices = self._random.choice(text_indices, count)
        word_counts = self._words.counts[text_indices]
        sizes = np.minimum(
            word_counts, np.ceil(_MAX_PASSAGE_WORDS ** self._random.random(count))
        )
        sizes = sizes.astype(int)
        starts = self._words.offsets[text_indices] + self._random.integers(
            word_counts - sizes + 1
        )
        codes = self._words.codes[batches.concat_ranges(starts, starts + sizes)]
        return codes, batches.sizes_to_offsets(sizes), self._labels[text_indices]


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return batches.apply_text_udf(
        docs,
        text,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
    )


def _sample_training_data(
    docs: DataFrame, key: str, text: str, label: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a sample of label, text and place (row number per label), sorted by label and place."""
    labelled_df = docs.select(
        column(key).alias("key"),
        column(label).cast("string").alias("label"),
        batches.sanitize_text(text).alias("text"),
    ).filter(F.col("label").isNotNull())
    with staging_scope(docs.sparkSession):
        sample_df = stratified_sample(
            labelled_df, "label", "key", max_rows, balanced=True
        )
        sample_df = stage(
            sample_df.filter(F.col("text").rlike(r"\p{L}")).drop("key").distinct()
        )
        bytes_per_label = max_bytes / max(
            sample_df.select("label").distinct().count(), 1
        )
        label_window = Window.partitionBy("label").orderBy(F.xxhash64("text"))
        running_totals = {
            "place": F.row_number(),
            "bytes": F.sum(F.octet_length("text")),
        }
        ranked_df = sample_df.withColumns(
            {name: expr.over(label_window) for name, expr in running_totals.items()}
        )
        table = ranked_df.filter(
            (F.col("bytes") <= bytes_per_label) | (F.col("place") == 1)
        ).toArrow()
    return table.sort_by([("label", "ascending"), ("place", "ascending")])


def _train(
    model: LanguageModel, sampler: _PassageSampler, text_indices: np.ndarray
) -> None:
    """Minimise cross-entropy in place with mini-batch SGD and linear learning rate decay."""
    subwords = sampler.subwords
    for decay in np.linspace(
        1, 0, _STEPS_PER_LANGUAGE * len(model.languages), endpoint=False
    ):
        codes, offsets, labels = sampler.draw(text_indices, _TRAINING_BATCH_SIZE)
        ngram_indices = batches.concat_ranges(
            subwords.offsets[codes], subwords.offsets[codes + 1]
        )
        buckets = subwords.buckets[ngram_indices].astype(int)
        ngram_counts = batches.segment_sums(subwords.counts[codes], offsets, int)
        passage_ids = np.repeat(np.arange(len(labels)), ngram_counts)
        sums = [
            np.bincount(passage_ids, dim_weights[buckets], len(labels))
            for dim_weights in model.embeddings
        ]
        hidden = np.column_stack(sums) / np.maximum(ngram_counts, 1)[:, None]

        error = _softmax(hidden @ model.output.T)
        error[np.arange(len(labels)), labels] -= 1
        updates = (
            decay
            * _EMBEDDING_LEARNING_RATE
            * error
            @ model.output
            / np.maximum(ngram_counts, 1)[:, None]
        )
        model.output[:] -= decay * _OUTPUT_LEARNING_RATE * error.T @ hidden
        for dim_weights, update in zip(model.embeddings, updates.T.astype(np.float32)):
            np.subtract.at(dim_weights, buckets, update[passage_ids])


def _calibrate_model(
    model: LanguageModel, sampler: _PassageSampler, text_indices: np.ndarray
) -> LanguageModel:
    """Apply temperature scaling to minimise log loss on passages from held-out texts."""
    codes, offsets, labels = sampler.draw(text_indices, _CALIBRATION_PASSAGES)
    logits = model.logits(sampler.subwords, codes, offsets)
    # Slight label smoothing keeps the scale finite when no passage is misclassified.
    smoothing = 1 / len(labels)
    targets = np.eye(len(model.languages))[labels] + smoothing
    best_scale = max(
        np.geomspace(0.1, 10, 81),
        key=lambda scale: (targets * np.log(_softmax(scale * logits) + 1e-300)).sum(),
    )
    return replace(model, output=best_scale * model.output)


def _select_threshold(
    scores: np.ndarray,
    is_correct: np.ndarray,
    target_precision: float,
    max_false_rejections: float,
) -> float:
    """Raise the threshold until it meets the precision target or the false rejection limit."""
    threshold = _MIN_THRESHOLD
    for score in np.unique(scores[scores > threshold]):
        meets_target = is_correct[scores > threshold].mean() >= target_precision
        if (
            meets_target
            or is_correct[scores <= score].sum()
            > max_false_rejections * is_correct.sum()
        ):
            break
        threshold = score
    return float(threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
