"""Deterministic stratified train/test splits, cross-validation folds and samples.

Each row gets a seeded hash of its unique key, and each class is split at fixed ranks in hash
order. The result depends only on the keys, not on row order or partitioning.

The input rows are never shuffled or sorted. Counting hashes in equal-width buckets identifies the
bucket containing each split boundary. Only those buckets are ranked, and the boundary hashes are
embedded in the query plan as literals.
"""

import bisect
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.errors import TooManyLevelsError
from tallyframe.functions.sql_text import column
from tallyframe.plans.ordering import with_row_number
from tallyframe.plans.staging import collect_with_limit
from tallyframe.settings import MAX_CLASSES

SEED = 42
TEST_SIZE = 0.2
NUM_FOLDS = 3

_BUCKET_BITS = 10

# Maps class sizes to the split sizes within each class.
QuotaFunction = Callable[[Sequence[int]], list[list[int]]]


class _SplitBoundary(NamedTuple):
    """The first row of a split: its class, hash bucket and 1-based rank within that bucket."""

    label: Any
    slice: int
    place: int


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a split column with the value 'train' or 'test', stratified by ``label``.

    Exactly ``ceil(test_size * n)`` rows are 'test', allocated across classes by largest remainder.
    """
    fraction = _validate_test_size(test_size)
    split_idx = _split_index(
        df, label, _hash_key(key, seed), lambda sizes: split_quotas(sizes, fraction)
    )
    return df.withColumn("split", F.when(split_idx == 0, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, label: str, key: str, k: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a fold column (0 to ``k - 1``). Sizes differ by at most one, overall and per class."""
    if k < 2:
        raise ValueError("Cross-validation needs at least two folds")
    fold_idx = _split_index(
        df, label, _hash_key(key, seed), lambda sizes: fold_quotas(sizes, k)
    )
    return df.withColumn("fold", fold_idx)


def stratified_sample(
    df: DataFrame,
    label: str,
    key: str,
    max_rows: int,
    balanced: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Sample at most ``max_rows`` rows, returning all rows if the input is within that limit.

    Class proportions are preserved, or equalized as far as class sizes allow if ``balanced``. The
    sample is independent of splits and folds that use the same seed.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    key_hash = F.xxhash64(_hash_key(key, seed))
    split_idx = _split_index(
        df, label, key_hash, lambda sizes: sample_quotas(sizes, max_rows, balanced)
    )
    return df.filter(split_idx == 0)


def hash_split(
    df: DataFrame, key: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a split column by key hash. Proportions are approximate, but assignments never change."""
    threshold = math.floor(_validate_test_size(test_size) * 2**64) - 2**63
    return df.withColumn(
        "split", F.when(_hash_key(key, seed) < threshold, "test").otherwise("train")
    )


def split_quotas(sizes: Sequence[int], test_fraction: Fraction) -> list[list[int]]:
    """Return the test and training row counts for each class."""
    total = sum(sizes)
    test_total = math.ceil(test_fraction * total)
    test_counts = [test_total * size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: -(test_total * sizes[index] % total)
    )
    for index in by_remainder[: test_total - sum(test_counts)]:
        test_counts[index] += 1
    return [
        [test_count, size - test_count] for test_count, size in zip(test_counts, sizes)
    ]


def sample_quotas(
    sizes: Sequence[int], max_rows: int, balanced: bool
) -> list[list[int]]:
    """Return the sampled and unsampled row counts for each class."""
    if sum(sizes) <= max_rows:
        return [[size, 0] for size in sizes]
    # Allocate to the smallest class first so that rounding never excludes it.
    quotas, remaining = {}, sum(sizes)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__):
        size = sizes[index]
        fraction = (
            Fraction(1, len(sizes) - len(quotas))
            if balanced
            else Fraction(size, remaining)
        )
        quotas[index] = min(size, math.ceil(fraction * max_rows))
        max_rows -= quotas[index]
        remaining -= size
    return [[quotas[index], size - quotas[index]] for index, size in enumerate(sizes)]


def fold_quotas(sizes: Sequence[int], k: int) -> list[list[int]]:
    """Return each class's fold sizes, using round-robin assignment that continues across classes."""
    offsets = itertools.accumulate(sizes, initial=0)
    return [
        [size // k + ((fold - offset) % k < size % k) for fold in range(k)]
        for offset, size in zip(offsets, sizes)
    ]


def _validate_test_size(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    return Fraction(str(test_size))


def _hash_key(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column(key))


def _split_index(
    df: DataFrame, label: str, key_hash: Column, quota_fn: QuotaFunction
) -> Column:
    """Return each row's split index: the number of its class's boundaries at or below its hash."""
    hashes = df.select(
        column(label).alias("label"),
        F.shiftright(key_hash, 64 - _BUCKET_BITS).alias("slice"),
        key_hash.alias("draw"),
    )
    split_idx = F.lit(0)
    for class_label, threshold in _collect_boundary_hashes(
        hashes, _locate_boundaries(hashes, quota_fn)
    ):
        split_idx += (
            column(label).eqNullSafe(class_label) & (key_hash >= threshold)
        ).cast("int")
    return split_idx


def _locate_boundaries(
    hashes: DataFrame, quota_fn: QuotaFunction
) -> list[_SplitBoundary]:
    counts = hashes.groupBy("label", "slice").count()
    max_classes = MAX_CLASSES.value(hashes.sparkSession)
    description = f"classes for {MAX_CLASSES.key}"
    histograms = defaultdict(dict)
    for label, bucket, count in collect_with_limit(
        counts, max_classes << _BUCKET_BITS, description
    ):
        histograms[label][bucket] = count
    if len(histograms) > max_classes:
        raise TooManyLevelsError(f"Too many {description}")

    labels = sorted(histograms, key=repr)
    boundaries = []
    for label, split_sizes in zip(
        labels, quota_fn([sum(histograms[c].values()) for c in labels])
    ):
        buckets, bucket_sizes = zip(*sorted(histograms[label].items()))
        offsets = list(itertools.accumulate(bucket_sizes, initial=0))
        for rank in itertools.accumulate(split_sizes):
            if rank < offsets[-1]:
                index = bisect.bisect_right(offsets, rank) - 1
                boundaries.append(
                    _SplitBoundary(label, buckets[index], rank - offsets[index] + 1)
                )
    return boundaries


def _collect_boundary_hashes(
    hashes: DataFrame, boundaries: Sequence[_SplitBoundary]
) -> list[tuple[Any, int]]:
    """Return the class label and hash at each split boundary."""
    if not boundaries:
        return []
    in_bucket = [
        F.col("label").eqNullSafe(b.label) & (F.col("slice") == b.slice)
        for b in boundaries
    ]
    at_boundary = [
        cond & (F.col("place") == b.place) for cond, b in zip(in_bucket, boundaries)
    ]
    ranked = with_row_number(
        hashes.filter(_any_of(in_bucket)), ["label", "slice"], ["draw"]
    )
    rows = ranked.filter(_any_of(at_boundary)).collect()
    hash_by_boundary = {
        _SplitBoundary(row.label, row.slice, row.place): row.draw for row in rows
    }
    return [(boundary.label, hash_by_boundary[boundary]) for boundary in boundaries]


def _any_of(conditions: Sequence[Column]) -> Column:
    return F.greatest(F.lit(False), *conditions)
