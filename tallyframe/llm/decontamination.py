"""Detect benchmark contamination in training text using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each shard and
binary-searches it for every benchmark suffix. To avoid shuffling the corpus, the benchmark is
broadcast in size-limited blocks. Each additional block costs one more scan of the corpus.

Texts are compared word by word, where a word is a run of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased. A benchmark has the columns item_id and text. Ids are cast to
string, with null treated as empty. Rows with the same id form one item, and a row without words
matches nothing.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm import batches
from tallyframe.llm.suffix_array import SENTINEL, Matches, SuffixArray
from tallyframe.llm.words import TokenizedTexts, split_on_ascii_delimiters
from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 * batches.MEBIBYTE

_SHARD_BYTES = 4 * batches.MEBIBYTE
_MATCH_FIELDS = ("start", "length", "item_id", "item_start")
_OVERLAP_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag benchmark overlap, adding n_words, n_hit, item_ids, matches and contaminated.

    A match is a verbatim sequence of at least ``window`` words from an item, or the whole of a
    shorter item. matches lists the maximal matches sorted by start (a 0-based word offset). A match
    shared by several items is attributed to one of them, while item_ids is the sorted list of all
    matching items. n_hit counts the words covered by matches. A document is contaminated if n_hit
    is positive and at least ``min_hit_percent`` percent of its words. Null or empty text has no
    words and is never flagged, and an empty benchmark flags nothing.

    A text that exceeds the shard size gets its own shard, and items of any length are matched in
    full. Duplicate rows are preserved, existing columns with the output names are overwritten, and
    empty input returns no rows.
    """
    added_columns = ("n_words", "n_hit", "item_ids", "matches", "contaminated")
    input_df = docs.drop(*added_columns)
    return _flag_contamination(
        input_df, benchmark, text, window, min_hit_percent, block_bytes
    ).select("row.*", *added_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated."""
    flagged_df = _flag_contamination(
        docs, benchmark, text, window, min_hit_percent, block_bytes
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Locate each item's longest verbatim match in the corpus, with no minimum length.

    Returns item_id, length, item_start, the document key and start. Ties are broken by the smallest
    item_start, then key, then start. Items that share no word with the corpus are omitted.
    """
    batches.ship_library(docs.sparkSession)
    corpus_df = docs.select(
        column(key).alias("key"), batches.sanitize_text(text).alias("text")
    )
    key_type = corpus_df.schema["key"].dataType.simpleString()
    fields = f"item_id string, length long, item_start long, key {key_type}, start long"

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                for shard in batches.iter_chunk_slices(batch["text"], _SHARD_BYTES):
                    yield block.value.longest(batch[shard])

        return corpus_df.mapInArrow(search_partition, fields)

    candidates_df = reduce(
        DataFrame.union, map(search_block, _blocks(benchmark, block_bytes))
    )
    best_match = F.min(
        F.struct(-F.col("length"), "length", "item_start", "key", "start")
    )
    fields = [
        best_match[name].alias(name)
        for name in ("length", "item_start", "key", "start")
    ]
    return candidates_df.groupBy("item_id").agg(*fields).withColumnRenamed("key", key)


class _TokenSequence:
    """Texts concatenated as word ids, with a sentinel after each text and for unknown words."""

    def __init__(self, words: TokenizedTexts, vocabulary: pa.Array) -> None:
        self.n_words = words.counts
        self.symbols = np.insert(
            words.places_in(vocabulary) + 1, words.offsets[1:], SENTINEL
        )
        self._starts = batches.sizes_to_offsets(words.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        rows = np.searchsorted(self._starts, positions, "right") - 1
        return rows, positions - self._starts[rows]


class _BenchmarkBlock:
    """A block of tokenized benchmark items to search for in document shards."""

    def __init__(self, items: pa.Table) -> None:
        words = split_on_ascii_delimiters(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = words.distinct
        self.items = _TokenSequence(words, words.distinct)

    def overlap(self, texts: pa.Array, window: int) -> list[pa.Array]:
        """Return the word count, matching item ids and maximal matches of each text."""
        shard = _TokenSequence(split_on_ascii_delimiters(texts), self.vocabulary)
        index = SuffixArray(shard.symbols)
        length, item_positions = np.zeros((2, len(shard.symbols)), int)
        text_item_pairs = [np.zeros(0, int)]
        for hits in index.search_suffixes(self.items.symbols, window):
            required_length = np.minimum(
                window, self.items.n_words[self.items.locate(hits.starts)[0]]
            )
            hits = hits.where(required_length == hits.length)
            text_item_pairs.append(self._quotes(shard, index, hits))
            if hits.length < window:
                whole_items = hits.distinct()
                positions, hit_indices = index.occurrences(whole_items)
                length[positions], item_positions[positions] = (
                    hits.length,
                    whole_items.starts[hit_indices],
                )
            else:
                in_shard, in_items = index.follow(hits)
                length[in_shard.starts] = in_shard.longest_in(in_items)
                positions = _find_maximal_match_starts(length * (length >= window))
                item_positions[positions] = in_shard.first_in(
                    in_items, positions, length[positions]
                )

        starts = _find_maximal_match_starts(length)
        rows, word_offsets = shard.locate(starts)
        items, item_offsets = self.items.locate(item_positions[starts])
        fields = [word_offsets, length[starts], self.ids.take(items), item_offsets]
        matches = pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
        matched_rows, matched_items = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), len(self.ids)
        )
        return [
            shard.n_words,
            batches.group_values_by_row(
                matched_rows, self.ids.take(matched_items), len(texts)
            ),
            batches.group_values_by_row(rows, matches, len(texts)),
        ]

    def longest(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each item's longest match in ``docs`` and the location of its first occurrence."""
        docs = docs.sort_by("key", null_placement="at_start")
        shard = _TokenSequence(split_on_ascii_delimiters(docs["text"]), self.vocabulary)
        index = SuffixArray(shard.symbols)
        length, item_start, position = np.zeros((3, len(self.ids)), int)
        for hits in index.search_suffixes(self.items.symbols, WINDOW_WORDS):
            items, word_offsets = self.items.locate(hits.starts)
            if hits.length < WINDOW_WORDS:
                items, best = np.unique(items, return_index=True)
                length[items], position[items] = hits.length, index.first(
                    hits.where(best)
                )
            else:
                in_shard, in_items = index.follow(hits)
                lengths = in_items.longest_in(in_shard)
                descending_order = np.argsort(-lengths, kind="stable")
                items, first_indices = np.unique(
                    items[descending_order], return_index=True
                )
                best = descending_order[first_indices]
                length[items] = lengths[best]
                position[items] = in_items.first_in(
                    in_shard, hits.starts[best], lengths[best]
                )
            item_start[items] = word_offsets[best]

        items = np.flatnonzero(length)
        rows, start = shard.locate(position[items])
        return pa.record_batch(
            [
                self.ids.take(items),
                length[items],
                item_start[items],
                docs["key"].take(rows),
                start,
            ],
            ["item_id", "length", "item_start", "key", "start"],
        )

    def _quotes(
        self, shard: _TokenSequence, index: SuffixArray, windows: Matches
    ) -> np.ndarray:
        """Return the (text, item) pairs that share an n-gram, as ``text * n_items + item``."""
        distinct = windows.distinct()
        n_texts = len(shard.n_words)
        n_items = len(self.ids)
        positions, text_ngrams = index.occurrences(distinct)
        # Deduplicate (n-gram, text) and (n-gram, item) pairs before joining them on the n-gram.
        text_ngrams, rows = np.divmod(
            np.unique(text_ngrams * n_texts + shard.locate(positions)[0]), n_texts
        )
        item_ngrams = distinct.low.searchsorted(windows.low)
        items = self.items.locate(windows.starts)[0]
        item_ngrams, items = np.divmod(
            np.unique(item_ngrams * n_items + items), n_items
        )
        starts = np.searchsorted(text_ngrams, item_ngrams)
        ends = np.searchsorted(text_ngrams, item_ngrams, "right")
        return np.unique(
            rows[batches.concat_ranges(starts, ends)] * n_items
            + np.repeat(items, ends - starts)
        )


def _find_maximal_match_starts(length: np.ndarray) -> np.ndarray:
    """Return the starts of matches not contained in another, given the length at each position."""
    starts = np.flatnonzero(length)
    return starts[
        np.diff(np.maximum.accumulate(starts + length[starts]), prepend=0) > 0
    ]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition the benchmark into one or more broadcast blocks of up to ~``block_bytes``."""
    columns = ["item_id", "text"]
    items = benchmark.select(
        *[batches.sanitize_text(name).alias(name) for name in columns]
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length(F.concat(*columns)))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*columns), n_blocks) == block_index
        ).toArrow()
        sorted_block = block.sort_by([(name, "ascending") for name in columns])
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(sorted_block)
        )


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str,
    window: int,
    min_hit_percent: float,
    block_bytes: int,
) -> DataFrame:
    """Return each input row as the struct ``row``, with overlap columns and a contaminated flag."""

    def compute_overlap(block: Broadcast) -> DataFrame:
        overlap = batches.apply_text_udf(
            docs,
            text,
            lambda texts: block.value.overlap(texts, window),
            _OVERLAP_SCHEMA,
            _SHARD_BYTES,
        )
        digest = F.unhex(F.sha2(batches.sanitize_text(text), 256)).alias("digest")
        block_df = docs.select(
            F.struct("*").alias("row"), digest, overlap.alias("overlap")
        )
        return block_df.select("row", "digest", "overlap.*")

    overlap_df, *other_block_dfs = map(compute_overlap, _blocks(benchmark, block_bytes))
    if other_block_dfs:
        overlap_df = _merge_block_matches(overlap_df, other_block_dfs)
    overlap_df = overlap_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "matches": F.sort_array("matches"),
        }
    )
    n_hit = F.col("n_hit")
    return overlap_df.withColumn(
        "n_hit", _count_covered_words(F.col("matches"))
    ).withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def _merge_block_matches(
    overlap_df: DataFrame, other_block_dfs: list[DataFrame]
) -> DataFrame:
    """Merge in the matches from the remaining benchmark blocks.

    Blocks are searched sequentially, so a task holds only one in memory at a time.
    """
    array_columns = ("item_ids", "matches")
    match_dfs = [
        stage(
            block_df.filter(F.size("matches") > 0)
            .select("digest", *array_columns)
            .distinct()
        )
        for block_df in other_block_dfs
    ]
    aggregations = [
        F.flatten(F.collect_list(name)).alias(f"more_{name}") for name in array_columns
    ]
    extra_matches_df = stage(
        reduce(DataFrame.union, match_dfs).groupBy("digest").agg(*aggregations)
    )
    return lookup_join(overlap_df, extra_matches_df, ["digest"], "left").withColumns(
        {
            name: F.coalesce(F.concat(name, f"more_{name}"), name)
            for name in array_columns
        }
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.start + match.length)
        newly_covered = end - F.greatest(acc.end, match.start)
        return F.struct((acc.words + newly_covered).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), accumulate_coverage
    ).words
