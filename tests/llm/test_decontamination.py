"""Test suffix-array matching against a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from tallyframe.llm.suffix_array import SuffixArray
from tallyframe.llm.tables import BENCHMARK
from tallyframe.sources.tables import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, documents, edge_case_documents
from tests.support import assert_rows, collect_values

SYMBOLS = st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=60)


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def random_texts(seed, count, max_fragments):
    rng = random.Random(seed)
    fragments = ["a ", "A,", "b-", "É ", "é ", "7\n"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


@settings(max_examples=200)
@given(SYMBOLS)
def test_suffixes_are_sorted_up_to_next_separator(symbols):
    symbols = [*symbols, 0]
    order = SuffixArray(np.array(symbols)).order
    suffixes = [symbols[start : symbols.index(0, start)] for start in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == list(np.flatnonzero(symbols))


@settings(max_examples=300)
@given(SYMBOLS, SYMBOLS, st.integers(1, 4))
def test_extended_matches_are_longest_and_earliest(symbols, patterns, depth):
    symbols, patterns = [*symbols, 0], [*patterns, 0]

    def common_prefix_length(start, position):
        pairs = zip(patterns[start:], symbols[position:])
        return next(
            i for i, (left, right) in enumerate(pairs) if left != right or not left
        )

    index = SuffixArray(np.array(symbols))
    for matches in index.search_suffixes(np.array(patterns), depth):
        lcp_matrix = np.array(
            [
                [common_prefix_length(i, j) for j in range(len(symbols))]
                for i in matches.starts
            ]
        )
        in_shard, in_patterns = index.follow(matches)
        lengths = in_patterns.longest_in(in_shard)
        assert list(lengths) == list(lcp_matrix.max(axis=1))
        assert list(in_patterns.first_in(in_shard, matches.starts, lengths)) == list(
            lcp_matrix.argmax(1)
        )
        assert list(in_shard.longest_in(in_patterns)) == list(
            lcp_matrix.max(axis=0)[in_shard.starts]
        )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_contamination_matches_sliding_window_reference(spark, block_bytes):
    texts = [*EDGE_CASE_TEXTS, *random_texts(1, 80, 40)]
    items = [
        *enumerate(random_texts(2, 14, 12)),
        (None, "again " * 9),
        (3, "one"),
        (3, None),
    ]
    benchmark = create_local_dataframe(spark, BENCHMARK.schema, items + items[:3])
    docs = documents(spark, texts)

    rows = find_contamination(
        docs, benchmark, window=5, block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, hits, matched_ids = words_of(row.text), set(), set()
        for item_id, item in items:
            width = min(5, len(words_of(item)))
            item_ngrams = set(ngrams(words_of(item), width)) - {()}
            for start in (
                i
                for i, ngram in enumerate(ngrams(words, width))
                if ngram in item_ngrams
            ):
                hits.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hits),
            sorted(matched_ids),
        )
        assert row.contaminated == (bool(hits) and 20 * len(hits) >= len(words))


def test_reports_match_position_and_drops_at_five_percent_overlap(spark):
    item = [f"w{i}" for i in range(20)]
    benchmark = create_local_dataframe(spark, BENCHMARK.schema, [(9, " ".join(item))])
    excerpt = ", ".join(item[2:17]).upper()
    texts = [
        "x " * 285 + excerpt,
        "x " * 286 + excerpt,
        " ".join(item[:12]),
        " ".join(item[12:]),
    ]
    docs = documents(spark, texts).coalesce(1)
    assert tuple(find_contamination(docs, benchmark).first().matches[0]) == (
        285,
        15,
        "9",
        2,
    )
    assert collect_values(drop_contaminated(docs, benchmark), "doc_id") == [1, 2, 3]


def test_finds_longest_matches_across_shards(spark):
    texts = random_texts(3, 60, 30)
    items = [*random_texts(4, 12, 15), "unseen"]
    expected = []
    for item_id, item in enumerate(map(words_of, items)):
        matches = [
            (-width, item_start, doc_id, start)
            for width in range(1, len(item) + 1)
            for item_start, item_ngram in enumerate(ngrams(item, width))
            for doc_id, text in enumerate(texts)
            for start, doc_ngram in enumerate(ngrams(words_of(text), width))
            if doc_ngram == item_ngram
        ]
        expected += [
            (str(item_id), -best[0], *best[1:]) for best in sorted(matches)[:1]
        ]
    benchmark = create_local_dataframe(spark, BENCHMARK.schema, enumerate(items))
    assert_rows(
        find_longest_matches(documents(spark, texts), benchmark, block_bytes=120),
        expected,
    )


def test_long_and_repetitive_items_match_in_full(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    repetitive_text = "again " * 60_000
    benchmark = create_local_dataframe(
        spark, BENCHMARK.schema, [(1, long_text), (2, repetitive_text)]
    )
    docs = documents(
        spark, [f"a b {long_text} c", f"a {repetitive_text} again", "clean"]
    ).coalesce(1)
    rows = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(row.n_hit, list(map(tuple, row.matches))) for row in rows] == [
        (60_000, [(2, 60_000, "1", 0)]),
        (60_001, [(1, 60_000, "2", 0), (2, 60_000, "2", 0)]),
        (0, []),
    ]
    assert_rows(
        find_longest_matches(docs, benchmark),
        [("1", 60_000, 0, 0, 2), ("2", 60_000, 0, 1, 1)],
    )


def test_preserves_edge_case_rows_and_columns(spark):
    docs = edge_case_documents(spark, "n_hit", "matches", "digest", "overlap")
    empty_benchmark = create_local_dataframe(spark, BENCHMARK.schema, [])
    assert_rows(drop_contaminated(docs, empty_benchmark), docs.collect())
    assert set(collect_values(find_contamination(docs, empty_benchmark), "n_hit")) == {
        0
    }
    assert find_longest_matches(docs, empty_benchmark).isEmpty()
    assert find_contamination(docs.limit(0), empty_benchmark).isEmpty()
