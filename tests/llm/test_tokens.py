"""Test BPE and unigram token counts against the tokenizers library and an exhaustive search."""

import functools
import itertools
import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.errors import InputError
from tallyframe.llm.bpe import decode_tokens, encode_texts
from tallyframe.llm.token_counts import (
    PreTokenTrie,
    UnigramModel,
    count_tokens,
    build_zipf_model,
)
from tallyframe.llm.transducer import (
    StreamingDecoder,
    StreamingEncoder,
    compute_lookahead,
)
from tallyframe.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    PreTokenizer,
    Vocabulary,
    read_vocabulary,
)
from tests.llm.samples import edge_case_documents
from tests.support import single_column_df, collect_values

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *"'srelv 1\n\t.=é漢𝒜😀\x85\x1c",
    "  ",
    "<|endoftext|>",
    "<|end",
    "the",
    "=" * 70,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return StreamingEncoder(read_vocabulary())


def encode_in_chunks(encoder, text, chunk_size):
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.frombuffer(b"".join(encoder.encode(chunks)), "<u4").tolist()


@settings(max_examples=400)
@given(text=TEXTS, step=st.sampled_from([1, 2, 5, 17, 1000]))
def test_token_ids_match_library_for_any_chunk_size(library, encoder, text, step):
    assert (
        encode_in_chunks(encoder, text, step)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("alphabet", ["etaoinsh", "=-'", " \n", "01", "ÃÂ"])
def test_encodes_pre_tokens_longer_than_lookahead(library, encoder, alphabet):
    rng = random.Random(7)
    long_run = "".join(
        rng.choice(alphabet) * rng.choice([1, 1, 1, 90]) for _ in range(150)
    )
    text = f"it's {long_run}s ok"
    for chunk_size in (97, len(text)):
        assert encode_in_chunks(encoder, text, chunk_size) == library.encode(text).ids


def test_unbounded_word_yields_tokens_with_bounded_delay(encoder):
    chunk_counter = itertools.count()
    chunks = ("abcdefgh" for _ in chunk_counter)
    assert next(filter(None, encoder.encode(chunks)))
    assert 8 * next(chunk_counter) < encoder.lookahead + 64


def test_lookahead_covers_chained_merges():
    # Appending one letter changes how all the preceding letters are paired.
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [(a.encode(), b.encode()) for a, b in itertools.pairwise(letters)][::-1]
    ids = {
        token: token_id
        for token_id, token in enumerate([*BYTES, *map(b"".join, merges)])
    }
    chained_encoder = StreamingEncoder(Vocabulary(ids, merges, {}))
    assert compute_lookahead(merges) == 25
    assert encode_in_chunks(chained_encoder, letters, 1)[0] == ids[b"ab"]
    assert encode_in_chunks(chained_encoder, letters[:-1], 1)[0] == ids[b"a"]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(InputError):
        compute_lookahead([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(InputError):
        read_vocabulary(tokenizer_path("word_bpe_49k.json"))


def test_decoding_invalid_and_split_utf8_matches_library(library):
    decoder = StreamingDecoder(read_vocabulary())
    rng = random.Random(8)
    for _ in range(300):
        ids = rng.choices([*range(94, 188), *range(222, 256), 0, 50256, 99_999], k=12)
        ids += library.encode("😀").ids
        decoded = "".join(decoder.decode([token_id] for token_id in ids))
        assert decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip_exactly(spark, library, packed):
    docs = edge_case_documents(spark, "n_tokens", "token_ids", "decoded")
    encoded_df = encode_texts(docs, packed=packed, round_trip=True)
    rows = decode_tokens(encoded_df.withColumnRenamed("decoded", "at_once")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "").ids
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row.n_tokens, row.decoded, row.at_once) == (
            len(ids),
            *[row.text or ""] * 2,
        )
    assert encode_texts(docs.limit(0)).isEmpty()


def test_null_ids_decode_to_empty_string(spark):
    ids_df = single_column_df(spark, "array<int>", [None, [], [None, 64, -1]])
    assert collect_values(decode_tokens(ids_df, ids="x"), "decoded") == ["", "", "a"]


def best_segmentation(model, data):
    """Return the cost and token count of the best segmentation of ``data``, found recursively."""

    @functools.cache
    def solve(start):
        ends = [
            end for end in range(start + 1, len(data) + 1) if data[start:end] in model
        ]
        candidates = [
            (solve(end)[0] - model[data[start:end]], solve(end)[1] + 1) for end in ends
        ]
        return min(candidates, default=(0, 0))

    return solve(0)


def test_counts_match_best_segmentation_breaking_ties_by_fewest_tokens():
    rng = random.Random(9)
    pieces = [bytes(rng.choices(b"ab ", k=rng.randint(2, 5))) for _ in range(40)]
    model = {piece: -float(rng.randint(1, 4)) for piece in [*BYTES, *pieces]}
    texts = ["".join(rng.choices("aaabb é", k=size)) for size in range(200)]
    counts, log_probs = UnigramModel(model).count(pa.array(texts))
    split = PreTokenizer().split
    for text, count, log_prob in zip(texts, counts, log_probs):
        best = [
            (0, 0),
            *[
                best_segmentation(model, pre_token.encode())
                for pre_token in split(text)
            ],
        ]
        assert [-log_prob, count] == list(map(sum, zip(*best)))


def test_trie_reuses_shared_prefixes_and_resets_when_full():
    scores = dict.fromkeys(BYTES, 5) | {b"ab": 3, b"bcd": 1}
    default_trie = PreTokenTrie(scores)
    small_trie = PreTokenTrie(scores, most_nodes=3)
    pre_tokens = ["abcd", "abce", "ab", "abcd"]
    assert [default_trie[pre_token] for pre_token in pre_tokens] == [6, 13, 3, 6]
    assert [small_trie[pre_token] for pre_token in pre_tokens] == [6, 13, 3, 6]
    assert (len(default_trie.nodes), len(small_trie.nodes)) == (5, 3)


def test_counts_edge_case_documents_with_default_model(spark):
    docs = edge_case_documents(spark, "n_tokens")
    model = build_zipf_model()
    split = PreTokenizer().split
    rows = count_tokens(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if len(row.text or "") < 100:
            best = [
                best_segmentation(model, pre_token.encode())
                for pre_token in split(row.text or "")
            ]
            assert row.n_tokens == sum(count for _, count in best)
            assert -row.log_prob == pytest.approx(sum(cost for cost, _ in best))
    assert sorted(row.n_tokens for row in rows)[-2:] == [30_000 // 8, 20_001]
    assert count_tokens(docs.limit(0)).isEmpty()


def test_pre_token_cache_eviction_does_not_change_ids(monkeypatch):
    vocabulary = read_vocabulary()
    rng = random.Random(21)
    text = " ".join(
        "".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(2000)
    )
    expected = b"".join(StreamingEncoder(vocabulary).encode([text]))
    monkeypatch.setattr("tallyframe.llm.transducer._REMEMBERED_PRE_TOKENS", 8)
    assert b"".join(StreamingEncoder(vocabulary).encode([text])) == expected


def test_decoder_skips_empty_chunks_and_out_of_vocabulary_ids():
    vocabulary = read_vocabulary()
    chunks = [[], [-1, 2**31], [vocabulary.ids[b"a"], 60_000, vocabulary.ids[b"b"]]]
    assert "".join(StreamingDecoder(vocabulary).decode(chunks)) == "ab"
