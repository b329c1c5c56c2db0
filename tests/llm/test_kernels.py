import os
import pickle
import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortwise.llm.corpus import PortableValue
from cohortwise.llm.kernels import encoding
from cohortwise.llm.kernels.arrays import mix64
from cohortwise.llm.kernels.chunking import chunk_texts, gear_hashes
from cohortwise.llm.kernels.minhash import SimilarityConfig, sketch
from cohortwise.llm.kernels.perfect_hash import PerfectHash
from cohortwise.llm.kernels.simhash import HammingIndex, compute_fingerprints
from cohortwise.llm.kernels.suffix_array import build_suffix_array
from cohortwise.llm.kernels.words import (
    extract_normalized_words,
    split_on_whitespace,
    extract_words_and_symbols,
)
from tests.llm.made_up import EDGE_CASE_ROWS, replace_random_words, generate_text

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x00abAé1漢😀 ,'s", max_size=200),
    min_size=1,
    max_size=5,
)


def spelled(words) -> list[list[str]]:
    flat_words = words.spelled(np.arange(len(words.hashes))).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_split_matches_regex_with_one_hash_per_distinct_word(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert spelled(words) == expected
    flat_words = sum(expected, [])
    assert (
        len(set(flat_words))
        == len(set(words.hashes))
        == len(set(zip(flat_words, words.hashes)))
    )


def test_long_words_differing_in_last_byte_have_distinct_hashes():
    texts = ["a" * length + suffix for length in range(200) for suffix in ("b", "\x00")]
    assert len(set(split_on_whitespace(pa.array(texts)).hashes)) == len(texts)


def test_word_extraction_distinguishes_unicode_letters_digits_and_symbols():
    texts = pa.array(["Élan«ЖУК»4x—ok!!"])
    assert spelled(extract_normalized_words(texts, with_digits=False)) == [
        ["élan", "жук", "x", "ok"]
    ]
    assert spelled(extract_normalized_words(texts, with_digits=True)) == [
        ["élan", "жук", "4x", "ok"]
    ]
    assert spelled(extract_words_and_symbols(texts)) == [
        ["Élan", "«", "ЖУК", "»", "4", "x", "—", "ok", "!!"]
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.uint64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_gear_hashes_match_rolling_hash_reference():
    data = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    gear_table = mix64(np.arange(256)).astype(np.uint16).tolist()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + gear_table[byte]) & 0xFFFF
        )
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None)
@given(TEXTS, st.integers(4, 40))
def test_chunking_is_lossless_and_independent_of_batching(texts, max_bytes):
    def split_into_chunks(batch: list) -> list[list[str]]:
        chunks = chunk_texts(pa.array(batch, pa.string()), max_bytes)
        parts = [[] for _ in batch]
        for text_index, start, end in zip(chunks.owners, chunks.starts, chunks.ends):
            assert 0 < end - start <= max_bytes
            parts[text_index].append(chunks.data[start:end].tobytes().decode())
        return parts

    assert ["".join(parts) for parts in split_into_chunks(texts)] == [
        text or "" for text in texts
    ]
    assert split_into_chunks(texts) == [split_into_chunks([text])[0] for text in texts]


def test_fingerprints_match_weighted_bitwise_majority():
    rng = np.random.default_rng(0)
    hashes = mix64(rng.integers(0, 500, 9_000))
    weights = rng.integers(1, 9, 9_000)
    votes = (
        2 * np.unpackbits(hashes[:, None].view(np.uint8), axis=1).astype(int) - 1
    ) * weights[:, None]
    window_sizes = [1, 13, 3_000]
    for size, fingerprints in zip(
        window_sizes, compute_fingerprints(hashes, weights, window_sizes)
    ):
        assert len(fingerprints) == 9_001 - size
        for start in (0, 1, 4_095, 4_096, 9_000 - size):
            assert (
                fingerprints[start]
                == np.packbits(votes[start : start + size].sum(axis=0) > 0).view(
                    np.uint64
                )[0]
            )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = mix64(np.arange(100))
    flip_masks = np.packbits(rng.random((5_000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 5_000) ^ flip_masks
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_broadcast_index_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['cohortwise'] = None; print(pickle.load(sys.stdin.buffer).radius)"
    payload = pickle.dumps(PortableValue(HammingIndex(mix64(np.arange(3)), 7)))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload) == b"7\n"
    )


def test_minhash_lsh_keeps_pairs_near_threshold_and_prunes_dissimilar_pairs():
    similarity = SimilarityConfig(shingle_words=1, threshold=0.85)
    texts = [
        " ".join(f"w{pair}_{word}" for word in range(185)) for pair in range(1_000)
    ]

    def compare_sketches(n_edits: int) -> tuple[np.ndarray, np.ndarray]:
        edited_texts = [
            replace_random_words(text, seed, n_edits) for seed, text in enumerate(texts)
        ]
        sketches = [
            sketch(pa.array(batch), similarity) for batch in (texts, edited_texts)
        ]
        buckets = [np.array(batch.field("buckets").to_pylist()) for batch in sketches]
        signatures = [
            np.frombuffer(b"".join(batch.field("signature").to_pylist()), np.uint8)
            for batch in sketches
        ]
        matches = (
            np.equal(*signatures).reshape(len(texts), 8, -1).sum(axis=2).cumsum(axis=1)
        )
        return np.equal(*buckets).any(axis=1), (
            matches >= similarity.fewest_matches()
        ).all(axis=1)

    shares_bucket, passes_pruning = compare_sketches(15)
    assert shares_bucket.all() and passes_pruning.all()
    assert not compare_sketches(62)[1].any()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100, 50_000])
def test_perfect_hash_is_minimal_after_serialization_round_trip(n_keys):
    keys = np.column_stack([np.arange(n_keys) // 3 - 5, np.arange(n_keys) % 3])
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers(keys)) == list(
        range(n_keys)
    )
    assert 8 * len(serialized) < 7 * n_keys + 2_000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.zeros((2, 2), np.int64))


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_with_small_cache(monkeypatch, file, by_word):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 64)
    monkeypatch.setattr(encoding, "_CACHED_IDS", 400)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text()
    encoder = encoding.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word

    def assert_matches_tokenizer(texts):
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    settings(deadline=None)(given(TEXTS)(assert_matches_tokenizer))()
    assert_matches_tokenizer([row[1] for row in EDGE_CASE_ROWS])
