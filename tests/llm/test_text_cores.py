"""The per-text functions against brute force and the tokenizer libraries."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailsmith.llm import chunk_fingerprints as chunks
from retailsmith.llm.byte_bpe import TreeEncoder
from retailsmith.llm.encoders import PieceEncoder
from retailsmith.llm.packing import dominant_sets, packing_plan
from retailsmith.llm.quality import repeated_words
from retailsmith.llm.simple8b import pack, unpack
from retailsmith.llm.token_counts import TokenCounter

# Made-up texts with special-token strings, odd white space, combining marks and long runs.
ODD_TEXTS = ["", " ", "a  <|endoftext|> b", "x\x1fy  z", "Σ ΑΣ İx é ́a é", "a\n\n  b   \n", "'s 're 'RE don't they'll",
             "abc" * 900, " " * 900 + "x" * 900, "naïve ſ K   x y 12345 ½ ²", "under_score, (marks)... end!", "😀 ok"]
PIECES = st.sampled_from(["word", "Word,", " ", "\n", "  ", "'s", "é", "12", "_", "<|", "ß.", " ", "zebra" * 9])


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000) | st.just(0), max_size=300))
def test_packed_ids_come_back(ids):
    found = unpack(pack(np.array(ids, np.uint64)))
    assert found.tolist() == ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_ids_equal_the_library(name):
    encoder = PieceEncoder(tokenizer(name), memory_chars=50)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(PIECES, max_size=30).map("".join))
    def check(text):
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids

    check()
    for text in ODD_TEXTS:
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_library():
    counter = TokenCounter(tokenizer("word_bpe_49k.json"), memory_chars=3)
    assert "the" in counter.one_token
    for text in ODD_TEXTS + [None]:
        assert counter.count(text) == len(counter.library.encode(text or "", add_special_tokens=False).ids)


def test_tree_encoding_equals_encoding_whole():
    encoder = TreeEncoder(tokenizer("byte_bpe_multi_50k.tiktoken"), leaf_chars=8)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(PIECES, max_size=30).map("".join))
    def check(text):
        ids = encoder.encode(text)
        assert ids == encoder.merges.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()

    check()
    for text in ODD_TEXTS:
        assert encoder.encode(text) == encoder.merges.encode_ordinary(text)


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60))
def test_repeated_words_equal_brute_force(words):
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    inside = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
    assert repeated_words(words) == len(inside)


@given(st.integers(1, 40), st.data())
def test_plan_places_every_piece(capacity, data):
    counts = np.array([0, *data.draw(st.lists(st.integers(0, 9), min_size=capacity, max_size=capacity))])
    plan, placed = packing_plan(counts, capacity), np.zeros(capacity + 1, int)
    for shape in plan:
        assert shape.copies > 0 and sum(n * each for n, each in shape.runs) <= capacity
        for length, each in shape.runs:
            placed[length] += each * shape.copies
    assert (placed == counts).all()


@cache
def least_sequences(pieces: tuple[int, ...], capacity: int) -> int:
    """By brute force; ``pieces`` in descending order."""
    if not pieces:
        return 0
    found = []

    def fill(left: tuple[int, ...], room: int, start: int) -> None:
        found.append(least_sequences(left, capacity))
        for i in range(start, len(left)):
            if left[i] <= room:
                fill(left[:i] + left[i + 1:], room - left[i], i)

    fill(pieces[1:], capacity - pieces[0], 0)
    return 1 + min(found)


@settings(deadline=None, max_examples=300)
@given(st.integers(5, 24), st.data())
def test_fixed_sets_cost_no_sequence(capacity, data):
    pieces = data.draw(st.lists(st.integers(max(1, capacity // 6), capacity), max_size=8))
    left = np.bincount(pieces, minlength=capacity + 1) if pieces else np.zeros(capacity + 1, int)
    fixed = sum(shape.copies for shape in dominant_sets(left, capacity))
    rest = tuple(sorted(np.repeat(np.arange(capacity + 1), left).tolist(), reverse=True))
    assert fixed + least_sequences(rest, capacity) == least_sequences(tuple(sorted(pieces, reverse=True)), capacity)


def test_a_dominant_pair_beside_the_largest_piece_is_fixed():
    counts = np.bincount([11, 5, 4], minlength=21)
    assert [(s.copies, dict(s.runs)) for s in dominant_sets(counts, 20)] == [(1, {11: 1, 5: 1, 4: 1})]


def test_plan_is_close_to_the_least_number_of_sequences():
    counts = np.bincount(np.random.default_rng(5).integers(1, 2049, 20_000), minlength=2049)
    sequences = sum(shape.copies for shape in packing_plan(counts, 2048))
    assert sequences <= 1.01 * (counts * np.arange(2049)).sum() / 2048


def test_chunks_survive_a_shift():
    text = " ".join(str(n * 7919) for n in range(3000))
    whole = chunks.fingerprint(text)
    assert chunks.containment(whole, chunks.fingerprint("moved by this " + text)) > 0.95
    assert chunks.containment(whole, chunks.fingerprint(text[: len(text) // 2])) > 0.95
    assert chunks.containment(whole, chunks.fingerprint("unrelated " * 50)) == 0
    assert chunks.containment(chunks.fingerprint(""), chunks.fingerprint(None)) == 1
    assert (chunks.from_text(chunks.as_text(whole)) == whole).all()
    ends = chunks.chunk_ends(text.encode())
    assert ends[-1] == len(text) and max(np.diff([0, *ends])) <= chunks.MAX_CHUNK


def test_short_texts_keep_chunks_through_an_edit():
    texts = [" ".join(str(n * k * 7919) for n in range(1, 60))[:100 + k] for k in range(1, 201)]
    half = word = 0
    for text, other in zip(texts, texts[1:] + texts[:1]):
        whole, middle = chunks.fingerprint(text), len(text) // 2
        half += chunks.containment(whole, chunks.fingerprint(text[:-middle] + other[:middle])) > 0
        word += chunks.containment(whole, chunks.fingerprint(text[:middle] + "changed" + text[middle + 7:])) > 0
    assert half >= 195 and word >= 195


@pytest.mark.parametrize("run", [" ", "\n", " \n", "\t\r"])
def test_very_long_white_space_is_encoded(run):
    encoder = TreeEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for text in (f"a{run * 3000}b c", f"{run * 3000}", f"x {run * 2500}"):
        assert encoder.encode(text) == encoder.merges.encode_ordinary(text)
    text = f"a{run * 1_000_000}b"
    assert encoder.decode(encoder.encode(text)) == text.encode()


@settings(max_examples=60, deadline=None)
@given(st.lists(PIECES, max_size=300), st.integers(0, 200))
def test_chunks_equal_a_byte_by_byte_version(pieces, cut):
    def cut_up(data: bytes) -> list[bytes]:
        found, start, h = [], 0, 0
        for end, byte in enumerate(data, 1):
            h = ((h << 1) + int(chunks.GEAR[byte])) % 2**32
            size = end - start
            bits = chunks.STRICT_BITS if size < chunks.USUAL_CHUNK else chunks.LOOSE_BITS
            if end == len(data) or size == chunks.MAX_CHUNK or size >= chunks.MIN_CHUNK and h < 2**(32 - bits):
                found.append(data[start:end])
                start = end
        return found

    text = "".join(pieces)
    other = text[cut:] + text[:cut]
    own, shifted = cut_up(text.encode()), cut_up(other.encode())
    assert chunks.chunk_ends(text.encode()) == np.cumsum([len(c) for c in own], dtype=int).tolist()
    if text:
        sizes = [sum(map(len, s)) for s in (set(own) & set(shifted), set(own), set(shifted))]
        likeness = chunks.containment(chunks.fingerprint(text), chunks.fingerprint(other))
        assert likeness == pytest.approx(sizes[0] / min(sizes[1:]))
