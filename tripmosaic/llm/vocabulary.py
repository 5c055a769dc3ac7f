"""Tokenisation for n-gram models. Each word maps to a 64-bit hash, so no stored vocabulary is needed."""

import string
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmosaic.llm.batches import changes
from tripmosaic.llm.hashing import extended

KINDS, ENDINGS = 8, 5
# Special (non-word) tokens use their token ID as their shape ID.
START, END, LOOP, FIRST_SHAPE = 1, 2, 3, 4
SHAPE_IDS = range(END, FIRST_SHAPE + KINDS * ENDINGS)

LONG_WORD_CHARS = 30
# An n-gram model scores repetitive text as fluent. So once a phrase of up to four words has been repeated
# for eight words, the rest of the repetition is replaced with the LOOP token, which is rare in good text.
LOOP_PERIOD, LOOP_WORDS = 4, 8
# Repeats are also replaced with LOOP when at least this many consecutive words each occur twice or more in a row.
MIN_REPEAT_WORDS = 3

# Hashing is vectorised, eight bytes at a time, for words up to this size. Longer words are hashed individually.
SHORT_WORD_BYTES = 48
ASCII_LIMIT = 128


class TokenisedBatch(NamedTuple):
    """The concatenated word ``shapes`` and ``tokens`` of a batch of texts, with each text's word count."""

    shapes: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


class _WordSpans(NamedTuple):
    """Words as spans of the UTF-8 buffer ``raw``. ``edges`` holds their interleaved start and end offsets."""

    raw: np.ndarray
    blank: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def spelt(self, indices: np.ndarray) -> pa.Array:
        buffers = pa.py_buffer(self.edges), pa.py_buffer(self.raw)
        words_and_gaps = pa.LargeStringArray.from_buffers(len(self.edges[1:]), *buffers)
        return words_and_gaps.take(2 * indices)


def tokenise(texts: pa.Array) -> TokenisedBatch:
    """Split the texts into words and hash them. Every text must contain at least one word."""
    words, lengths = _split_words(texts)
    shapes = FIRST_SHAPE + _compute_word_shapes(words)
    tokens = _hash_words(words)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    salted_tokens = tokens + text_indices
    for repeats in _detect_loops(salted_tokens), _find_repeated_words(
        salted_tokens, text_indices
    ):
        shapes[repeats] = tokens[repeats] = LOOP
    return TokenisedBatch(shapes, tokens, lengths)


def _split_words(texts: pa.Array) -> tuple[_WordSpans, np.ndarray]:
    """Return the word spans of all texts and each text's word count.

    The buffer is padded so that eight bytes can be read from the start of any word.
    """
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    raw = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    is_whitespace = (raw == ord(" ")) | ((raw >= ord("\t")) & (raw <= ord("\r")))
    boundaries = np.flatnonzero(changes(is_whitespace))[1:]
    starts = boundaries[::2].copy()
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    lengths = np.diff(starts.searchsorted(text_ends), prepend=0)
    return (
        _WordSpans(raw, is_whitespace, boundaries, starts, boundaries[1::2] - starts),
        lengths,
    )


def _hash_words(words: _WordSpans) -> np.ndarray:
    """Hash each word's length and all of its bytes."""
    raw, _, _, starts, sizes = words
    int64_view = np.ndarray(len(raw) - 7, "<i8", raw, strides=(1,))
    hashes = extended(sizes, int64_view[starts] << 8 * np.maximum(8 - sizes, 0))
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        hashes[pending] = extended(
            hashes[pending],
            int64_view[starts[pending] + np.minimum(sizes[pending] - 8, offset)],
        )
        pending = pending[sizes[pending] > offset + 8]
    long_words = (
        words.spelt(pending).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes[pending] = np.fromiter(
        map(xxhash.xxh64_intdigest, long_words), np.uint64
    ).view(np.int64)
    return hashes


def _compute_word_shapes(words: _WordSpans) -> np.ndarray:
    """Return the shape of each word, as defined by ``_classify_shapes``.

    Short words with only lower-case letters between their first and last characters use a lookup table.
    """
    raw, (_, is_whitespace, _, starts, sizes) = (
        _mask_two_byte_lowercase(words.raw),
        words,
    )
    first_bytes = raw.take(starts)
    last_bytes = raw.take(starts + sizes - 1)
    needs_fallback = (sizes > LONG_WORD_CHARS) | (
        (first_bytes | last_bytes) >= ASCII_LIMIT
    )
    is_lower_or_space = is_whitespace | ((raw >= ord("a")) & (raw <= ord("z")))
    is_inner_non_lower = ~(
        is_whitespace[:-2] | is_lower_or_space[1:-1] | is_whitespace[2:]
    )
    needs_fallback[
        starts.searchsorted(
            np.flatnonzero(is_inner_non_lower & changes(is_inner_non_lower)), "right"
        )
        - 1
    ] = True
    length_classes = (sizes > 1).astype(np.uint16) + (sizes > 2)
    shapes = _build_ascii_shape_table().take(
        (length_classes * ASCII_LIMIT + first_bytes) * ASCII_LIMIT + last_bytes,
        mode="clip",
    )
    fallback_indices = np.flatnonzero(needs_fallback)
    encoded_words = pc.dictionary_encode(words.spelt(fallback_indices))
    shapes[fallback_indices] = _classify_shapes(encoded_words.dictionary)[
        encoded_words.indices.to_numpy()
    ]
    return shapes


def _mask_two_byte_lowercase(raw: np.ndarray) -> np.ndarray:
    """Return a copy with each two-byte lower-case letter (e.g. Latin, Greek, Cyrillic) replaced by "aa"."""
    masked = raw.copy()
    lead_offsets = np.flatnonzero(raw >= 0xC0)
    lead_offsets = lead_offsets[
        _build_lowercase_pair_table()[raw[lead_offsets], raw[lead_offsets + 1]]
    ]
    masked[lead_offsets] = masked[lead_offsets + 1] = ord("a")
    return masked


@cache
def _build_lowercase_pair_table() -> np.ndarray:
    chars = list(map(chr, range(ASCII_LIMIT, 0x800)))
    is_lower = np.zeros((256, 256), bool)
    raw = np.frombuffer("".join(chars).encode(), np.uint8)
    is_lower[raw[::2], raw[1::2]] = _classify_shapes(
        pa.array(chars)
    ) == _classify_shapes(pa.array(["a"]))
    return is_lower


@cache
def _build_ascii_shape_table() -> np.ndarray:
    """Build a lookup table of ASCII word shapes, indexed by length (1, 2 or more), first and last character."""
    chars = list(map(chr, range(ASCII_LIMIT)))
    templates = ("{0}", "{0}{1}", "{0}a{1}")
    return _classify_shapes(
        pa.array(
            [
                template.format(a, b)
                for template in templates
                for a in chars
                for b in chars
            ]
        )
    )


def _classify_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's character class and trailing punctuation as a single shape code."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    stem_lengths = pc.utf8_length(stems)
    punctuation_counts = pc.subtract(pc.binary_length(words), pc.binary_length(stems))
    char_class = _first_true_index(
        pc.equal(stem_lengths, 0),
        pc.greater(stem_lengths, LONG_WORD_CHARS),
        pc.utf8_is_digit(stems),
        pc.invert(pc.utf8_is_alpha(stems)),
        pc.utf8_is_lower(stems),
        pc.utf8_is_title(stems),
        pc.utf8_is_upper(stems),
    )
    ending_class = _first_true_index(
        pc.equal(punctuation_counts, 0),
        pc.greater(punctuation_counts, 1),
        pc.ends_with(words, ","),
        pc.ends_with(words, "."),
    )
    return char_class * ENDINGS + ending_class


def _first_true_index(*conditions: pa.Array) -> np.ndarray:
    return np.select(
        [condition.to_numpy(zero_copy_only=False) for condition in conditions],
        range(len(conditions)),
        len(conditions),
    )


def _detect_loops(tokens: np.ndarray) -> np.ndarray:
    is_loop = np.zeros(len(tokens), dtype=bool)
    for period in range(1, LOOP_PERIOD + 1):
        is_repeat = tokens[period:] == tokens[:-period]
        is_sustained = is_repeat[LOOP_WORDS:].copy()
        for offset in range(LOOP_WORDS):
            is_sustained &= is_repeat[offset : offset + len(is_sustained)]
        is_loop[period + LOOP_WORDS :] |= is_sustained
    return is_loop


def _find_repeated_words(tokens: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the indices of the repeats in runs of at least ``MIN_REPEAT_WORDS`` repeated words ("a a b b c c").

    ``text_indices`` maps each token to its text.
    """
    repeat_indices = np.flatnonzero(~changes(tokens))
    gaps = np.diff(repeat_indices, prepend=-1)
    run_ids = np.cumsum((gaps > 2) | changes(text_indices[repeat_indices]))
    repeated_word_counts = np.bincount(run_ids, gaps > 1)
    return repeat_indices[repeated_word_counts[run_ids] >= MIN_REPEAT_WORDS]
