"""The garbled words in these tests are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from tripmosaic.llm import vocabulary
from tripmosaic.llm.corpus import WHITE_SPACE
from tripmosaic.llm.vocabulary import FIRST_SHAPE, tokenise


def edge_case_words() -> list[str]:
    """Return distinct words covering mixed characters, 1- and 2-byte UTF-8 and near-duplicates of many lengths."""
    words = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product("azQ7.,!\0éЖß漢😀\xa0", repeat=n)
    ]
    chars = [char for char in map(chr, range(0x810)) if char not in WHITE_SPACE]
    words += [
        template.format(char)
        for char in chars
        for template in ("{}", "{}.", "A{}", "{}A", "A{}A", "1{}a,")
    ]
    words += [
        "a" * i + char + "a" * (n - i)
        for n in range(70)
        for i in range(n + 1)
        for char in "ab\0é."
    ]
    return list(dict.fromkeys(words))


@pytest.mark.parametrize("string_type", [pa.string(), pa.large_string()])
def test_each_word_has_unique_token_and_correct_shape_at_any_position(string_type):
    rng = random.Random(0)
    distinct_words = edge_case_words()
    words = distinct_words + rng.sample(distinct_words, len(distinct_words))
    groups = [words[i : i + 7] for i in range(0, len(words), 7)]
    paddings = ["", " ", "\r\n"]
    separators = [*WHITE_SPACE, " \t\n"]
    texts = [
        rng.choice(paddings) + rng.choice(separators).join(group) + rng.choice(paddings)
        for group in groups
    ]
    shapes, tokens, lengths = tokenise(pa.array(["left out", *texts], string_type)[1:])
    assert lengths.tolist() == list(map(len, groups))
    assert (
        shapes.tolist()
        == (FIRST_SHAPE + vocabulary._classify_shapes(pa.array(words))).tolist()
    )
    assert (
        len(set(zip(words, tokens.tolist(), strict=True)))
        == len(set(tokens.tolist()))
        == len(distinct_words)
    )


def test_only_very_long_words_are_hashed_individually(monkeypatch):
    hashed_words = []
    original_digest = vocabulary.xxhash.xxh64_intdigest

    def digest_spy(word):
        hashed_words.append(word)
        return original_digest(word)

    monkeypatch.setattr(vocabulary.xxhash, "xxh64_intdigest", digest_spy)
    tokenise(
        pa.array(
            ["Plain words, internationalisation and Größe.", "слово 漢字 " + "x" * 100]
        )
    )
    assert hashed_words == [b"x" * 100]
