"""Very long words, made up for the tests, encode as the public tokenizer library encodes them."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from diamondcast.llm import bpe

LENGTH = 100_000


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.environ["TOKENIZER_DIR"])


def random_word(letters, seed=3):
    return "".join(random.Random(seed).choices(letters, k=LENGTH))


@pytest.mark.parametrize("word", [
    "a" * LENGTH, "ha" * (LENGTH // 2), "the" * (LENGTH // 3), "=" * LENGTH, " " * LENGTH, "é" * LENGTH,
    random_word("abcdefghijklmnopqrstuvwxyz"), random_word("天地人你我他日月水火"), random_word("0123456789"),
    "".join(random.Random(5).choices(["the", "cat", "sat", "on", "mat", "with", "another", "reading"], k=20_000)),
], ids=["vowel", "laughter", "the", "line", "spaces", "accents", "letters", "han", "digits", "unspaced"])
def test_long_words_encode_as_the_library_does(ranks, word):
    codec = bpe.Codec(ranks)
    library = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    packed = codec.encode([word], regex.compile(bpe.PATTERN))
    assert np.frombuffer(packed[0], "<u4").tolist() == library.encode_ordinary(word)
    assert codec.decode(packed) == [word.encode()]


def test_windows_join_to_the_same_tokens(ranks):
    """Words of a few letters, where tokens of several lengths repeat and overlap, in narrow windows."""
    codec = bpe.Codec(ranks)
    chance = random.Random(11)
    words = ["".join(chance.choices(letters, k=chance.randint(20, 300))).encode()
             for letters in ("a", "ab", "ha", "the", "0123456789", "etaoin", "=-", "aé") for _ in range(25)]
    for word, whole in zip(words, codec.codes(words), strict=True):
        assert codec.long_code(word, step=12) == whole
