"""The parts of the corpus operators that need no session, against plain versions."""

from __future__ import annotations

import os
from array import array
from itertools import product

import numpy as np
import pytest

from starwright.llm.elias_fano import EliasFano
from starwright.llm.language_id import Lattice
from starwright.llm.packing import piece_lengths, word_encoder
from starwright.llm.simhash_golay import codewords, golay_keys, syndrome
from starwright.llm.weighted_sampling import Sampler


@pytest.mark.parametrize("top", [1, 50, 10**6, 2**63])
def test_sorted_sequence_is_searched_like_an_array(top):
    rng = np.random.default_rng(3)
    for size in (0, 1, 7, 3000):
        values = np.sort(rng.integers(0, top, size, dtype=np.uint64))
        packed = EliasFano.of(values)
        wanted = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64)])
        assert (packed.get(np.arange(size)) == values).all() if size else packed.size == 0
        if size:
            assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()
        assert ((packed.find(wanted) >= 0) == np.isin(wanted, values)).all()


def test_golay_keys_meet_for_all_close_fingerprints():
    rng = np.random.default_rng(5)
    left = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    right = left.copy()
    for _ in range(3):
        right ^= np.uint64(1) << rng.integers(0, 64, len(left), dtype=np.uint64)
    filed, _ = golay_keys(left.view(np.int64))
    _, looked_up = golay_keys(right.view(np.int64))
    assert (filed[:, :, None] == looked_up[:, None, :]).any(axis=(1, 2)).all()


def test_nearest_codeword_is_within_three_bits():
    words = np.random.default_rng(6).integers(0, 1 << 23, 2000)
    high = codewords(words)[:, 0]
    nearest = (high << 11) ^ syndrome(high << 11)
    assert (syndrome(nearest) == 0).all() and (np.bitwise_count(nearest ^ words) <= 3).all()


def test_word_probability_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba"]
    lattice = Lattice(pieces)
    chance = np.random.default_rng(1).random((lattice.size, 2))

    def cuts(word):
        yield from ([word[:n], *rest] for n in range(1, len(word)) for rest in cuts(word[n:]))
        yield [word]

    words = ["a", "abab", "bxa", "aaba"]
    for word, log in zip(words, lattice.log_likelihood(words, chance), strict=True):
        number = lambda piece: pieces.index(piece) if piece in pieces else len(pieces)
        allowed = [c for c in cuts("▁" + word) if all(p in pieces or len(p) == 1 for p in c)]
        expected = sum(np.prod([chance[number(p)] for p in c], axis=0) for c in allowed)
        assert np.allclose(np.exp(log), expected)


def test_samples_collide_as_often_as_weights_overlap():
    rng, sampler, errors = np.random.default_rng(2), Sampler(2048), []
    for _ in range(20):
        terms, weights = rng.integers(1, 2**63, 40, dtype=np.uint64), rng.integers(0, 6, (2, 40))
        a, b = (sampler.sample(terms[w > 0], w[w > 0]) for w in weights)
        errors.append((a == b).mean() - np.minimum(*weights).sum() / np.maximum(*weights).sum())
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_piece_lengths_are_powers_of_two():
    for tokens, longest in product([1, 2, 3, 100, 2047, 2048, 5001], [1, 64, 2048]):
        lengths = piece_lengths(tokens, longest)
        assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= longest for n in lengths)


def test_words_get_the_tokenizer_s_own_ids():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    tokenizer = Tokenizer.from_str(text)
    # Made-up text with marks, accents, control strings and unusual letters.
    samples = ["", "It's o'clock, y'all!!", "CAFÉ\u0301 İst ΣΑΣ ﬁn\t12a\x1cb", "a<|endoftext|>b  \n c_d", "漢字 🙂🙂"]
    for marks_as_text in (False, True):
        encode, tokenizer.encode_special_tokens = word_encoder((text, marks_as_text)), marks_as_text
        for sample in samples:
            assert encode(sample) == array("I", tokenizer.encode(sample, add_special_tokens=False).ids).tobytes(), sample


def test_added_words_keep_their_ids_where_quoted_marks_stay_text():
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.add_tokens([AddedToken("[name]", normalized=False), AddedToken("new york", normalized=True)])
    ids = lambda text: array("I", word_encoder((tokenizer.to_str(), True))(text)).tolist()
    name, city = map(tokenizer.token_to_id, ("[name]", "new york"))
    # Made-up text that quotes a control mark.
    found = ids("a[name]b New York <|endoftext|>")
    assert found.count(name) == found.count(city) == 1
    assert tokenizer.token_to_id("<|endoftext|>") not in found
