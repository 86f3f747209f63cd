"""Memory and arithmetic of the steps that run once per word."""

from types import SimpleNamespace

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tickwatch.llm import tokens
from tickwatch.llm.pseudo_likelihood import BATCH, NEIGHBOURS, RATE, WIDTH, Network


def test_new_words_are_encoded_in_portions():
    portions = []

    def encode(words, add_special_tokens):
        portions.append(len(words))
        return [SimpleNamespace(ids=[int(w[1:]), 7]) for w in words]

    encoder = tokens.WordTokens.__new__(tokens.WordTokens)
    encoder.tokenizer, encoder.remember = SimpleNamespace(encode_batch_fast=encode), 1_000_000
    encoder._forget()
    n = 2 * tokens.LEARN_WORDS + 3
    ids, bounds = encoder.encode([" ".join(f"w{i}" for i in range(n)).encode(), b"w5 w5"])
    assert ids[::2].tolist() == [*range(n), 5, 5] and bounds.tolist() == [0, 2 * n, 2 * n + 4]
    assert sum(portions) == n and max(portions) <= tokens.LEARN_WORDS


def test_words_of_letters_are_encoded_together():
    letters = [*"abcdi", "\u0307", *"!$,."]  # the tokens of a made-up tokenizer: each alone, and at the end of a word
    vocabulary = {t: i for i, t in enumerate([*letters, *(c + "</w>" for c in letters)])}
    real = Tokenizer(models.BPE(vocab=vocabulary, merges=[], end_of_word_suffix="</w>"))
    real.normalizer = normalizers.Lowercase()
    real.pre_tokenizer = pre_tokenizers.Split(Regex(r"\p{L}+|[^\s\p{L}]+"), "removed", invert=True)
    calls = []

    def encode(texts, add_special_tokens):
        calls.append(texts)
        return real.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    for texts, encoded in ((["ab ba, cab$$$ ab.", "ba!,. cab"], [["ab ba cab"], [",", "$$$", ".", "!,."]]),
                           (["ab \u0130 \u0130b."], [["ab \u0130 \u0130b"], ["ab", "\u0130", "\u0130b"], ["."]])):
        encoder = tokens.WordTokens(real.to_str())
        encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode)
        ids, bounds = encoder.encode([t.encode() for t in texts])
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [real.encode(t).ids for t in texts]
        assert calls == encoded
        calls.clear()


def test_learning_follows_the_gradient_of_every_word():
    random, classes = np.random.default_rng(1), 256
    table = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    none = np.zeros(0)
    network = Network(none, none, none, np.zeros(classes), table(len(NEIGHBOURS), classes + 1, WIDTH), table(classes, WIDTH), table(classes))
    target = random.integers(0, classes, BATCH // 8)
    around = random.integers(0, 9, (len(target), len(NEIGHBOURS)))  # few words, so that rows repeat
    embed, out, bias = (getattr(network, k).astype(float) for k in ("embed", "out", "bias"))
    steps = [np.zeros_like(x) for x in (embed, out, bias)]
    for word, beside in zip(target, around):
        hidden = np.tanh(sum(embed[i, c] for i, c in enumerate(beside)))
        back, node = np.zeros(WIDTH), word + classes
        while node > 1:
            right, node = node & 1, node >> 1
            error = (1 / (1 + np.exp(-out[node] @ hidden - bias[node])) - right) * RATE / len(target)
            steps[1][node] += error * hidden
            steps[2][node] += error
            back += error * out[node]
        for i, c in enumerate(beside):
            steps[0][i, c] += back * (1 - hidden ** 2)
    network.learn(target, around)
    for before, step, after in zip((embed, out, bias), steps, (network.embed, network.out, network.bias)):
        assert np.allclose(before - step, after, atol=1e-5)
