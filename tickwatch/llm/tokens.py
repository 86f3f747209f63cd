"""Token ids of whole texts by a given tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
LEARN_WORDS = 5_000
# ASCII marks, and the Latin letters of two bytes that stay one letter in lower case.
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_ACCENTED = frozenset(chr(c).encode() for c in range(0xC0, 0x100) if chr(c).isalpha())


def tokenizer_file(folder: str | None = None) -> Path:
    """The word-piece tokenizer in the given folder, or else in the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class _Places(dict):
    """Numbers words as they are first asked for, and lists those that are new.

    Marks at the end of a word, behind a letter, are tokens of their own, so such a word is
    listed as its place and the places of its two parts.
    """

    def __init__(self):
        self.whole: list[bytes] = []
        self.parted: list[tuple[int, int, int]] = []

    def __missing__(self, word: bytes) -> int:
        stem = word.rstrip(_MARKS)
        # special tokens, which end in marks, stay whole
        if len(stem) < len(word) and (stem[-1:].isalpha() or stem[-2:] in _ACCENTED) and b"<|" not in word:
            parts = self[stem], self[word[len(stem):]]
            self[word] = place = len(self)
            self.parted.append((place, *parts))
        else:
            self.whole.append(word)
            self[word] = place = len(self)
        return place


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (sizes[0] numbers), then the same from first[1] on, and so forth."""
    ends = np.cumsum(sizes)
    return np.repeat(first - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


class WordTokens:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that ignore case and split at white space before merging, as the word
    tokenizer does: the ids of a text are then those of its words in order.  At most `remember`
    words are kept.
    """

    def __init__(self, definition: str, remember: int = 800_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.remember = remember
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that end a word
        self.closing[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.first = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encoded(self, words: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has."""
        if letters:  # as one text, which takes half the time; the tokens tell where words end
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            sizes = np.diff(np.flatnonzero(self.closing[ids]), prepend=-1)
            if len(sizes) == len(words):  # else some letter is written as a letter and a mark
                return ids, sizes
        each = [word.ids for word in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(each), dtype=np.uint32), np.fromiter(map(len, each), dtype=np.int64)

    def _learn(self) -> None:
        """Adds the ids of the words that are new."""
        places, known = self.places, len(self.sizes)
        self.first, self.sizes = (np.append(x, np.zeros(len(places) - known, dtype=np.int64)) for x in (self.first, self.sizes))
        ids, total = [self.ids], len(self.ids)
        parted = np.array(places.parted, dtype=np.int64).reshape(-1, 3)
        whole = np.setdiff1d(np.arange(known, len(places)), parted[:, 0], assume_unique=True)
        words = [w.decode() for w in places.whole]
        letters = np.fromiter(map(str.isalpha, words), dtype=bool, count=len(words))
        for kind in (True, False):
            rows = np.flatnonzero(letters == kind)
            # in portions, as an encoded word takes far more room than its ids
            for a in range(0, len(rows), LEARN_WORDS):
                own = rows[a:a + LEARN_WORDS]
                found, sizes = self._encoded([words[i] for i in own.tolist()], kind)
                self.first[whole[own]] = total + np.cumsum(sizes) - sizes
                self.sizes[whole[own]] = sizes
                ids.append(found)
                total += len(found)
        self.ids = np.concatenate(ids)
        if len(parted):
            parts = parted[:, 1:]
            self.sizes[parted[:, 0]] = sizes = self.sizes[parts].sum(axis=1)
            self.first[parted[:, 0]] = total + np.cumsum(sizes) - sizes
            self.ids = np.append(self.ids, self.ids[_ranges(self.first[parts].ravel(), self.sizes[parts].ravel())])
        places.whole.clear()
        places.parted.clear()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin, with the total at the end."""
        if len(self.places) > self.remember:
            self._forget()
        # special tokens are written in lower case and must not be made of other letters
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        if len(self.places) > len(self.sizes):
            self._learn()
        sizes = self.sizes[at]
        bounds = np.cumsum([0] + [len(w) for w in words])
        return self.ids[_ranges(self.first[at], sizes)], np.append(0, np.cumsum(sizes))[bounds]


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """The encoder of this process: tasks that follow each other in a worker share the words it knows."""
    return WordTokens(definition)
