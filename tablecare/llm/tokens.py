"""Token ids of whole texts by a word-level BPE vocabulary file.

A word-level tokenizer drops white space and never joins across it, so a text's ids are
those of its words one after another. Words recur, so each is encoded once per worker and
then looked up. Other vocabularies are told by a probe, and encode each text as a whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

#: Letters A-Z, a-z and those of Latin-1, then ASCII punctuation that no rule of the tokenizer treats apart.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
#: Text on which encoding by words and as a whole agree for a word-level vocabulary in lower case only.
_PROBE = " One two,  THREE\n\tÜber-naïve (it's) 42nd 它 ÉTÉ... x\u00a0y "
_loaded: dict[str, "WordEncoder"] = {}


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level BPE writes each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Table(dict):
    """A table that computes a missing entry, and keeps it while there are fewer than `most`."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) < self._most:
            self[key] = value
        return value


class WordEncoder:
    """Encodes texts to arrays of ids through bounded tables of words.

    `most_words` bounds each of two tables, about 150 bytes an entry: words as they
    stand, and their letters in lower case. What is beyond it is encoded each time, so
    the result never depends on what the tables hold.
    """

    def __init__(self, path: str, most_words: int = 150_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        small = self._tokenizer.get_vocab_size() <= 1 << 16
        self._code, self._type = ("H", np.uint16) if small else ("I", np.uint32)
        self._words = _Table(self._word, most_words)
        self._parts = _Table(self._part, most_words)
        self._by_words = True
        self._by_words = np.array_equal(self(_PROBE.encode(), 0)[:-1], self._tokenizer.encode(_PROBE, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        """The ids of letters alone or punctuation alone, in lower case."""
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self._letters)
        return array(self._code, [token.id for token in self._model.tokenize(part)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if word.isalpha():
            return self._parts[text.lower()]
        if plain := _PLAIN.fullmatch(text):
            letters, marks = plain.groups()
            return self._parts[letters.lower()] + (self._parts[marks] if marks else b"")
        return array(self._code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: bytes, end_id: int) -> np.ndarray:
        """The ids of one UTF-8 text, then `end_id`."""
        if not self._by_words:
            return np.array([*self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, end_id], self._type)
        ids = b"".join(map(self._words.__getitem__, text.split()))
        return np.frombuffer(ids + array(self._code, [end_id]).tobytes(), self._type)


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]
