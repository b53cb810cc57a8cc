"""Token ids of whole texts, as fast as a word cache allows.

Most of a tokenizer's time goes into words it has seen before. Where a tokenizer drops white space
and never joins what white space parts, a text's ids are those of its words one after another, so
each distinct word is encoded once and looked up from then on.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Letters whose lower case and composed form do not depend on what stands around them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c != ord("'"))
_PROBE = "The cat's CAFÉ,  naïve\tlines:\n\n3x $$$ Œuvre --- don't é <|endoftext|> x"
CACHED_WORDS = 800_000

# How byte-level vocabularies write bytes: printable Latin-1 characters as themselves, the others
# as the characters from 256 on.
_SELF = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = dict(zip((b for b in range(256) if b not in _SELF), range(256, 512)))


class _Places(dict):
    """The place of each word among the words of one encoder, which takes in those it has not seen."""

    def __init__(self, add: Callable[[bytes], None]):
        self.add = add

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.add(word)
        return place


class WordEncoder:
    """Encodes texts with one tokenizer file; keeps at most ``CACHED_WORDS`` words at a time."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[str, bytes] = {}  # ids as unsigned 32-bit numbers
        self.clear()
        self.by_word = self._ids(_PROBE) == b"".join(map(self._word, _PROBE.encode().split()))

    def clear(self) -> None:
        self.words = _Places(self._add)
        self.ids, self.starts = array("I"), array("q", [0])

    def _add(self, word: bytes) -> None:
        letters = word.rstrip(_MARKS)
        if letters.isalpha() and len(word) <= 100:  # only ASCII letters, as most words are
            self.ids.frombytes(self._piece(letters.lower().decode()))
            if len(letters) < len(word):
                self.ids.frombytes(self._piece(word[len(letters) :].decode()))
        else:
            self.ids.frombytes(self._word(word))
        self.starts.append(len(self.ids))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= CACHED_WORDS:
                self.pieces.clear()
            mapped = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
            found = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()
        return found

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = _PLAIN.fullmatch(text)
        if not plain or len(text) > 100:
            return self._ids(text)
        letters, marks = plain.groups()
        return self._piece(letters.lower()) + self._piece(marks) if marks else self._piece(letters.lower())

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text as unsigned 32-bit numbers; NULL counts as empty."""
        if not text:
            return np.empty(0, np.uint32)
        if not self.by_word:
            return np.frombuffer(self._ids(text), np.uint32)
        words = text.encode("utf-8", "replace").split()
        if len(self.words) > CACHED_WORDS:
            self.clear()
        at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        starts = np.frombuffer(self.starts, np.int64)
        first = starts[at]
        lengths = starts[at + 1] - first
        before = np.cumsum(lengths) - lengths
        return np.frombuffer(self.ids, np.uint32)[np.repeat(first - before, lengths) + np.arange(int(lengths.sum()))]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file in a Python process."""
    return WordEncoder(path)
