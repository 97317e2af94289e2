"""Exact token ids and counts of whole texts, encoding each distinct word only once.

Tokenizers split a text before they merge, so a word that follows a single space gets the same tokens
wherever it stands.  Natural text repeats its words, so the encoders keep what a word gave and join
the parts.  In a run of white space the split depends on the whole run, so texts that have runs are cut
only in front of them.  Words are kept up to a number of entries; then the store starts afresh, which
costs time but changes no result.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

KEPT_WORDS = 1_000_000

#: The characters that byte-level vocabularies write for the bytes 0 to 255: printable ones stand for themselves.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = itertools.count(0x100)
BYTE_CHARS = {b: b if b in _PRINTABLE else next(_OTHERS) for b in range(0x100)}


class _Words(dict):
    """Ids of each word behind a space, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.normalizer = tokenizer, tokenizer.normalizer
        probe = self.normalizer.normalize_str(" a") if self.normalizer else " a"
        self.before = tokenizer.pre_tokenizer.pre_tokenize_str(probe)[0][0].removesuffix("a")
        self.marks = {mark: self.whole(mark) for mark in ".,"}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word and max(word) <= "\xff" and (word.isalpha() or word[-1] in self.marks and word[:-1].isalpha()):
            ids = self._letters(word) if word.isalpha() else self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.whole(f" {word}")
        self[word] = ids
        return ids

    def _letters(self, word: str) -> bytes:
        """Latin-1 letters are one piece of the split, so the merges alone decide."""
        piece = self.normalizer.normalize_str(word) if self.normalizer else word
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(self.before + piece)]).tobytes()


class WordEncoder:
    """Little-endian unsigned 32-bit ids, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    For BPE tokenizers whose split never joins a letter to the space after it, nor to a full stop or
    comma beside it.  Texts that are null are empty and have no ids.
    """

    #: A space that belongs to a run of white space, whose split depends on the whole run.
    RUN = re.compile(r" (?=\s)|\s \Z")
    CUT = re.compile(r"(?<=\S) ")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        self.words = _Words(Tokenizer.from_file(path))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        out, ids = [], self.words.__getitem__
        for text in texts:
            first, *words = self.CUT.split(text) if self.RUN.search(text or "") else (text or "").split(" ")
            out.append(self.words.whole(first) + b"".join(map(ids, words)))
        return out


class PieceCounter:
    """Number of tokens that a sentencepiece BPE model gives a text, without its begin and end.

    ``whole`` holds the vocabulary strings proven, by encoding each alone, to stay one token; they count
    one without merging.  Only other words are merged.  This needs a vocabulary in which no piece goes
    on behind a space, which is checked when the model is loaded.
    """

    SPACE = "▁"

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(self.SPACE in p.lstrip(self.SPACE) for p in pieces):
            raise ValueError(f"{path} has pieces that go on behind a space, so its words can't be counted one by one")
        words = [p[1:] for p in pieces if p[0] == self.SPACE and p.count(self.SPACE) == 1 and len(p) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1), strict=True) if len(ids) == 1}
        self.counts: dict[str, int | None] = dict(self.whole)

    def count(self, texts: list[str | None]) -> list[int]:
        split = [t.split(" ") if t else () for t in texts]
        if len(self.counts) > KEPT_WORDS:
            self.counts = dict(self.whole)
        new = set(itertools.chain.from_iterable(split)) - self.counts.keys()
        tied = {w for w in new if not w or self.SPACE in w}  # runs of spaces merge with each other
        rest = list(new - tied)
        self.counts.update(dict.fromkeys(tied))
        self.counts.update(zip(rest, map(len, self.model.encode(rest, num_threads=1)), strict=True))
        out, number = [], self.counts.__getitem__
        for text, words in zip(texts, split, strict=True):
            try:
                out.append(sum(map(number, words)))
            except TypeError:  # cut only where a space follows anything else
                words = re.split(f"(?<=[^ {self.SPACE}]) ", text)
                out.append(sum(self.counts.get(w) or len(self.model.encode(w, num_threads=1)) or 1 for w in words))  # a last space is a piece
        return out


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker, which keeps it from task to task."""
    return WordEncoder(path)


@functools.lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)
