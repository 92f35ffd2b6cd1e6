"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word there is exactly one token that can come last in its
encoding. The token is found among the vocabulary entries that end there (an
automaton over the vocabulary lists them) by testing whether it may stand after
the last token of the prefix before it. Following those choices back from the end of
the word gives the same ids as merging pairs in rank order.

Texts are cut at white space; each distinct word is encoded once per worker and
kept in a cache of bounded size.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.batches import in_small_batches

DEFAULT_VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
# Stands for the word end as one character; never part of a byte-level word.
_END = "\n"
# Unicode white space; the separators \x1c to \x1f, which str.split() also takes,
# are ordinary characters to the tokenizer.
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# How the tokenizer cuts a lower-case word into pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Byte-level tokenizers write bytes that do not print as the characters from 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}
# Distinct words remembered per worker, about 200 bytes each, and their parts.
CACHE_WORDS = 500_000
CACHE_PARTS = 50_000
# More parts where encoding them anew costs more.
SLOW_CACHE_PARTS = 400_000
CACHE_PAIRS = 1_000_000


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Remembered(dict):
    """A dictionary that makes a missing value, or takes it from its predecessor."""

    def __init__(self, make: Callable[[str], bytes], start: dict[str, bytes], older: Mapping[str, bytes]):
        super().__init__(start)
        self._make, self._older = make, older

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._older.get(key) or self._make(key)
        return value


class WordCache:
    """Encodes texts word by word with a tokenizer's own cut into pieces.

    Each distinct word is looked at once while it is remembered. Words that differ in
    capitals or closing marks only share their parts, whose pieces go to
    ``encode_piece``. After ``size`` new words, those that did not come up
    again since the last time are forgotten.
    """

    def __init__(self, own: Tokenizer, encode_piece: Callable[[str], bytes], size: int = CACHE_WORDS, parts: int = CACHE_PARTS):
        self._own = own
        self._size = size
        special = {t.content: i for i, t in own.get_added_tokens_decoder().items()}
        self._special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self._split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self._known = Remembered(self._encode_word, self._special, {})
        self._encode_part = functools.lru_cache(parts)(lambda part: b"".join(map(encode_piece, self._cut(part))))

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, as little-endian 32-bit numbers."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            if len(self._known) > self._size:
                # A plain copy, which does not hold on to its own predecessor.
                self._known = Remembered(self._encode_word, self._special, dict(self._known))
            yield b"".join(map(self._known.__getitem__, self._words(text)))

    def forget(self) -> None:
        """Frees the memory of all words, for what the worker does next."""
        self._known = Remembered(self._encode_word, self._special, {})
        self._encode_part.cache_clear()

    def _words(self, text: str | None) -> list[str]:
        """The text between white space, with special tokens as words of their own."""
        if not text:
            return []
        if any(mark in text for mark in self._special):
            parts = self._split_special.split(text)
            return [w for p in parts for w in ([p] if p in self._special else self._words(p))]
        return [w for w in _SPACE.split(text) if w] if any(c in text for c in _SEPARATORS) else text.split()

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():
            return self._encode_part(word.lower() if word.isascii() else word)
        stem = word.rstrip(string.punctuation)
        if not stem[-1:].lower()[-1:].isalnum():
            stem = word  # the marks may belong to a piece with what comes before them
        part = self._encode_part(stem.lower() if stem.isascii() else stem)
        return part if stem is word else part + self._encode_part(word[len(stem) :])

    def _cut(self, part: str) -> list[str]:
        """The byte-level pieces of a text without white space."""
        # Printable ASCII stands for itself, and letters are one piece.
        if part.isascii() and part.isprintable():
            return [part.lower()] if part.isalpha() else _PIECES.findall(part.lower())
        lower = unicodedata.normalize("NFC", part).lower()
        # Only a capital sigma becomes lower case by its place.
        if lower.isalpha() and "Σ" not in part:
            return [lower.encode().decode("latin-1").translate(_BYTE_SYMBOLS)]
        return [p for p, _ in self._own.pre_tokenizer.pre_tokenize_str(self._own.normalizer.normalize_str(part))]


class WordEncoder:
    """Encodes words and texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.strings = {i: s for s, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self._merge: dict[tuple[int, int], tuple[int, int]] = {}
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self._merge[pair] = (rank, token)
            self._made[token] = (rank, *pair)
        self._pairs: dict[tuple[int, int], bool] = {}
        words = WordCache(Tokenizer.from_file(path), self.encode_piece, parts=SLOW_CACHE_PARTS)
        self.encode, self.encode_all = words.encode, words.encode_all
        self._automaton = ahocorasick.Automaton()
        for text, token in vocab.items():
            if self._forms(token):
                text = text.removesuffix(WORD_END) + _END if text.endswith(WORD_END) else text
                self._automaton.add_word(text, (token, len(text)))
        self._automaton.make_automaton()

    def _forms(self, token: int) -> bool:
        """Whether merging in rank order makes the token out of its own bytes."""
        if token not in self._made:
            return True
        rank, left, right = self._made[token]
        return self._stays_apart(left, right, rank)

    def _stays_apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge with a rank under ``before`` joins the two tokens.

        Goes back through the merges that made both, the latest first. The
        symbols at the border that a merge used up existed until its rank, so a
        merge across the border must not have come earlier.
        """
        strict = True  # equal ranks merge from left to right
        while True:
            found = self._merge.get((left, right))
            if found and (found[0] < before or not strict and found[0] == before):
                return False
            made_left, made_right = self._made.get(left), self._made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                before, _, left = made_left
                strict = True
            elif made_right:
                before, right, _ = made_right
                strict = False
            else:
                return True

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` in an encoding."""
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= CACHE_PAIRS:
                self._pairs.clear()
            known = self._pairs[left, right] = self._stays_apart(left, right, len(self._merge))
        return known

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one byte-level piece, from its last tokens per prefix."""
        n = len(piece) + 1
        last, came_from = [-1] * (n + 1), [0] * (n + 1)
        for end, (token, length) in self._automaton.iter(piece + _END):
            end += 1
            if last[end] < 0:
                start = end - length
                if not start or self.may_follow(last[start], token):
                    last[end], came_from[end] = token, start
        ids = []
        while n:
            ids.append(last[n])
            n = came_from[n]
        ids.reverse()
        return array("I", ids).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of the ids: token strings, word ends included, joined by blanks."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def library_encoder(path: str) -> WordCache:
    """The tokenizers library's merges behind the same word cache: faster on rare words."""
    own = Tokenizer.from_file(path)
    merge = own.model.tokenize
    return WordCache(own, lambda piece: array("I", [token.id for token in merge(piece)]).tobytes())


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once per process."""
    return WordEncoder(path)


def encode_ids(text: Column | str, path: str | None = None) -> Column:
    """Token ids of a text column as binary, little-endian unsigned 32-bit numbers.

    NULL and empty texts give an empty value; the whole text is encoded whatever
    its length. ``path`` names the vocabulary file on the executors.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(vocabulary_path(path))
        for texts in batches:
            yield pd.Series(list(own.encode_all(texts.tolist())), dtype=object)

    return ids(text)


def decode_ids(ids: Column | str, path: str | None = None) -> Column:
    """The text that a binary column of token ids stands for; NULL gives ''."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(vocabulary_path(path))
        for values in batches:
            yield pd.Series([own.decode(v) if v else "" for v in values], dtype=object)

    return text(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Each document's ``doc_id``, token ``ids`` and the text ``decoded`` from them.

    One output row per input row: repeated rows and repeated or NULL ids are
    kept, an empty table gives an empty result, and other columns are ignored.
    """
    encoded = in_small_batches(docs).select("doc_id", encode_ids("text", path).alias("ids"))
    return encoded.select("doc_id", "ids", decode_ids("ids", path).alias("decoded"))
