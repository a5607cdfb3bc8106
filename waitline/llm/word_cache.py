"""Cache tokenization per distinct word, since most words in a corpus are repeats."""

import os
import re
import struct
from collections.abc import Callable, Hashable, Iterable
from itertools import product
from pathlib import Path
from typing import Any

import numpy as np
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_SINGLE_NEWLINE = re.compile(r"\n(?<=\S\n)(?=\S)")
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_TRAILING_PUNCTUATION = ".,;:!?"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PROBE_TEXT = "It's one, of the 12 tests.\nOf a  kind?! \n\n in New York: a café, so; "


class BoundedCache(dict):
    """Memoize a function for short keys, with cache hits as fast as a plain dict lookup.

    When full, it evicts the newest quarter of its entries: frequent keys tend to appear early, while
    recently added ones are mostly rare.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= 64:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value


class CachedEncoder:
    """Produce the same token ids as ``encode`` on the full text, but call it only for uncached words.

    Text is split at each single space or newline between non-whitespace characters. A word keeps
    its leading space, and punctuation after its last letter is encoded separately. If a probe text
    shows that the tokenizer's tokens span these boundaries, texts are encoded whole instead.
    """

    def __init__(self, encode: Callable[[str], list[int]], capacity: int = 600_000):
        self._encode = encode
        self._opening = BoundedCache(self._packed, capacity // 8)
        self._following = BoundedCache(self._after_space, capacity)
        self._may_cut = self._by_words(_PROBE_TEXT) == self._packed(_PROBE_TEXT)

    def __call__(self, text: str) -> np.ndarray:
        return np.frombuffer(
            self._by_words(text) if self._may_cut else self._packed(text),
            TOKEN_ID_DTYPE,
        )

    def _packed(self, text: str) -> bytes:
        ids = self._encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _after_space(self, word: str) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION)
        if stem and stem != word and stem[-1] in _LATIN_LETTERS:
            return self._following[stem] + self._opening[word[len(stem) :]]
        return self._packed(f" {word}")

    def _by_words(self, text: str) -> bytes:
        return self._opening["\n"].join(map(self._line, _SINGLE_NEWLINE.split(text)))

    def _line(self, line: str) -> bytes:
        words = line.split()
        if not words or " ".join(words) != line:
            words = _SINGLE_SPACE.split(line)
        return self._opening[words[0]] + b"".join(
            map(self._following.__getitem__, words[1:])
        )


def build_cached_encoder(tokenizer_json: str) -> CachedEncoder:
    """Build an encoder that matches the ``tokenizers`` library, with truncation and padding disabled.

    Plain Latin words take a fast path directly to the tokenizer's model.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_use_fast_path, translation_table = build_latin_fast_path(
        tokenizer, added_tokens
    )
    tokenize_word = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        if can_use_fast_path(text):
            return [
                token.id for token in tokenize_word(text.translate(translation_table))
            ]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return CachedEncoder(encode)


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Apply the tokenizer's normalizer and pre-tokenizer, returning the words its model would receive."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = normalizer.normalize_str(text) if normalizer else text
    return (
        [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        if pre_tokenizer
        else [text]
    )


def build_latin_fast_path(
    tokenizer: Tokenizer, added_tokens: Iterable[str]
) -> tuple[Callable[[str], object], dict[int, str]]:
    """Return a predicate for Latin words (optional leading space) and a translation table emulating :func:`pre_tokenize`.

    The table is derived from the tokenizer's own pipeline. The fast path is enabled only if the
    concatenation of all letter pairs pre-tokenizes to a single word that matches the table's
    output, and no added token is itself a Latin word.
    """
    alphabet = f" {_LATIN_LETTERS}"
    normalized_a = "".join(pre_tokenize(tokenizer, "a"))
    translation_table = {
        ord(letter): "".join(pre_tokenize(tokenizer, f"{letter}a")).removesuffix(
            normalized_a
        )
        for letter in alphabet
    }
    all_pairs = "".join(map("".join, product(_LATIN_LETTERS, repeat=2)))
    is_table_valid = all(
        pre_tokenize(tokenizer, word) == [word.translate(translation_table)]
        for word in (all_pairs, f" {all_pairs}")
    )
    no_token_conflicts = all(
        set(token).difference(alphabet, *translation_table.values())
        for token in added_tokens
    )
    return (
        re.compile(
            f" ?[{_LATIN_LETTERS}]+"
            if is_table_valid and no_token_conflicts
            else "(?!)"
        ).fullmatch,
        translation_table,
    )


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return Path(tokenizer_dir) / file_name
