"""Encoding of many texts with a ``tokenizers`` vocabulary, one word at a time.

A byte-level vocabulary splits a text before it merges bytes, and a blank
between two words always starts a new piece. So a text's ids are those of its
first word followed by those of each later word with its blank, and a word that
was seen before need not be encoded again. Texts in which a blank stands
between other white space are the exception; they are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache
from typing import Any

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_BLANK_INSIDE_WHITE_SPACE = re.compile(r"\s (?!\S)")
_LONGEST_KEPT_WORD = 64


def default_vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def count(ids: list[int]) -> int:
    return len(ids)


def as_uint16(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}H", *ids)


def as_uint32(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_characters() -> dict[int, str]:
    """The character that a byte-level vocabulary writes for each byte.

    Printable bytes are written as themselves, the others as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


_BYTE_CHARACTERS = byte_characters()
_BLANK = _BYTE_CHARACTERS[32]


class WordEncoder(dict):
    """Maps a word to ``measure(ids)`` of the word with a blank before it.

    ``measure`` gives a number or bytes, which add up over the pieces of a text.
    ``words`` bounds how many words are remembered; beyond it the memory starts
    afresh, so a worker's memory does not grow with the corpus. With
    ``plain_text`` the names of special tokens inside a text are ordinary text.
    """

    def __init__(self, vocabulary: str, measure: Callable[[list[int]], Any], words: int = 300_000,
                 plain_text: bool = False):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_text
        self._model = self._tokenizer.model
        self._measure = measure
        self._words = words
        self._without_blank: dict[str, Any] = {}

    def whole(self, text: str) -> Any:
        return self._measure(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str) -> Any:
        """The measure of a blank and letters, which no vocabulary of this kind splits before merging."""
        written = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return self._measure([token.id for token in self._model.tokenize(_BLANK + written)])

    def _piece(self, text: str) -> Any:
        """The measure of marks, or of a word that starts a line: no blank comes before them."""
        if text not in self._without_blank:
            if len(self._without_blank) >= self._words // 4:
                self._without_blank.clear()
            self._without_blank[text] = self.whole(text)
        return self._without_blank[text]

    def __missing__(self, word: str) -> Any:
        if len(word) > _LONGEST_KEPT_WORD:
            return self.whole(" " + word)
        if word.isalpha():
            found = self._letters(word)
        else:
            # A line break between two words is a piece of its own, as are the marks
            # after a word's letters.
            before, line_break, after = word.partition("\n")
            if before and after and not before[-1].isspace() and not after[0].isspace():
                return self[before] + self._piece(line_break) + self._piece(after)
            letters = word.rstrip(string.punctuation)
            found = self[letters] + self._piece(word[len(letters):]) if letters.isalpha() else self.whole(" " + word)
        if len(self) >= self._words:
            self.clear()
        self[word] = found
        return found

    def parts(self, text: str) -> list[Any]:
        """The measures of the pieces that make up ``text``, in order."""
        if _BLANK_INSIDE_WHITE_SPACE.search(text):
            return [self.whole(text)]
        first, *rest = text.split(" ")
        return [self.whole(first), *map(self.__getitem__, rest)]


@lru_cache(maxsize=1)
def shared_encoder(
    vocabulary: str, measure: Callable[[list[int]], Any], plain_text: bool = False, words: int = 300_000,
) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(vocabulary, measure, words, plain_text)
