"""Token ids of whole texts by a tokenizer file, with repeated words encoded once.

The tokenizers this serves start a new piece at every space that stands before a
visible character, so a text can be cut there and each part encoded alone with
the same ids. Parts repeat often; each worker keeps those it has seen.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

#: A space that is not directly followed by a visible character.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r" (?=\S)")


def split_parts(text: str) -> list[str]:
    """Cut at the spaces before visible characters; the spaces themselves are left out."""
    if _LOOSE_SPACE.search(text):
        return _BEFORE_WORD.split(text)
    return text.split(" ")


def without_marks(part: str) -> tuple[str, str]:
    """A word and the punctuation after it, which every tokenizer here takes for a piece of its own."""
    word = part.rstrip(string.punctuation)
    return (word, part[len(word):]) if word and word[-1].isalpha() else (part, "")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {byte: chr(byte) for byte in own} | {byte: chr(256 + at) for at, byte in enumerate(others)}


class Recent(dict):
    """Values of the words met lately, computed when a word is looked up for the first time.

    Between texts, :meth:`trim` sets a full dictionary aside. Words that come up again are
    taken back from there; the others go when the next one is full.
    """

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self._compute = compute
        self._most = most
        self._aside: dict = {}

    def __missing__(self, word):
        value = self._aside.get(word)
        if value is None:
            value = self._compute(word)
        if len(word) <= 64:  # long words hardly repeat
            self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > self._most:
            self._aside = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts to the bytes of little-endian unsigned 32-bit (or 16-bit) ids.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``. A
    text that contains a special token's string goes to the library as a whole.
    """

    def __init__(self, path: str, width: int = 4, most_parts: int = 700_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._code = "HI"[width == 4]
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        self._letters = _byte_letters()
        small = string.ascii_lowercase
        self._keeps_small = not self._normalizer or self._normalizer.normalize_str(small) == small
        #: What a word's piece starts with when a space stands before the word.
        self._before = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[-1][0][:-1]
        self._parts = Recent(self._part, most_parts)
        self._marks = Recent(self.by_library, most_parts)

    def by_library(self, text: str) -> bytes:
        return self._bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self._code, ids).tobytes()

    def _part(self, part: str) -> bytes:
        """The ids of a space and a part. A word of letters is one piece and goes straight to the merges."""
        if part.isalpha():
            if self._keeps_small and part.isascii() and part.islower():
                return self._merged(part)  # already normal, and each letter stands for its own byte
            plain = self._normalizer.normalize_str(part) if self._normalizer else part
            if plain.isalpha():
                return self._merged(plain.encode().decode("latin-1").translate(self._letters))
            return self.by_library(" " + part)
        word, marks = without_marks(part)
        if marks and (word.isascii() or self._ends_in_letter(word)):
            return self._parts[word] + self._marks[marks]
        return self.by_library(" " + part)

    def _ends_in_letter(self, word: str) -> bool:
        """False if normalising leaves a mark at the word's end, which then belongs to the punctuation."""
        return not self._normalizer or self._normalizer.normalize_str(word)[-1:].isalpha()

    def _merged(self, letters: str) -> bytes:
        return self._bytes([token.id for token in self._model.tokenize(self._before + letters)])

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text; a null text counts as empty."""
        if not text:
            return b""
        if any(special in text for special in self._special):
            return self.by_library(text)
        self._parts.trim()
        self._marks.trim()
        first, *rest = split_parts(text)
        return (self.by_library(first) if first else b"") + b"".join(map(self._parts.__getitem__, rest))


@lru_cache(maxsize=2)
def shared_encoder(path: str, width: int = 4) -> TextEncoder:
    """The encoder of this worker process, which keeps its words from one task to the next."""
    return TextEncoder(path, width)
