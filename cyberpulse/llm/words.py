"""Fast token ids for lower-casing word tokenizers.

Such a tokenizer drops white space, so the text between two blanks always
gives the same ids.  Natural text repeats most of those chunks, and keeping
their ids avoids most of the encoding work.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

# Characters for which chunk-wise encoding is the same as whole-text encoding:
# composed Latin letters, ASCII and Latin punctuation, tab and line ends.
PLAIN = re.compile("[\t\n\r -~¡-įı-ɏ]*")
CHUNKS_KEPT = 700_000


class _Forms(dict):
    """How the tokenizer's byte-level step spells each character of a word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = form = self.split(chr(code))[0][0]
        return form


class _Chunks(dict):
    """Little-endian 32-bit ids of each chunk; starts afresh when full."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.encode = tokenizer.model.tokenize
        self.forms = _Forms(tokenizer)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CHUNKS_KEPT:
            self.clear()
        if chunk.isalpha():
            ids = self.piece(chunk.translate(self.forms))
        elif chunk[:-1].isalpha():  # a word with one mark after it
            word = chunk[:-1]
            ids = self[word] + self[chunk[-1]]
        else:
            ids = b"".join([self.piece(piece) for piece, _ in self.split(chunk)])
        self[chunk] = ids
        return ids

    def piece(self, text: str) -> bytes:
        return array("I", [token.id for token in self.encode(text)]).tobytes()


class WordTokenizer:
    """Token ids of whole texts, equal to the tokenizer's own ``encode``
    without added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.chunks = _Chunks(self.tokenizer)

    def ids(self, text: str) -> np.ndarray:
        if "<|" in text or not PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, text.lower().split())), dtype="<u4")


@functools.lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition's JSON text, built once per process."""
    return WordTokenizer(definition)
