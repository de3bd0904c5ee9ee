"""Fast exact token ids of whole texts, by remembering the ids of words."""

from __future__ import annotations

import os
from functools import cache

from tokenizers import Tokenizer, pre_tokenizers

# A worker forgets its words when it knows this many, which bounds its memory.
MOST_WORDS = 600_000
LONGEST_WORD = 64


@cache
def tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@cache
def word_ids(path: str) -> WordIds:
    """One table for each tokenizer and Python process, so that tasks share the words met."""
    return WordIds(path)


class WordIds(dict):
    """Ids, as little-endian unsigned 32-bit bytes, of words between white space.

    For tokenizers that drop white space and never join text across it, the
    ids of a text are those of its words in order. A word of letters that the
    tokenizer takes as they are, byte for byte, goes straight to its merges,
    which costs a third of a full encoding.
    """

    def __init__(self, path: str):
        super().__init__()
        found = tokenizer(path)
        self.encode, self.merge = found.encode, found.model.tokenize
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        small = [c for c in map(chr, range(0x250)) if f"a{c}".isalpha() and f"a{c}".islower()]
        self.shown = {ord(c): as_bytes(c)[0][0] for c in small}
        self.letters = frozenset(c for c in small if self._merged(f"a{c}a") == self._encoded(f"a{c}a"))

    def _encoded(self, word: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.encode(word, add_special_tokens=False).ids])

    def _merged(self, word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.merge(word if word.isascii() else word.translate(self.shown))])

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > 1 and word[-1:] in b".,;:!?" and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]  # a mark after a letter or digit is a token of its own
        else:
            text = word.decode()
            ids = self._merged(text) if self.letters.issuperset(text) else self._encoded(text)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, data: bytes) -> bytes:
        # Lower-casing first makes more words alike. It must not create a special
        # token's string, nor a letter that composes with a following accent.
        if not (b"<|" in data or b"\xcc" in data or b"\xcd" in data):
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))
