"""Exact token counts of whole texts, also of documents too long to encode at once.

A text is cut into units, white space and the word after it. Each is encoded
alone, since byte-level tokenizers cut there whatever stands before, and its
count is remembered for the texts that follow. A huge document is cut into
units in overlapping chunks, so that only one chunk's units are held at a time.
Neighbouring chunks meet at a place where both have a cut from a mark to white
space; when the overlap has no such place, it is doubled.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlake.llm.encoding import LONGEST_WORD, MOST_WORDS, tokenizer
from eventlake.llm.tables import annotate

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 1 << 8

# Unicode's White_Space characters, which the tokenizers' \s means.
_SPACE = "\\t\\n\\v\\f\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_UNITS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall


class UnitCounts(dict):
    """Tokens of a unit: white space and the word after it."""

    def __init__(self, path: str):
        super().__init__()
        self.encode = tokenizer(path).encode

    def __missing__(self, unit: str) -> int:
        if len(unit) > 2 and unit[-1] in ".,;:!?" and unit[-2].isascii() and unit[-2].isalnum():
            count = self[unit[:-1]] + 1  # a mark after a letter or digit is a token of its own
        else:
            count = len(self.encode(unit, add_special_tokens=False))
        if len(unit) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[unit] = count
        return count

    def of_text(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        total = start = 0
        while start < len(text):
            # start is always a boundary of the whole text
            end, wider = start + chunk, overlap
            while True:
                units = _UNITS(text[start : end + wider])
                if end + wider >= len(text):
                    return total + sum(map(self.__getitem__, units))
                splice = _splice(units, start, text, end, end + wider)
                if splice:
                    break
                wider *= 2
            kept, start = splice
            total += sum(map(self.__getitem__, units[:kept]))
        return total


def _splice(units: list[str], start: int, text: str, low: int, high: int) -> tuple[int, int] | None:
    """How many of a chunk's units to keep, and where the next chunk's count takes over, between ``low`` and ``high``."""
    at, later = low, set()
    for unit in _UNITS(text[low:high])[:-1]:
        at += len(unit)
        later.add(at)
    at, found = high - len(units[-1]), None  # the last unit may be cut short
    for n in range(len(units) - 1, 0, -1):
        if at <= low:
            break
        if at in later and not text[at - 1].isspace() and text[at].isspace():
            found = n, at
        at -= len(units[n - 1])
    return found


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Every row's columns ``keep`` (all) with ``n_bytes`` and ``n_tokens`` of its text.

    Begin, end and other added tokens don't count; special tokens' strings in a
    text count as the tokenizer takes them. Null and empty texts have none.
    Repeated rows and nulls stay, a column with the name of an added one gives
    way, an empty table gives no rows.
    """

    def start() -> Callable[[list[bytes]], dict[str, list]]:
        counts = UnitCounts(tokenizer_file)
        return lambda texts: {"n_bytes": list(map(len, texts)), "n_tokens": [counts.of_text(t.decode()) for t in texts]}

    return annotate(docs, "n_bytes long, n_tokens long", start, keep or docs.columns, text)
