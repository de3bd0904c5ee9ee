"""Texts to sentencepiece ids and back, for vocabularies built by merging.

Encoding starts from single characters. An agenda holds the adjacent symbols
that join to a piece of the vocabulary, best score first and leftmost among
equals; the top pair is joined, and the pairs this makes with the neighbours
join the agenda, until none is left. Characters without a piece become one
piece for each of their UTF-8 bytes.

No piece reaches from one word into the next, so each different word goes
through the agenda once and is remembered. The new words of every Arrow batch
are checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlake.llm.tables import annotate

SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
# A worker forgets its words when it knows this many, which bounds its memory.
MOST_WORDS = 1_100_000
LONGEST_WORD = 64
SHORT_WORD = 40
NO_PIECE = 1 << 62
ROWS = 500  # decoded at a time


class Pieces(dict):
    """A merge-type vocabulary, and the ids of the words met so far as 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.library = SentencePieceProcessor(model_file=path)
        every = range(self.library.get_piece_size())
        text = [self.library.id_to_piece(i) for i in every]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in every]
        self.ids = {p: i for i, p in enumerate(text) if not special[i]}
        scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        best_first = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = {p: best_first[score] for p, score in scores.items()}
        self.bytes = {i: int(p[3:5], 16) for i, p in enumerate(text) if self.library.is_byte(i)}
        self.of_byte = {b: i for i, b in self.bytes.items()}
        if len(self.of_byte) != 256 or any(not WORD.fullmatch(p) for p in self.ids):
            raise ValueError(f"{path}: needs a piece for every byte, and no piece that reaches into a next word")
        self.surface = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(text)]
        for i, b in self.bytes.items():
            if b < 128:  # a character by itself
                self.surface[i] = bytes([b])
        self.spaced = {i for p, i in self.ids.items() if p[0] == SPACE}
        unknown = self.library.unk_id()
        self.surface[unknown] = self.library.decode([unknown]).encode()
        self.plain = np.array([len(x) > 0 for x in self.surface])
        self.begins_spaced = np.array([i in self.spaced for i in every])
        self.text_of = pa.array(self.surface, pa.binary())
        self.line_break = self.library.encode("\n")
        self.corrected = 0

    def merge(self, word: str) -> list[str]:
        """The symbols of ``word`` when no two neighbours join to a piece any more."""
        rank, symbols, end = self.rank.get, list(word), len(word)
        if end <= SHORT_WORD:  # its agenda is a plain list, the leftmost of the best comes first
            ranks = [rank(word[i : i + 2], NO_PIECE) for i in range(end - 1)]
            while ranks and (best := min(ranks)) < NO_PIECE:
                i = ranks.index(best)
                del ranks[i]
                symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
                if i:
                    ranks[i - 1] = rank(symbols[i - 1] + pair, NO_PIECE)
                if i < len(ranks):
                    ranks[i] = rank(pair + symbols[i + 1], NO_PIECE)
            return symbols
        # A pair's number orders it by score, then by place.
        agenda = [r * end + i for i in range(end - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while agenda:
            score, left = divmod(heappop(agenda), end)
            right = after[left]
            if right == end or not symbols[left] or rank(pair := symbols[left] + symbols[right]) != score:
                continue  # one of the two has been joined to another since
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            before[right] = left
            if right < end and (r := rank(pair + symbols[right])) is not None:
                heappush(agenda, r * end + left)
            if left and (r := rank(symbols[before[left]] + pair)) is not None:
                heappush(agenda, r * end + before[left])
        return [s for s in symbols if s]

    def _ids(self, word: str) -> list[int]:
        ids: list[int] = []
        for symbol in self.merge(word):
            found = self.ids.get(symbol)
            ids += [self.of_byte[b] for b in symbol.encode()] if found is None else [found]
        return ids

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of ``words``; where the library gives other ids, those, and counts it in ``corrected``."""
        # The library puts a space in front. A word that lacks one follows a line break, and is checked after one.
        follows = [word[0] != SPACE for word in words]
        expected = self.library.encode([f"\n{w}" if f else w[1:] or " " for f, w in zip(follows, words)], num_threads=1)
        for word, after_break, theirs in zip(words, follows, expected):
            ours = self._ids(word)
            if after_break:
                theirs = theirs[len(self.line_break) :]
            elif word == SPACE:
                theirs = ours
            if ours != theirs:
                self.corrected += 1
            self[word] = array("i", theirs).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin or end."""
        words = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        different = set().union(*words)
        if len(self) + len(different) > MOST_WORDS:
            self.clear()
        new = [w for w in different if w not in self]
        self._learn(new)
        ids = [np.frombuffer(b"".join(map(self.__getitem__, own)), np.int32) for own in words]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self[word]
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ``ids``, without the space that encoding puts in front."""
        bounds, flat = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten()
        numbers = flat.to_numpy()
        surface = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.text_of.take(flat))
        texts = pa.compute.binary_join(surface, b"").to_pylist()
        odd = np.append(0, np.cumsum(~self.plain[numbers]))[bounds]
        for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            if odd[i] < odd[i + 1]:
                texts[i] = self._decode_bytes(numbers[a:b].tolist())
            elif a < b and self.begins_spaced[numbers[a]]:
                texts[i] = texts[i][1:]
        return pa.array(texts, pa.binary()).cast(pa.string())

    def _decode_bytes(self, ids: list[int]) -> bytes:
        """The same for ids of which some are parts of characters, or have no text."""
        parts, run = [], bytearray()
        for i in ids:
            if i in self.bytes:
                run.append(self.bytes[i])
            else:
                parts += [_characters(run), self.surface[i]]
                run.clear()
        text = b"".join([*parts, _characters(run)])
        first = next((i for i in ids if self.surface[i] or i in self.bytes), None)
        return text[first in self.spaced :]


def _characters(data: bytearray) -> bytes:
    """``data`` with the replacement character for every byte that is in no character."""
    try:
        return data.decode().encode()
    except UnicodeDecodeError as e:
        return bytes(data[: e.start]) + "�".encode() + _characters(data[e.start + 1 :])


@cache
def pieces(path: str) -> Pieces:
    """One vocabulary for each model and Python process, so that tasks share the words met."""
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str, text: str = "text", keep: list[str] | None = None, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids array<int>``, the text's ids without begin or end.

    With ``decode`` also ``decoded``, the text that the ids give back. Null and
    empty texts have no ids, texts of any length are encoded whole, repeated
    rows stay, an empty table gives no rows. Columns of ``docs`` named as the
    added ones give way.
    """

    def start():
        vocabulary = pieces(model)

        def encode(data: list[bytes]) -> dict[str, list]:
            ids = vocabulary.encode([x.decode() for x in data])
            if not decode:
                return {"ids": ids}
            return {"ids": ids, "decoded": vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist()}

        return encode

    return annotate(docs, "ids array<int>" + ", decoded string" * decode, start, docs.columns if keep is None else keep, text)


def decode_ids(rows: DataFrame, model: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the text of the array ``ids`` in ``decoded``; null and no ids give an empty text.

    Byte pieces that form no character give the replacement character. A
    column of ``rows`` named ``decoded`` gives way.
    """
    kept = rows.drop(decoded).withColumn(ids, F.coalesce(ids, F.array().cast("array<int>")))
    at = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                part = batch.slice(first, ROWS)
                columns = [*part.columns, vocabulary.decode(part.column(at))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, decoded])

    return kept.mapInArrow(run, kept.withColumn(decoded, F.lit("")).schema)
