"""Licence notices in documents, found by patience alignment with known texts.

Words that are unique both in a stretch of the document and in the template
anchor the alignment: the longest increasing run of them is kept, and the gaps
between its anchors are aligned in the same way. The share of the template's
words that align is its coverage. Numbers and other words that tell a licence
from its relatives must align whatever the coverage, and no others may stand
between the aligned words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from eventlake.llm.contamination import words_of
from eventlake.llm.license_texts import NOTICES, TELLING
from eventlake.llm.tables import annotate

Pair = tuple[int, int]
DIGITS = frozenset(b"0123456789")


def _increasing(pairs: list[Pair]) -> list[Pair]:
    """The longest run of ``pairs``, sorted by the first place, that also rises in the second."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        tails[at:], ends[at:] = [b, *tails[at + 1 :]], [n, *ends[at + 1 :]]
        before.append(ends[at - 1] if at else -1)
    out, n = [], ends[-1] if ends else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def align(a: Sequence[bytes], b: Sequence[bytes]) -> list[Pair]:
    """Places of equal words in ``a`` and ``b``, rising in both."""
    out: list[Pair] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, j, k, m = gaps.pop()
        while i < j and k < m and a[i] == b[k]:
            out.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            out.append((j, m))
        once, seen = Counter(a[i:j]), Counter(b[k:m])
        place = {b[y]: y for y in range(k, m) if seen[b[y]] == 1}
        anchors = _increasing([(x, place[a[x]]) for x in range(i, j) if once[a[x]] == 1 and a[x] in place])
        if anchors:
            out += anchors
            edges = [(i - 1, k - 1), *anchors, (j, m)]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:]) if q > p + 1 and s > r + 1]
    return sorted(out)


class Scanner:
    def __init__(self, notices: Mapping[str, Sequence[str]], min_coverage: float):
        self.templates = [(name, words_of(text.encode())) for name, texts in notices.items() for text in texts]
        self.vocabulary = {w for _, words in self.templates for w in words}
        self.telling = TELLING | {w for w in self.vocabulary if not DIGITS.isdisjoint(w)}
        self.min_coverage = min_coverage

    def matches(self, data: bytes) -> list[dict]:
        """The notices in a text, each with its words' places; of overlapping ones the one with most aligned words."""
        words = words_of(data)
        present = self.vocabulary.intersection(words)
        found = []
        for name, template in self.templates:
            distinct = set(template)
            telling = {n for n, w in enumerate(template) if w in self.telling}
            if len(distinct & present) < self.min_coverage * len(distinct) or any(template[n] not in present for n in telling):
                continue
            counts = Counter(w for w in words if w in distinct)
            # A notice has all but a few of its words, so it has one of the rarest ones that could not all be missing.
            missing = int((1 - self.min_coverage) * len(template)) + 1
            signs = sorted(distinct, key=lambda w: (counts[w], w))[:missing]
            places = {w: [k for k, t in enumerate(template) if t == w] for w in signs}
            reach, done = len(template) + missing, -1
            for at, word in enumerate(words):
                if word not in places or at < done:
                    continue
                # The notice would start at at - k, or a few words around it if it has more or fewer words.
                for k, room in product(places[word], (0, missing)):
                    start = max(0, at - k - room)
                    pairs = align(words[start : max(0, at - k + len(template) + room)], template)
                    if len(pairs) < self.min_coverage * len(template) or not telling <= {t for _, t in pairs}:
                        continue
                    first, end = start + pairs[0][0], start + pairs[-1][0] + 1
                    if end - first <= reach and TELLING.intersection(words[first:end]) <= distinct:
                        found.append((len(pairs), name, len(pairs) / len(template), first, end))
                        done = end
                        break
        out: list[dict] = []
        for _, name, coverage, first, end in sorted(found, key=lambda x: (-x[0], -x[2], x[1:])):
            if all(end <= m["start"] or first >= m["end"] for m in out):
                out.append({"license": name, "coverage": coverage, "start": first, "end": end})
        return sorted(out, key=lambda m: m["start"])


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_coverage: float = 0.85,
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Every row's columns ``keep`` (all) with ``licenses``, the notices in its text in order.

    A notice gives its ``license``, its ``coverage`` and the places of its first
    word and of the word after it. Texts without one, null and empty ones have
    an empty list. Repeated rows and nulls stay, a column with the name of an
    added one gives way, an empty table gives no rows.
    """

    def start() -> Callable[[list[bytes]], dict[str, list]]:
        scanner = Scanner(notices, min_coverage)
        return lambda texts: {"licenses": list(map(scanner.matches, texts))}

    added = "licenses array<struct<license:string,coverage:double,start:long,end:long>>"
    return annotate(docs, added, start, keep or docs.columns, text)
