"""Finding licence texts in documents, also shortened or edited ones.

A generalised suffix automaton holds every stretch of words of the licence texts. A document
is read word by word: the automaton's state is the longest stretch that ends there and occurs
in some licence (the matching statistics). From them come all places where a document and a
licence agree on at least five words. Such matches are chained in the licence's order, and a
chain that covers enough of a licence is a finding.

Documents are read where they lie; only stretches of licence vocabulary reach the automaton.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.llm.licence_texts import LICENCES, NOTICES, PHRASES
from cinelake.llm.rows import bounded_batches
from cinelake.llm.words import coded_words, plain_words

#: Words that a document and a licence have in common without a break in a match.
MATCH = 5
#: Share of a licence that a chain covers to count as that licence.
COVERED = 0.8
#: Words of a document that may lie between two matches of a chain, as where a name is filled in.
GAP = 25

FIELDS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, spans array<struct<label: string, word: bigint, words: bigint, covered: double>>"
)


class SuffixAutomaton:
    """All stretches of words of several texts, each text a list of numbers."""

    def __init__(self, texts: list[list[int]]):
        self.texts = texts
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        for number, text in enumerate(texts):
            state = 0
            for at, word in enumerate(text):
                state = self._extended(state, word)
                ends.extend([] for _ in range(len(self.next) - len(ends)))
                ends[state].append((number, at))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]].extend(ends[state])
        #: (text, position of the last word) of every occurrence of a state's stretches.
        self.ends = ends
        self.ends[0] = []

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the stretches that ``state`` and one more ``word`` make."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = short
            state = self.link[state]
        return short

    def _extended(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[int], least: int = MATCH) -> Iterator[tuple[int, int, int, int]]:
        """(text, start in it, start in ``words``, length) of all common stretches of at
        least ``least`` words that go on in neither direction."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            following = words[at + 1] if at + 1 < len(words) else None
            # Shorter stretches that end here have further occurrences of their own.
            shorter, common, known = state, length, set()
            while common >= least:
                for text, end in self.ends[shorter]:
                    if (text, end) not in known:
                        known.add((text, end))
                        if end + 1 == len(self.texts[text]) or self.texts[text][end + 1] != following:
                            yield text, end + 1 - common, at + 1 - common, common
                shorter = self.link[shorter]
                common = self.length[shorter]


def chained(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(words covered, first word, word after the last) of the best chains of one licence.

    ``matches`` are (start in the licence, start in the document, length). A chain goes
    forward in both; where two of its matches overlap, words count once. Chains don't share
    words of the document.
    """
    matches = sorted(matches, key=lambda m: (m[1], m[0]))
    chains: list[tuple[int, int, int]] = []
    oldest = 0
    longest = max((m[2] for m in matches), default=0)
    for i, (there, here, length) in enumerate(matches):
        while matches[oldest][1] + longest + GAP < here:
            oldest += 1
        best = (length, here)
        for j in range(oldest, i):
            before, start, words = matches[j]
            overlap = max(before + words - there, start + words - here, 0)
            if before < there and start < here and overlap < length and here - start - words <= GAP:
                covered, first, _ = chains[j]
                best = max(best, (covered + length - overlap, first), key=lambda b: (b[0], b[1]))
        chains.append((*best, here + length))
    found: list[tuple[int, int, int]] = []
    last_end: dict[int, tuple[int, int, int]] = {}
    for chain in chains:  # of chains that begin alike, the best one
        last_end[chain[1]] = max(last_end.get(chain[1], chain), chain, key=lambda c: (c[0], -c[2]))
    edges: list[int] = []  # first word and end of each chain taken, in order
    for chain in sorted(last_end.values(), key=lambda c: (-c[0], c[1])):
        at = bisect_right(edges, chain[1])
        if at % 2 == 0 and bisect_left(edges, chain[2]) == at:
            edges[at:at] = chain[1:]
            found.append(chain)
    return found


class Licences:
    """The licence texts and phrases, ready to be looked for."""

    def __init__(self):
        self.codes: dict[bytes, int] = {}
        texts = [*LICENCES.items(), *NOTICES.items()]
        self.labels = [label for label, _ in texts]
        self.automaton = SuffixAutomaton([self._coded(text) for _, text in texts])
        self.phrases = {label: self._coded(phrase) for phrase, label in PHRASES.items()}

    def _coded(self, text: str) -> list[int]:
        return [self.codes.setdefault(word, len(self.codes)) for word in plain_words(text)]

    def named(self, words: np.ndarray) -> dict[str, np.ndarray]:
        """Where each licence phrase begins, by its label."""
        places = {}
        for label, phrase in self.phrases.items():
            starts = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
            for i, word in enumerate(phrase[1:], 1):
                starts = starts[words[starts + i] == word]
            if len(starts):
                places[label] = starts
        return places

    def spans(self, words: np.ndarray) -> list[tuple[str, int, int, float]]:
        """(label, first word, number of words, covered share) of the best chains."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words >= 0, [False]]).astype(np.int8)))
        matches: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= MATCH].tolist():
            for text, there, here, length in self.automaton.matches(words[start:end].tolist()):
                matches.setdefault(text, []).append((there, start + here, length))
        return [
            (self.labels[text], first, end - first, covered / len(self.automaton.texts[text]))
            for text, found in matches.items()
            for covered, first, end in chained(found)
        ]


@lru_cache(maxsize=1)
def licences() -> Licences:
    """Built once in each Python worker."""
    return Licences()


def _scan(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    known = licences()
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            words = coded_words(text.as_buffer().to_pybytes(), known.codes)
            named, spans = known.named(words), known.spans(words)
            places = np.concatenate([[], *named.values()])
            found = sorted(s for s in spans if s[3] >= COVERED)
            rows.append({
                "n_words": len(words), "n_base": len(places),
                "first_word": int(places.min()) if len(places) else None,
                "last_word": int(places.max()) if len(places) else None,
                "base_labels": ",".join(sorted(named)), "labels": ",".join(sorted({*named, *(s[0] for s in found)})),
                "score": max((s[3] for s in spans), default=0.0),
                "spans": [dict(zip(("label", "word", "words", "covered"), s, strict=True)) for s in found],
            })
        span = pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("covered", pa.float64())])
        kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64(), pa.list_(span)]
        columns = [pa.array([row[n] for row in rows], kind) for n, kind in zip(names[1:], kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], names)


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named or quoted in every row of ``docs``.

    ``n_base`` counts the places where a licence is named by a phrase, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0, ``base_labels`` their labels.
    ``spans`` are the licence texts found, with their first word, number of words and the share
    of the licence that they cover; ``labels`` has both kinds. ``score`` is the largest share
    of any licence text that the document covers, also one too small to count.

    A null text counts as an empty one, which has no words and score 0. Repeated rows are
    reported each; columns other than ``key`` and ``text`` are left out.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([texts.schema["key"], *StructType.fromDDL(FIELDS)])
    names = schema.names
    return texts.mapInArrow(lambda batches: _scan(batches, names), schema).withColumnRenamed("key", key)
