"""Licence scan: find licence notices with a suffix automaton.

One automaton holds every run of words that occurs in any notice.  A text
streams through it, which gives for each word the longest run ending there
that some notice contains.  Long runs that follow each other in both the
text and a notice are chained into a span, and a span that covers most of a
notice labels the text.  Short phrases that name a licence by themselves are
part of the same automaton and count wherever they stand in full.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.license_texts import NOTICES, PHRASES
from fleetstream.llm.words import ALPHANUMERIC, Texts, per_pass, word_hash
from fleetstream.sources.tables import table_path


def _split(text: str) -> list[str]:
    texts = Texts(pa.array([text]), lower=True)
    words = texts.words(ALPHANUMERIC)
    return [bytes(texts.data[a:b]).decode() for a, b in zip(words.start, words.end, strict=True)]


@dataclass
class _State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Notices that contain this state's runs, with the places where they end.
    ends: dict[int, set[int]] = field(default_factory=dict)


class SuffixAutomaton:
    """All runs of words in some notices, built word by word."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State(0)]
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(number, set()).add(place + 1)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                for number, places in state.ends.items():
                    self.states[state.link].ends.setdefault(number, set()).update(places)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            return self._fit(last, word)
        states.append(_State(states[last].length + 1, 0))
        new = len(states) - 1
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last >= 0:
            states[new].link = self._fit(last, word)
        return new

    def _fit(self, source: int, word: int) -> int:
        """The state after ``word`` whose longest run is exactly one longer than the source's; split one off if need be."""
        states = self.states
        target = states[source].next[word]
        if states[target].length == states[source].length + 1:
            return target
        states.append(_State(states[source].length + 1, states[target].link, dict(states[target].next), {k: set(v) for k, v in states[target].ends.items()}))
        twin = len(states) - 1
        states[target].link = twin
        while source >= 0 and states[source].next.get(word) == target:
            states[source].next[word] = twin
            source = states[source].link
        return twin

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """Matching statistics: per word, the state and length of the longest known run that ends there."""
        states, state, length = self.states, 0, 0
        for word in words:
            while state and word not in states[state].next:
                state = states[state].link
                length = states[state].length
            if word in states[state].next:
                state, length = states[state].next[word], length + 1
            yield state, length


@dataclass
class Span:
    """Words ``first`` to ``last`` of a text that follow one notice; ``covered`` is the share of the notice's words."""

    label: str
    first: int
    last: int
    covered: float


class LicenseScanner:
    """Scans texts for notices and phrases.

    ``min_run`` is the shortest run that may be chained, ``max_gap`` the most
    words that a text may put between two chained runs, and ``min_covered``
    the share of a notice that a span must cover.
    """

    def __init__(self, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES, min_run: int = 2, max_gap: int = 12, min_covered: float = 0.8):
        self.min_run, self.max_gap, self.min_covered = min_run, max_gap, min_covered
        split = [_split(text) for text in [*phrases, *(text for _, text in notices)]]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.n_phrases = len(phrases)
        vocabulary = sorted({word for words in split for word in words}, key=word_hash)
        self.hashes = np.array([word_hash(word) for word in vocabulary], np.uint64)
        number = {word: i for i, word in enumerate(vocabulary)}
        sequences = [[number[word] for word in words] for words in split]
        self.lengths = [len(words) for words in sequences]
        self.automaton = SuffixAutomaton(sequences)
        self.pairs = np.zeros((len(vocabulary) + 1, len(vocabulary) + 1), bool)
        for words in sequences:
            self.pairs[words[:-1], words[1:]] = True
        #: Per state, the phrases that its runs end with: those of the state it links to, and its own.
        self.phrases: list[list[int]] = [[] for _ in self.automaton.states]
        for phrase in range(self.n_phrases):
            *_, (state, _) = self.automaton.stream(sequences[phrase])
            self.phrases[state].append(phrase)
        for number, state in sorted(enumerate(self.automaton.states), key=lambda x: x[1].length)[1:]:
            self.phrases[number] = self.phrases[number] + self.phrases[state.link]

    def scan(self, column: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[Span]]]:
        """Per text: its number of words, its phrases as (phrase, first word), and its spans."""
        words = Texts(column, lower=True).words(ALPHANUMERIC)
        places, spans = [[] for _ in words.counts], [[] for _ in words.counts]
        for text, runs in self._known_runs(words):
            matches = []
            for start, numbers in runs:
                stats = list(self.automaton.stream(numbers))
                for i, (state, length) in enumerate(stats):
                    places[text] += [(p, start + i + 1 - self.lengths[p]) for p in self.phrases[state] if length >= self.lengths[p]]
                    if length >= self.min_run and (i + 1 == len(stats) or stats[i + 1][1] <= length):
                        matches.append((start + i + 1, length, state))
            spans[text] = self._chain(matches)
        return words.counts, places, spans

    def _known_runs(self, words) -> Iterator[tuple[int, list[tuple[int, list[int]]]]]:
        """Per text, the stretches in which every two neighbours also stand together in some notice.

        No run of two or more words that a notice holds reaches beyond one.
        """
        place = np.searchsorted(self.hashes, words.hashes).clip(max=len(self.hashes) - 1)
        numbers = np.where(self.hashes[place] == words.hashes, place, len(self.hashes))
        known = np.zeros(len(numbers) + 1, np.int8)
        if len(numbers) > 1:
            known[1:-1] = self.pairs[numbers[:-1], numbers[1:]] & (words.text[:-1] == words.text[1:])
        edges = np.diff(known)
        found: dict[int, list[tuple[int, list[int]]]] = {}
        for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 1, strict=True):
            text = int(words.text[start])
            found.setdefault(text, []).append((int(start - words.first[text]), numbers[start:end].tolist()))
        yield from found.items()

    def _chain(self, matches: list[tuple[int, int, int]]) -> list[Span]:
        found: dict[int, list[tuple[int, int, int]]] = {}  # notice: where runs end in the text, their length, where they end in the notice
        for end, length, state in matches:
            for notice, ends in self.automaton.states[state].ends.items():
                if notice >= self.n_phrases:
                    found.setdefault(notice, []).extend((end, length, place) for place in ends)
        return sorted((span for notice, runs in found.items() for span in self._best_chains(notice, runs)), key=lambda s: (s.first, s.label))

    def _best_chains(self, notice: int, runs: list[tuple[int, int, int]]) -> list[Span]:
        """The chains that cover most of a notice, longest first, without those that overlap a longer one."""
        best: list[tuple[int, int]] = []  # of the chains that end with each run: words covered, and first word of the text
        for i, (end, length, place) in enumerate(runs):
            longest = (length, end - length)
            for j in range(i - 1, -1, -1):
                before, _, reached = runs[j]
                if end - length - before >= self.max_gap:
                    break
                if before < end and reached < place:
                    longest = max(longest, (best[j][0] + min(length, place - reached, end - before), best[j][1]))
            best.append(longest)
        enough = self.min_covered * self.lengths[notice]
        taken: list[tuple[int, int, int]] = []
        for covered, first, end in sorted(((covered, first, run[0]) for (covered, first), run in zip(best, runs, strict=True) if covered >= enough), key=lambda x: (-x[0], x[2] - x[1])):
            at = bisect(taken, (first, end))
            if (at == 0 or taken[at - 1][1] <= first) and (at == len(taken) or taken[at][0] >= end):
                taken.insert(at, (first, end, covered))
        return [Span(self.labels[notice], first, end - 1, covered / self.lengths[notice]) for first, end, covered in taken]


_SCHEMA = """doc_id bigint, n_words bigint, places array<struct<label: string, first: bigint>>,
    spans array<struct<label: string, first: bigint, last: bigint, covered: double>>"""


def scan_licenses(documents: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Per document, its words, the places of licence phrases and the spans that follow a notice.

    A null text counts as empty; a document without findings has empty lists.
    """
    scanner = scanner or LicenseScanner()
    place = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())]))

    def scan(rows: pa.RecordBatch) -> pa.RecordBatch:
        n_words, places, spans = scanner.scan(rows.column("text"))
        named = [[{"label": scanner.labels[p], "first": first} for p, first in found] for found in places]
        return pa.record_batch([rows.column("doc_id"), pa.array(n_words), pa.array(named, place), pa.array([[vars(s) for s in found] for found in spans], span)], ["doc_id", "n_words", "places", "spans"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(scan), _SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of the ``documents`` table; ``score`` is the largest share of a notice or phrase that a text holds."""
    found = scan_licenses(spark.read.parquet(table_path(data_dir, "documents")))
    joined = "array_join(array_sort(array_distinct({})), ',')"
    return found.selectExpr(
        "doc_id", "n_words", "cast(size(places) as bigint) n_base", "array_min(places.first) first_word", "array_max(places.first) last_word",
        f"{joined.format('places.label')} base_labels", f"{joined.format('concat(places.label, spans.label)')} labels",
        "if(size(places) > 0, 1d, coalesce(array_max(spans.covered), 0d)) score")
