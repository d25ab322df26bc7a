"""Quality rules: how far a document's make-up diverges from its language.

Two histograms describe a text: its character classes, and its common words
(function words such as "the" or "und", with one bin for all other words).
A reference for each language is the sum of both histograms over all of its
documents; a language with only a few documents has none, as odd ones among
them would set their own standard.  A document is compared with every
reference by Jensen-Shannon distance and judged against the nearest, so a
wrong or missing language tag does no harm.  Short texts have noisy histograms, so each distance counts
only from a minimum number of words on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.words import SPACED, Texts, Words, mix, per_pass, word_hash
from fleetstream.sources.tables import table_path

#: Function words of each language: its most frequent words in ordinary prose.
COMMON_WORDS = {
    "en": "the of and to in a is that was for with as on are this by from it be at or an not have which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er aus",
    "fr": "de la le et les des en un une du dans est que pour qui par sur au pas plus ne se ce il avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
_LISTED = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

#: Character classes: lower case and digits, upper case, white space, sentence marks, beyond ASCII; the rest are symbols.
#: Digits have no class of their own, so a number or an identifier in a short text doesn't make it unusual.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " \t\n\v\f\r", ".,;:'\"?-()"]
_BEYOND, _SYMBOL = len(_CLASSES), len(_CLASSES) + 1
N_CLASSES = len(_CLASSES) + 2

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_CONTINUED = (np.arange(256) & 0xC0) != 0x80


def _class_table() -> np.ndarray:
    table = np.full(256, _SYMBOL, np.int64)
    table[128:] = _BEYOND
    for number, members in enumerate(_CLASSES):
        table[list(members.encode())] = number
    return table


_CLASS_OF = _class_table()
_LETTERS = np.isin(_CLASS_OF, [0, 1, _BEYOND])


@dataclass(frozen=True)
class Limits:
    """When a document is rejected; distances are between 0 and 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    min_common_words: int = 150
    max_common_distance: float = 0.45
    #: Documents that a language needs to have a reference.
    min_documents: int = 20


def histograms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text, counts of character classes and of common words."""
    return class_counts(texts), _common_words(texts)


def class_counts(texts: Texts) -> np.ndarray:
    """Per text, how many characters of each class it has."""
    n = len(texts)
    chars = np.flatnonzero(_NOT_CONTINUED[texts.data])
    owner = np.repeat(np.arange(n), np.diff(np.searchsorted(chars, texts.offsets)))
    return np.bincount(owner * N_CLASSES + _CLASS_OF[texts.data[chars]], minlength=n * N_CLASSES).reshape(n, N_CLASSES)


def _common_words(texts: Texts) -> np.ndarray:
    words = texts.words(_LETTERS)
    listed = np.array([word_hash(word) for word in _LISTED], np.uint64)
    order = np.argsort(listed)
    place = np.searchsorted(listed[order], words.hashes).clip(max=len(listed) - 1)
    column = np.where(listed[order][place] == words.hashes, order[place], len(listed))
    width = len(listed) + 1
    return np.bincount(words.text * width + column, minlength=len(texts) * width).reshape(len(texts), width)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts from one reference; rows without counts get 0."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 0)


def language_references(documents: DataFrame, limits: Limits = Limits()) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two summed histograms of each language, over its documents that are not unusual themselves.

    What is usual follows from the median share of each character class
    among a language's documents, which neither very long nor many odd ones
    can shift far.  Only short rows, one per language, reach the driver.
    """
    named = documents.where("lang is not null and text is not null").select("lang", "text")
    centres = _median_classes(named, limits.min_documents)

    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        languages = rows.column("lang").dictionary_encode()
        classes, common = histograms(Texts(rows.column("text")))
        usual = np.min([distance(classes, centre) for centre in centres.values()], axis=0) <= limits.max_class_distance if centres else np.zeros(len(classes), bool)
        index = np.where(usual, languages.indices.to_numpy(zero_copy_only=False), -1)
        summed = [[h[index == i].sum(axis=0) for i in range(len(languages.dictionary))] for h in (classes, common)]
        return pa.record_batch([languages.dictionary.cast(pa.string()), *(pa.array([x.tolist() for x in h], pa.list_(pa.int64())) for h in summed)], ["lang", "classes", "common"])

    def summed(column: str, width: int) -> F.Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(width))).alias(column)

    parts = named.mapInArrow(per_pass(count), "lang string, classes array<bigint>, common array<bigint>")
    rows = parts.groupBy("lang").agg(summed("classes", N_CLASSES), summed("common", len(_LISTED) + 1)).orderBy("lang").collect()
    return [(np.array(row["classes"]), np.array(row["common"])) for row in rows if row["lang"] in centres and sum(row["classes"])]


def _median_classes(named: DataFrame, min_documents: int) -> dict[str, np.ndarray]:
    """Per language with enough documents, the median share of each character class among them."""

    def shares(rows: pa.RecordBatch) -> pa.RecordBatch:
        classes = class_counts(Texts(rows.column("text")))
        return pa.record_batch([rows.column("lang"), *(pa.array(x) for x in (classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)).T)], ["lang", *names])

    names = [f"class_{i}" for i in range(N_CLASSES)]
    found = named.mapInArrow(per_pass(shares), "lang string, " + ", ".join(f"{name} double" for name in names))
    medians = found.groupBy("lang").agg(F.count("*").alias("n"), *(F.percentile_approx(name, 0.5) for name in names)).where(F.col("n") >= min_documents)
    return {row["lang"]: np.array(row[2:]) for row in medians.orderBy("lang").collect()}


def nearest(classes: np.ndarray, common: np.ndarray, references: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Both distances of each text from the reference that is nearest to it."""
    by_class = np.array([distance(classes, c) for c, _ in references])
    by_word = np.array([distance(common, w) for _, w in references])
    best = (by_class + by_word).argmin(axis=0), np.arange(len(classes))
    return by_class[best], by_word[best]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which are later repeats of an equal one."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    later[order[1:][same]] = True
    return often, later


def _in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return mix(keys + mix(text.astype(np.uint64) + np.uint64(1)))


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    start = np.concatenate([texts.offsets[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(texts.offsets, breaks, "right") - 1])
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.append(start[1:] - 1, 0)
    last = np.append(text[1:] != text[:-1], True)
    end[last] = texts.offsets[1:][text[last]]
    wordy = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[wordy], end[wordy], text[wordy]
    _, later = _repeated(_in_text(texts.hashes(start, end), text))
    return np.bincount(text[later], minlength=len(texts))


def repeated_words(words: Words, window: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``window`` words that the text holds twice or more."""
    count = len(words.start) - window + 1
    if count < 1:
        return np.zeros(len(words.counts), np.int64)
    keys = np.zeros(count, np.uint64)
    for i in range(window):
        keys = mix(keys * np.uint64(3) + words.hashes[i : i + count])
    whole = np.flatnonzero(words.text[:count] == words.text[window - 1 :])
    often, _ = _repeated(_in_text(keys[whole], words.text[whole]))
    covered = np.zeros(len(words.start), bool)
    for i in range(window):
        covered[whole[often] + i] = True
    return np.bincount(words.text[covered], minlength=len(words.counts))


def assess(column: pa.Array, references: list[tuple[np.ndarray, np.ndarray]], limits: Limits = Limits()) -> dict[str, np.ndarray]:
    """The measures and the verdict of each text."""
    texts = Texts(column)
    words = texts.words(SPACED)
    n_words = words.counts
    repeats = repeated_words(words)
    failed = (n_words < limits.min_words) | (100 * repeats > limits.max_repeat_percent * n_words)
    classes, common = histograms(texts)
    class_distance, common_distance = np.zeros(len(texts)), np.zeros(len(texts))
    if references:
        class_distance, common_distance = nearest(classes, common, references)
    diverges = (class_distance > limits.max_class_distance) | ((n_words >= limits.min_common_words) & (common_distance > limits.max_common_distance))
    return {
        "n_words": n_words,
        "word_chars": texts.count(SPACED & _NOT_CONTINUED),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": repeated_lines(texts, words),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": ~failed & ~diverges,
        "class_distance": class_distance,
        "common_distance": common_distance,
    }


def quality_report(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document: its measures, its distances and whether it is kept.

    A null text counts as empty and is rejected as too short.  Where no
    document names a language there is no reference, and only the rules on
    length and repetition apply.  Repeated rows are judged one by one.
    """
    references = language_references(documents, limits)

    def judge(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = assess(rows.column("text"), references, limits)
        return pa.record_batch([rows.column("doc_id"), *(pa.array(x) for x in found.values())], ["doc_id", *found])

    schema = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, class_distance double, common_distance double"
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(judge), schema)


def keep_good(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with all of their columns."""
    references = language_references(documents, limits)

    def select(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pa.array(assess(rows.column("text"), references, limits)["kept"]))

    return documents.mapInArrow(per_pass(select), documents.schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of the ``documents`` table."""
    return quality_report(spark.read.parquet(table_path(data_dir, "documents")))
