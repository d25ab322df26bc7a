"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide
over each window, the largest response of each filter is kept, and a softmax
layer turns these into a probability per language; a text has the mean of
its windows.  The network is trained in numpy on a bounded random sample of
labelled documents.

Filters see character codes rather than embeddings, so a response is a sum
of table entries, and with one table per pair of codes a filter of width 6
costs three lookups a byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.training import Adam, held_out, training_ids, training_rows
from fleetstream.llm.words import Texts, mix, per_pass
from fleetstream.sources.tables import table_path

WINDOW = 256
MIN_TRAINED = 64
WIDTHS = (2, 4, 6)
FILTERS = 8
N_CODES = 64
UNDETERMINED = "und"


def _codes() -> np.ndarray:
    """Codes of bytes: letters whatever their case, white space, digits, other ASCII, and 35 codes beyond ASCII."""
    code = np.full(256, 28)
    letters = np.arange(26)
    code[ord("a") + letters] = code[ord("A") + letters] = letters
    code[list(b" \t\n\v\f\r\0")] = 26
    code[ord("0") : ord("9") + 1] = 27
    code[128:] = 29 + np.arange(128) % 35
    return code.astype(np.int16)


_CODE = _codes()
_BLANK = 26


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts as rows of codes, each one's text, and its number of bytes.

    The last window of a text is filled up with blanks.
    """
    sizes = np.diff(texts.offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = texts.offsets[owner] + place * WINDOW
    length = np.minimum(WINDOW, texts.offsets[owner + 1] - start)
    data = np.concatenate([_CODE[texts.data], np.full(WINDOW, _BLANK, np.int16)])
    rows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[start] if len(owner) else np.zeros((0, WINDOW), np.int16)
    rows[np.arange(WINDOW) >= length[:, None]] = _BLANK
    return rows, owner, length


@dataclass
class LanguageModel:
    """``filters[w]`` has a table of codes by filters for each of the ``w`` places."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def pairs(self) -> list[list[np.ndarray]]:
        """Per width, a table for each two neighbouring places: the row of a pair of codes is the sum of theirs."""
        return [[(f[i][:, None] + f[i + 1][None]).reshape(-1, FILTERS) for i in range(0, width, 2)] for width, f in self.filters.items()]

    def probabilities(self, rows: np.ndarray, block: int = 64) -> np.ndarray:
        """Per window, the probability of each language."""
        tables = self.pairs()
        pooled = np.empty((len(rows), FILTERS * len(WIDTHS)), np.float32)
        for start in range(0, len(rows), block):
            part = np.ascontiguousarray(rows[start : start + block].T, np.intp)  # places first: the maximum then runs over whole rows
            pair = part[:-1] * N_CODES + part[1:]
            for number, (width, pieces) in enumerate(zip(self.filters, tables, strict=True)):
                last = WINDOW - width + 1
                response = pieces[0].take(pair[:last], axis=0)
                for i, table in enumerate(pieces[1:], 1):
                    response += table.take(pair[2 * i : 2 * i + last], axis=0)
                pooled[start : start + block, number * FILTERS : (number + 1) * FILTERS] = response.max(axis=0)
        return _softmax(np.maximum(pooled, 0) @ self.output + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400, batch: int = 64, seed: int = 5) -> LanguageModel:
    """Fit the network to labelled windows; each language is drawn equally often."""
    random = np.random.default_rng(seed)
    filters = {width: random.normal(0, 0.3, (width, N_CODES, FILTERS)).astype(np.float32) for width in WIDTHS}
    model = LanguageModel(languages, filters, random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    adam = Adam({**{str(w): f for w, f in filters.items()}, "output": model.output, "bias": model.bias}, 0.01)
    members = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for _ in range(steps):
        wanted = random.integers(0, len(languages), batch)
        chosen = np.array([random.choice(members[i]) for i in wanted])
        part = rows[chosen].astype(np.int64)
        pooled, best = [], []
        for width, table in filters.items():
            last = WINDOW - width + 1
            response = sum(table[i].take(part[:, i : i + last], axis=0) for i in range(width))
            best.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, best[-1][:, None], axis=1)[:, 0])
        joined = np.concatenate(pooled, axis=1)
        hidden = np.maximum(joined, 0)
        error = _softmax(hidden @ model.output + model.bias)
        error[np.arange(batch), wanted] -= 1
        error /= batch
        back = (error @ model.output.T) * (joined > 0)
        gradients = {"output": hidden.T @ error + 1e-4 * model.output, "bias": error.sum(axis=0)}
        for number, width in enumerate(filters):
            gradient = np.zeros_like(filters[width])
            for i in range(width):  # only the place of the largest response learns
                code = np.take_along_axis(part, best[number] + i, axis=1)
                np.add.at(gradient[i], (code, np.arange(FILTERS)[None]), back[:, number * FILTERS : (number + 1) * FILTERS])
            gradients[str(width)] = gradient
        adam.update(gradients)
    return model


def learn_languages(documents: DataFrame, per_language: int = 400, per_document: int = 6) -> LanguageModel | None:
    """Train on at most ``per_language`` documents of each language and ``per_document`` windows of each; None without labels.

    Windows under ``MIN_TRAINED`` bytes say little and are left out, except
    where a text has no longer one.
    """
    chosen = training_ids(documents.where("text is not null").select("doc_id", "lang"), "lang", per_language)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        rows, owner, length = windows(texts)
        shortest = np.minimum(MIN_TRAINED, np.diff(texts.offsets))
        # A draw by content: the same windows, whatever other texts are in the batch.
        draw = mix((rows.astype(np.int64) @ np.arange(1, 2 * WINDOW, 2) ** 3).view(np.uint64))
        order = np.lexsort((draw, owner))
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        order = order[(rank < per_document) & (length[order] >= shortest[owner[order]])]
        return pa.record_batch([batch.column("lang").take(pa.array(owner[order])), pa.array([x.tobytes() for x in rows[order]], pa.binary())], ["lang", "codes"])

    labelled = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = training_rows(labelled, chosen.select("doc_id"), ["text", "lang"]).select("lang", "text")
    found = sample.mapInArrow(per_pass(cut), "lang string, codes binary").toPandas().sort_values(["lang", "codes"])
    if not len(found):
        return None
    languages = sorted(found["lang"].unique())
    rows = np.frombuffer(b"".join(found["codes"]), np.int16).reshape(-1, WINDOW)
    return train(rows, np.searchsorted(languages, found["lang"]), languages)


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document, the likeliest language of the whole text and its probability.

    A text that is null or has no letter is undetermined, with score 0; so
    is every text if there is no model.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        lettered = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
        names, score = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        if model and lettered.any():
            rows, owner, length = windows(Texts(column))
            weighted = model.probabilities(rows) * length[:, None]
            sums = np.stack([np.bincount(owner, x, len(column)) for x in weighted.T], axis=1)
            best = sums.argmax(axis=1)
            names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
            score = np.where(lettered, np.clip(sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9), 0, 1), 0)
        return pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(predict), "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of the ``documents`` table."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = predict_languages(documents, learn_languages(documents))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
