"""Quality classifier: which passages of a document speak for or against it.

A document has one label but many passages, and a few bad ones can decide.
Every passage is encoded on its own; gated attention, learned from the
document labels, weighs the encodings, and the weighted sum is scored.

A passage is described by how often each character class follows each
other, by the share of its words that it repeats, and by its length.  The
network is trained in numpy on a bounded random sample of labelled
documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.training import Adam, held_out, training_ids, training_rows
from fleetstream.llm.words import SPACED, Texts, mix, per_pass
from fleetstream.sources.tables import table_path

#: Bytes of a passage.
PASSAGE = 768
#: Character classes: lower case, upper case, digits, spaces, line breaks, sentence marks, beyond ASCII; the rest are symbols.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\v\f\r", "\n", ".,;:'\"?-()"]
_N = len(_CLASSES) + 2
N_FEATURES = _N * _N + 3


def _class_table() -> np.ndarray:
    table = np.full(256, _N - 1, np.int64)
    table[128:] = _N - 2
    for number, members in enumerate(_CLASSES):
        table[list(members.encode())] = number
    return table


_CLASS_OF = _class_table()


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of every text, and where each text's passages begin.

    An empty text has one passage, whose features are zero.
    """
    sizes = np.diff(texts.offsets)
    counts = np.maximum(-(-sizes // PASSAGE), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    total = int(first[-1])
    place = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], sizes)
    passage = np.repeat(first[:-1], sizes) + place // PASSAGE
    kind = _CLASS_OF[texts.data]
    together = passage[1:] == passage[:-1]
    follows = passage[1:][together] * _N * _N + kind[:-1][together] * _N + kind[1:][together]
    features = np.zeros((total, N_FEATURES), np.float32)
    features[:, : _N * _N] = np.bincount(follows, minlength=total * _N * _N).reshape(total, -1)
    features[:, : _N * _N] = np.sqrt(features[:, : _N * _N] / np.maximum(features[:, : _N * _N].sum(axis=1, keepdims=True), 1))
    words = texts.words(SPACED)
    home = passage[words.start] if len(words.start) else np.zeros(0, np.int64)
    keys = np.sort(mix(words.hashes + home.astype(np.uint64)) >> np.uint64(24) | (home.astype(np.uint64) << np.uint64(40)))
    repeats = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=total)
    n_words = np.bincount(home, minlength=total)
    features[:, -3] = repeats / np.maximum(n_words, 1)
    features[:, -2] = np.log1p(n_words) / 5
    features[:, -1] = np.repeat(np.log1p(words.counts) / 10, counts)
    return features, first


@dataclass
class QualityModel:
    """Weights of the encoder (``encode``), the attention gate (``value``, ``gate``, ``weight``) and the score."""

    arrays: dict[str, np.ndarray]

    @classmethod
    def new(cls, hidden: int = 32, attention: int = 16, seed: int = 11) -> QualityModel:
        random = np.random.default_rng(seed)
        shapes = {"encode": (N_FEATURES, hidden), "value": (hidden, attention), "gate": (hidden, attention), "weight": (attention, 1), "score": (hidden, 1)}
        arrays = {name: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
        return cls(arrays | {"shift": np.zeros(hidden, np.float32), "bias": np.zeros(1, np.float32)})

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """The score of each document and what leads to it; document ``d`` has passages ``first[d]`` to ``first[d + 1]``."""
        a, counts = self.arrays, np.diff(first)
        code = np.tanh(features @ a["encode"] + a["shift"])
        value, gate = np.tanh(code @ a["value"]), _sigmoid(code @ a["gate"])
        raw = ((value * gate) @ a["weight"])[:, 0]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first[:-1]), counts))
        attention = raw / np.repeat(np.add.reduceat(raw, first[:-1]), counts)
        document = np.add.reduceat(code * attention[:, None], first[:-1])
        return {"code": code, "value": value, "gate": gate, "attention": attention, "document": document, "score": _sigmoid((document @ a["score"])[:, 0] + a["bias"])}

    def gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted cross-entropy."""
        a, counts, f = self.arrays, np.diff(first), self.forward(features, first)
        error = ((f["score"] - labels) * weights / weights.sum())[:, None]
        document = np.repeat(error @ a["score"].T, counts, axis=0)
        pull = (document * f["code"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(pull * f["attention"], first[:-1]), counts)
        raw = (f["attention"] * (pull - mean))[:, None]
        value = raw @ a["weight"].T * f["gate"] * (1 - f["value"] ** 2)
        gate = raw @ a["weight"].T * f["value"] * f["gate"] * (1 - f["gate"])
        code = (document * f["attention"][:, None] + value @ a["value"].T + gate @ a["gate"].T) * (1 - f["code"] ** 2)
        return {
            "encode": features.T @ code, "shift": code.sum(axis=0), "value": f["code"].T @ value, "gate": f["code"].T @ gate,
            "weight": (f["value"] * f["gate"]).T @ raw, "score": f["document"].T @ error, "bias": error.sum(axis=0),
        }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit a model to all passages of the labelled documents; both labels weigh the same in sum."""
    model = QualityModel.new()
    adam = Adam(model.arrays, 0.01)
    share = labels.mean()
    weights = np.where(labels == 1, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
    for _ in range(steps):
        gradients = model.gradients(features, first, labels, weights)
        adam.update({name: x + 1e-4 * model.arrays[name] for name, x in gradients.items()})
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 1000, max_passages: int = 64) -> QualityModel | None:
    """Train on at most ``per_label`` documents of each label; None unless both labels occur.

    Longer documents are learned from ``max_passages`` of their passages,
    evenly spread.  Scores always use every passage.
    """
    chosen = training_ids(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality", per_label)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, first = passages(Texts(batch.column("text")))
        rows = [features[np.unique(np.linspace(a, b - 1, max_passages).round().astype(int))] for a, b in zip(first, first[1:], strict=False)]
        return pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array([x.tobytes() for x in rows], pa.binary())], ["doc_id", "quality", "features"])

    sample = training_rows(documents.select("doc_id", "text"), chosen, ["quality", "text"]).selectExpr("cast(doc_id as bigint) doc_id", "cast(quality as int) quality", "text")
    found = sample.mapInArrow(per_pass(encode), "doc_id bigint, quality int, features binary").toPandas().sort_values(["doc_id", "features"])
    if found["quality"].nunique() < 2:
        return None
    rows = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for x in found["features"]]
    return train(np.concatenate(rows), np.concatenate([[0], np.cumsum([len(x) for x in rows])]), found["quality"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The score of each whole text; null counts as empty, and without a model every score is 0.5."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, first = passages(Texts(batch.column("text")))
        scores = model.forward(features, first)["score"].astype(np.float64) if model else np.full(len(first) - 1, 0.5)
        return pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(score), "doc_id bigint, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``; 0.7 and more predicts label 1."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_quality(documents, spark.read.parquet(table_path(data_dir, "labels")))
    scored = score_quality(documents, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
