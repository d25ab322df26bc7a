"""Token counts of whole texts, as the SentencePiece library gives them.

Encoding takes memory for the whole text at once, so huge texts are encoded
in overlapping chunks.  Two neighbouring chunks are spliced inside their
overlap at a place where both have a token boundary and which no token of
the vocabulary can span; from such a place on, the tokens don't depend on
what stands before.  If an overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.words import per_pass
from fleetstream.sources.tables import table_path

#: SentencePiece writes a space as this character.
_SPACE = "▁"


class TokenCounter:
    """Counts tokens; texts over ``chunk + overlap`` characters are encoded in chunks."""

    def __init__(self, model: bytes, chunk: int = 32_000, overlap: int = 400):
        self.model, self.chunk, self.overlap = model, chunk, overlap
        self._open()

    def _open(self) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        self.joined = {pair for i, piece in enumerate(pieces) if not self.processor.is_control(i) and not self.processor.is_byte(i) for pair in zip(piece, piece[1:], strict=False)}
        #: Without byte tokens, neighbouring unknown characters share a token, so texts stay whole.
        self.can_split = any(map(self.processor.is_byte, range(size))) and self._keeps_text()

    def _keeps_text(self) -> bool:
        """Whether the model encodes texts as they are; one that rewrites them could do so across a splice."""
        sample = " Ａ  ½\t é "
        return self.processor.decode(self.processor.encode(sample)) == sample

    def __getstate__(self) -> dict:
        return {"model": self.model, "chunk": self.chunk, "overlap": self.overlap}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._open()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        whole = [text for text in texts if not self._huge(text)]
        counts = iter([len(ids) for ids in self.processor.encode(whole, num_threads=1)] if whole else [])
        return [self._spliced(text) if self._huge(text) else next(counts) for text in texts]

    def _huge(self, text: str) -> bool:
        return self.can_split and len(text) > self.chunk + self.overlap

    def _starts(self, text: str, start: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[start:end]`` start, in characters of the text."""
        part = text[start:end]
        begins = np.array([piece.begin for piece in self.processor.encode(part, return_type="proto").pieces], np.int64)
        if not part.isascii():
            widths = np.frombuffer(part.encode(), np.uint8)
            begins = (np.cumsum((widths & 0xC0) != 0x80) - 1)[begins]
        return begins + start

    def _spliced(self, text: str) -> int:
        total, left = 0, 0  # tokens before ``left``, the last splice
        start, end = 0, self.chunk + self.overlap
        tokens = self._starts(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(end - overlap, left)
                further = self._starts(text, begin, min(begin + self.chunk + overlap, len(text)))
                splice = self._common(text, tokens, further, max(begin, left))
                if splice:
                    break
                if begin == left:  # no place to splice: take the chunk and all that follows it as one
                    end = min(end + self.chunk, len(text))
                    tokens = self._starts(text, start, end)
                    if end == len(text):
                        return total + int((tokens >= left).sum())
                overlap *= 2
            total += int(((tokens >= left) & (tokens < splice)).sum())
            start, end, left, tokens = begin, min(begin + self.chunk + overlap, len(text)), splice, further
        return total + int((tokens >= left).sum())

    def _common(self, text: str, before: np.ndarray, after: np.ndarray, begin: int) -> int:
        """The first place after ``begin`` where both chunks start a token and that no token can span; else 0."""
        for place in np.intersect1d(before, after).tolist():
            if place > begin and self._spanless(text, place):
                return place
        return 0

    def _spanless(self, text: str, place: int) -> bool:
        pair = text[place - 1 : place + 1].replace(" ", _SPACE)
        return tuple(pair) not in self.joined


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document, its UTF-8 bytes, its tokens and whether they are over ``limit``.

    The model is read here and sent along, so executors need no copy of the
    file.  A null text counts as empty, which has no tokens.
    """
    with open(model_path, "rb") as file:
        counter = TokenCounter(file.read())

    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [text or "" for text in rows.column("text").to_pylist()]
        tokens = np.array(counter.count(texts), np.int64)
        return pa.record_batch([rows.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(count), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table under the 32,000-piece model in the tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "piece_bpe_32k.model"))
