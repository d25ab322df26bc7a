"""Byte-level BPE: texts to token ids and back, by an index of pair occurrences.

The texts that a task holds at one time are cut into words, and each word
that is new to the task is encoded once; a 64-bit hash tells words apart.  An
index maps every mergeable pair of neighbouring tokens in the new words to all
the places where it stands.  The merges that have
places are applied in ascending rank, each at all its places at once; every
merge adds the pairs that it forms to their lists.  A merge can only form
pairs of higher rank, so the result is that of merging each word by itself.
"""

from __future__ import annotations

import json
import os
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from fleetstream.llm.words import Texts, per_pass
from fleetstream.sources.tables import table_path

_SPACE, _LETTER, _NUMBER, _SYMBOL = range(4)
#: Endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Bytes of text whose new words share one index.
PASS_BYTES = 1 << 20
#: Tokens of known words that a task keeps; beyond, it starts anew.
KEPT_TOKENS = 2 << 20


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for the 256 bytes: printable ones stand for themselves, the rest follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def character_kinds() -> np.ndarray:
    """Per code point, whether it is a space, letter, number or symbol to the tokenizers library.

    Its tables are older than those of the ``regex`` module, so it takes the
    newest letters and numbers for symbols.
    """
    kinds = np.full(0x110000, _SYMBOL, np.uint8)
    characters = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for kind, pattern, sample in ((_SPACE, r"\s", ""), (_LETTER, r"\p{L}", "a"), (_NUMBER, r"\p{N}", "1")):
        members = regex.findall(pattern, characters)
        kinds[list(map(ord, members))] = kind
        if sample:
            probe = " ".join(sample + member for member in members)
            kinds[[ord(probe[a]) for _, (a, b) in split(probe) if b - a == 1 and probe[a] != sample]] = _SYMBOL
    return kinds


def word_starts(text: str, kinds: np.ndarray) -> np.ndarray:
    """Where a text's words start, as byte-level tokenizers cut it before they merge bytes.

    Words are runs of one kind; a blank before one belongs to it.  Of longer
    white space, the last character stands apart.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = kinds[codes]
    space = kind == _SPACE
    starts = np.append(True, kind[1:] != kind[:-1])
    starts[1:] &= space[1:] | (codes[:-1] != 0x20)
    starts[:-1] |= space[:-1] & ~space[1:]
    quotes = np.flatnonzero(starts & (codes == 0x27))
    for ending in ENDINGS:
        at = quotes[quotes + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            at = at[codes[at + i] == ord(letter)]
        starts[at + 1] = False
        after = at + len(ending) + 1
        after = after[after < len(codes)]
        starts[after[kind[after] == _LETTER]] = True
    return np.flatnonzero(starts)


class BytePairs:
    """Encodes and decodes with a byte-level BPE file of the tokenizers library, given as its JSON text."""

    def __init__(self, definition: str, kinds: np.ndarray | None = None):
        self.definition = definition
        self.kinds = character_kinds() if kinds is None else kinds
        settings = json.loads(definition)
        model, splitter = settings["model"], settings["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if model["type"] != "BPE" or not plain or settings["normalizer"] or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("the file must hold a byte-level BPE that leaves texts as they are")
        letters, numbers = byte_letters(), model["vocab"]
        self.tokens = {number: bytes(letters[letter] for letter in token) for token, number in numbers.items()}
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.pairs = [(numbers[a], numbers[b]) for a, b in merges]
        self.merged = [numbers[a + b] for a, b in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        made = dict(zip(reversed(self.merged), reversed(range(len(merges))), strict=True))
        if any(made.get(part, -1) >= rank for rank, pair in enumerate(self.pairs) for part in pair):
            raise ValueError("a merge stands before those that make its parts")
        self.of_byte = np.array([numbers[letter] for letter in sorted(letters, key=letters.get)])
        self._add_special(settings["added_tokens"])

    def _add_special(self, added: list[dict]) -> None:
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError("special tokens that depend on what surrounds them are not supported")
        self.special = {token["content"]: token["id"] for token in added}
        self.tokens |= {number: content.encode() for content, number in self.special.items()}
        self._forget()
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cuts = regex.compile(f"({'|'.join(longest_first)})" if longest_first else r"(?!)()")

    def __reduce__(self):
        return BytePairs, (self.definition, self.kinds)

    def _starts(self, text: str) -> np.ndarray:
        """Where each word and special token of a text starts, in bytes of UTF-8."""
        found, at = [np.zeros(0, np.int64)], 0
        for i, part in enumerate(self.cuts.split(text)):
            if part:
                found.append(at + (word_starts(part, self.kinds) if i % 2 == 0 else np.zeros(1, np.int64)))
            at += len(part)
        starts = np.concatenate(found)
        if text.isascii():
            return starts
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        width = np.ones(len(codes), np.uint8)
        for limit in (0x7F, 0x7FF, 0xFFFF):
            width += codes > limit
        sizes = np.add.reduceat(width, starts, dtype=np.int64)
        return np.cumsum(sizes) - sizes

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.ids) > KEPT_TOKENS:
            self._forget()
        column = Texts(pa.array(texts, pa.string()))
        starts = [self._starts(text) for text in texts]
        counts = np.array([len(x) for x in starts], np.int64)
        begin = np.concatenate([np.zeros(0, np.int64), *starts]) + np.repeat(column.offsets[:-1], counts)
        end = np.append(begin[1:], column.offsets[-1])[: len(begin)]
        hashes, index, word = np.unique(column.hashes(begin, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != hashes) if len(self.known) else np.arange(len(hashes))
        self._learn(hashes[new], [column.data[begin[i] : end[i]].tobytes().decode() for i in index[new]])
        entry = self.entry[np.searchsorted(self.known, hashes)][word]
        first, size = self.first[entry], self.first[entry + 1] - self.first[entry]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]
        return np.split(ids, np.append(0, ends)[np.cumsum(counts)][:-1]) if len(counts) else []

    def _forget(self) -> None:
        """Start without known words: their sorted hashes, each one's entry, and the ids of all entries in a row."""
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, "<u4")

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words and keep them for the task's next texts."""
        ids, first = self._merge(words)
        entries = np.arange(len(words)) + len(self.first) - 1
        self.first = np.append(self.first, first[1:] + len(self.ids))
        self.ids = np.append(self.ids, ids)
        place = np.searchsorted(self.known, hashes)
        self.known, self.entry = np.insert(self.known, place, hashes), np.insert(self.entry, place, entries)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids begin."""
        coded = [b"\0" if word in self.special else word.encode() for word in words]
        starts = np.cumsum([0, *map(len, coded)])
        data = self.of_byte[np.frombuffer(b"".join(coded), np.uint8)]
        for i, word in enumerate(words):
            if word in self.special:
                data[starts[i]] = self.special[word]
        ids, size = data.tolist(), len(data)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        for start in starts[:-1].tolist():
            before[start] = -1
            after[start - 1] = -1  # the last place of the word before; of all words for the first
        ranks, merged, pairs = self.ranks, self.merged, self.pairs
        places: dict[int, list[int]] = {}
        for place, rank in enumerate(map(ranks.get, pairwise(ids))):
            if rank is not None and after[place] > 0:
                places.setdefault(rank, []).append(place)
        active = list(places)
        heapify(active)

        def add(left: int, right: int) -> None:
            rank = ranks.get((ids[left], ids[right]))
            if rank is not None:
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(left)

        while active:
            rank = heappop(active)
            first, second = pairs[rank]
            for place in places.pop(rank):
                other = after[place]
                if ids[place] != first or other < 0 or ids[other] != second:
                    continue  # another merge took one of the two
                ids[place], ids[other] = merged[rank], -1
                following = after[place] = after[other]
                if following >= 0:
                    before[following] = place
                    add(place, following)
                if before[place] >= 0:
                    add(before[place], place)
        found = np.array(ids, np.int64)
        left = np.concatenate([[0], np.cumsum(found >= 0)])
        return found[found >= 0].astype("<u4"), left[starts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; unknown ids are left out, and bytes that are no UTF-8 become U+FFFD."""
        return b"".join([self.tokens.get(number, b"") for number in ids.tolist()]).decode(errors="replace")


def load(path: str) -> BytePairs:
    """Read a tokenizer file on the driver; tasks get it with their code."""
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode_texts(documents: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """Per document, ``n_tokens`` and its ``token_ids`` as little-endian unsigned 32-bit integers.

    A null text counts as empty, which has no tokens.  There is one row per
    row of ``documents``, also for repeated and null ids; other columns are
    not read.
    """

    def encode(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = tokenizer.encode([text or "" for text in rows.column("text").to_pylist()])
        counts = pa.array([len(ids) for ids in found], pa.int64())
        return pa.record_batch([rows.column("doc_id"), counts, pa.array([ids.tobytes() for ids in found], pa.binary())], ["doc_id", "n_tokens", "token_ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(encode, limit=PASS_BYTES), "doc_id bigint, n_tokens bigint, token_ids binary")


def decode_texts(encoded: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """``encoded`` (as from :func:`encode_texts`) with each document's text again."""

    def decode(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [tokenizer.decode(np.frombuffer(ids or b"", "<u4")) for ids in rows.column("token_ids").to_pylist()]
        return rows.append_column("text", pa.array(texts, pa.string()))

    columns = encoded.select(F.col("doc_id").cast("bigint"), F.col("n_tokens").cast("bigint"), "token_ids")
    return columns.mapInArrow(per_pass(decode, "token_ids"), "doc_id bigint, n_tokens bigint, token_ids binary, text string")


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of the ``documents`` table and of the texts that they decode to."""
    tokenizer = load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = decode_texts(encode_texts(spark.read.parquet(table_path(data_dir, "documents")), tokenizer), tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
