"""Byte-pair encoding, importance resampling and the conversation trie, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetstream.llm import byte_pairs, resampling
from fleetstream.llm.prefix_trie import prefix_trie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdeéß漢'") for _ in range(rng.randrange(1, 9))) for _ in range(200)] + ["the", "I'll", "42"]
    prose = ["".join(rng.choice(vocabulary) + rng.choice(" \n,.") for _ in range(rng.randrange(5, 200))) for _ in range(60)]
    wild = ["".join(chr(rng.choice([32, 10, 0x3000, rng.randrange(0x20, 0x300), rng.randrange(0xE000, 0x110000)])) for _ in range(80)) for _ in range(40)]
    odd = [None, "", " ", "\0", "a" * 3001, "ab" * 500, "<|endoftext|>", "x<|endoftext|><|endoftext|>y", "A b C", "w" * 700 + " short " + "v" * 65, "one TWO three " * 9]
    return prose + wild + odd + prose[:5]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, "mine", 7, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score int, row long").repartition(4)


def test_token_ids_are_those_of_the_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), byte_pairs.load(path)
    encoded = byte_pairs.encode_texts(documents, own)
    found = {row.doc_id: row for row in byte_pairs.decode_texts(encoded, own).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == expected
        assert (found[i].n_tokens, found[i].text) == (len(expected), text or "")
    assert byte_pairs.encode_texts(documents.limit(0), own).count() == 0
    broken = random.Random(1).choices(range(50_400), k=500)  # tokens that don't join to UTF-8, and unknown ones
    assert own.decode(np.array(broken)) == library.decode(broken, skip_special_tokens=False)


def test_checksums_of_spans():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 3000, dtype=np.uint8)
    start = rng.integers(0, 1900, 400)
    end = start + rng.choice([1, 2, 63, 64, 65, 128, 129, 1000], 400)
    assert resampling.crc32_spans(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end, strict=True)]


def run_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + size]).encode()) % 100 for size in (1, 2, 3) for i in range(len(words) - size + 1)]


def test_resampling(spark, documents, texts):
    target = [texts[3], texts[4], None, ""]
    found = {r.doc_id: tuple(r)[1:] for r in resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=8, buckets=100).collect()}
    runs = [run_buckets(text) for text in texts]
    corpus, wanted = (np.bincount([b for _, buckets in some for b in buckets], minlength=100).tolist() for some in (runs, map(run_buckets, target)))
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 100) / ((s + 1) * (sum(wanted) + 100)))) for s, t in zip(corpus, wanted, strict=True)]
    expected = {}
    for i, (_, buckets) in enumerate(runs):
        uniform = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in buckets)
        expected[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))))
    allowed = sorted((i for i, (n, _) in enumerate(runs) if n >= 8), key=lambda i: (-expected[i][2], i))
    rank = {i: place for place, i in enumerate(allowed[: 30 * len(allowed) // 100], 1)}
    assert found == {i: (*row, rank.get(i)) for i, row in expected.items()}


def test_resampling_of_nothing_and_of_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    rows = spark.createDataFrame([(1, "a b c")] * 6 + [(None, "a b")] * 4, "doc_id long, text string")
    found = resampling.resample(rows, none, percent=50, min_words=1).collect()
    assert sorted(row["rank"] for row in found if row["rank"]) == [1, 2, 3, 4, 5]
    assert len({row.score for row in found if row.doc_id == 1}) == 1


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie of whole turn sequences, by brute force."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * words
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = []
    for node, ids in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node), digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shards", [1, 6])
def test_conversation_trie(spark, shards):
    """Conversations made up for the test; a third of them are equal, and many begin alike."""
    rng = random.Random(shards)
    says = [("user", "a b"), ("user", "a  b c"), ("", ""), ("assistant", "Ünd\n\tso"), ("assistant", "x")]
    conversations = {i * 7 - 900: rng.choices(says, k=rng.randrange(0, 5)) for i in range(250)}
    conversations |= {i: [says[0], says[3], says[1]] for i in range(5000, 5120)} | {9999: says[:2] * 40}
    rows = [(c, t, role or None, text or None, 0, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, path string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = sorted((tuple(row) for row in prefix_trie(frame, ids, shards).collect()), key=repr)
    assert found == trie_nodes(conversations)


def test_trie_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, None), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, None, "", ""), (2, 0, "user", "b"), (None, 3, "user", "c")]
    found = sorted((tuple(row) for row in prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert found == trie_nodes({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
