"""The corpus reports over a whole data folder, and the pipeline, against plain versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

import corpus_pipeline
from folders import data_dir
from fleetstream.llm import decontamination, license_scan, quality_rules, simhash, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED, WORD = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text, pattern=WORD):
    return re.findall(pattern, (text or "").translate(LOWER))


def table(name):
    return pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts():
    return {row["doc_id"]: row["text"] for row in table("documents")}


def by_id(frame):
    return {row[0]: row for row in frame.collect()}


def test_fingerprints(spark, texts):
    found = by_id(simhash.document_near_duplicates(spark, data_dir("sf0.001")))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        split = words(text, SPACED)
        hashes = [xxhash.xxh64_intdigest(" ".join(split[k : k + 3]), 42) for k in range(max(1, len(split) - 2))] if split else []
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[doc_id].fingerprint == f"{bits:016x}"


def test_contamination(spark, texts):
    items = {row["item_id"]: words(row["text"]) for row in table("benchmark")}
    windows = {}
    for item_id, split in items.items():
        for k in range(max(1, len(split) - 9) if split else 0):
            windows.setdefault(tuple(split[k : k + 10]), set()).add(str(item_id))
    sizes = {len(window) for window in windows}
    found = by_id(decontamination.document_contamination(spark, data_dir("sf0.001")))
    for doc_id, text in texts.items():
        split, hit, named = words(text), set(), set()
        for size in sizes:
            for k in range(len(split) - size + 1):
                if owners := windows.get(tuple(split[k : k + size])):
                    hit |= set(range(k, k + size))
                    named |= owners
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert tuple(found[doc_id])[1:] == (len(split), len(hit), len(named), digest, bool(hit))


def test_license_phrases(spark, texts):
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    found = by_id(license_scan.document_licenses(spark, data_dir("sf0.001")))
    for doc_id, text in texts.items():
        split = words(text)
        places = [(k, k + len(phrase) - 1, label) for label, phrase in phrases.items() for k in range(len(split)) if split[k : k + len(phrase)] == phrase]
        row, labels = found[doc_id], ",".join(sorted({label for _, _, label in places}))
        assert (row.n_words, row.n_base, row.base_labels) == (len(split), len(places), labels)
        assert row.first_word == min((p[0] for p in places), default=None) and row.last_word == max((p[0] for p in places), default=None)


def test_symbols(spark, texts):
    found = by_id(quality_rules.document_quality_rules(spark, data_dir("sf0.001")))
    assert {doc_id: row.n_symbols for doc_id, row in found.items()} == {doc_id: len(re.findall(r"[#*$%&|<>]", text or "")) for doc_id, text in texts.items()}


def test_archived_pages(spark):
    pages = {row["page_id"]: (row["html"] or "").encode() for row in table("pages")}
    newest = {}
    for page_id in sorted(pages):
        newest[pages[page_id]] = page_id
    found = by_id(warc.page_archive(spark, data_dir("sf0.001")))
    assert found.keys() == pages.keys()
    for page_id, payload in pages.items():
        row, first = found[page_id], newest[payload] if len(payload) >= 1000 else page_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))


def test_pipeline(spark, texts):
    """The result holds what each stage promises."""
    mixed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    columns = list(table("documents")[0])
    assert mixed.columns == [*columns, "copy"]
    rows = mixed.collect()
    copies = Counter(row.doc_id for row in rows)
    assert 0 < len(copies) < len(texts) and max(copies.values()) <= 3
    assert all(sorted(r["copy"] for r in rows if r.doc_id == doc_id) == list(range(1, n + 1)) for doc_id, n in copies.items())
    report = by_id(quality_rules.document_quality_rules(spark, data_dir("sf0.001")))
    assert all(report[doc_id].kept for doc_id in copies)
    groups = by_id(simhash.document_near_duplicates(spark, data_dir("sf0.001")))
    assert len({groups[doc_id].component_id for doc_id in copies}) == len(copies)
    benchmark = {tuple(split[k : k + 10]) for row in table("benchmark") for split in [words(row["text"])] for k in range(len(split) - 9)}
    for row in rows:
        split = words(row.text)
        assert not any(tuple(split[k : k + 10]) in benchmark for k in range(len(split) - 9))
    long = Counter(data[i : i + 200] for r in rows if r["copy"] == 1 for data in [r.text.encode()] for i in range(0, len(data) - 199))
    assert sum(n > 1 for n in long.values()) <= 0.001 * len(long)  # cuts can bring equal remains together
