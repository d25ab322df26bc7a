"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F

from fleetstream.llm import decontamination, license_scan, mixing, quality_rules, repeated_text, simhash
from fleetstream.llm.components import connected_components
from fleetstream.llm.run_index import repeated_starts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED, WORD = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, text_hash int"


def words(text, pattern=WORD):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near-copies, shared passages, and odd ones."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdéß") for _ in range(rng.randrange(1, 8))) for _ in range(400)] + ["the", "of", "And"]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randrange(60, 400))) for _ in range(40)]
    near = [prose[0].replace(" ", "\n", i) for i in range(5)] + [prose[0] + f" end{i}" for i in range(10)]
    shared = [f"{prose[i][:150]} {prose[1][:330]} {prose[i + 1][:90]}" for i in range(8)]
    odd = [None, None, "", "", " \n\t", "x", "one two", "\0" * 450, "ab" * 300, "a b " * 200, "漢字" * 200, "\x0b a b \x1c c", "A" * 100_000 + " " + "zz " * 9000]
    notices = ["All Rights\nreserved. CC-BY", "gnu general public license, the lesser public license", "x Licensed under CC BY-NC 4.0. y"]
    return prose + near + shared + odd + notices + prose[3:6]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, ["en", None, "de"][i % 3], ["a", None, "b", "ü"][i % 4], "mine", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_quality_measures(documents, nothing, texts):
    found = by_id(quality_rules.quality_report(documents))
    for i, text in enumerate(texts):
        split = re.findall(SPACED, text or "")
        windows = Counter(zip(split, split[1:], split[2:], strict=False))
        covered = {k + j for k in range(len(split) - 2) if windows[tuple(split[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(SPACED, x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(split), sum(map(len, split)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(split) < 50 or 100 * len(covered) > 50 * len(split))
        assert not (row.base_failed and row.kept)
    assert quality_rules.quality_report(nothing).count() == 0
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, row in found.items() if row.kept}


def test_unlike_texts_are_rejected(spark):
    rng = random.Random(1)
    syllables = ["ka", "lo", "mi", "ru", "te"]
    clean = [" ".join(rng.choice(["the", "of", "and", *("".join(rng.choices(syllables, k=3)) for _ in range(6))]) for _ in range(120)) for _ in range(60)]
    junk = [text.replace(" ", "&&& ") for text in clean[:4]] + [text.upper() for text in clean[4:8]]
    rows = [(i, text, "en", None, None, None) for i, text in enumerate(clean + junk)]
    found = by_id(quality_rules.quality_report(spark.createDataFrame(rows, SCHEMA)))
    assert [i for i, row in found.items() if row.kept and i >= len(clean)] == []
    assert all(found[i].kept for i in range(len(clean)))


def test_fingerprints_and_groups(documents, nothing, texts):
    prints = []
    for text in texts:
        split = words(text, SPACED)
        shingles = [" ".join(split[k : k + 3]) for k in range(max(1, len(split) - 2))] if split else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    for limit in (4096, 2):  # 2: groups count as too large for one task
        found = by_id(simhash.near_duplicates(documents, group=limit))
        assert [found[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == prints
        assert [found[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(nothing).count() == 0
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_stages_tell_rows_with_the_same_id_apart(spark, texts):
    rows = [(7, texts[1]), (7, texts[1]), (7, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (3, texts[1]), (None, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in simhash.drop_near_duplicates(documents).collect()]
    assert Counter(kept[:]) - Counter([(None, None), (None, "")]) == Counter([(3, texts[1]), (7, texts[2]), (None, texts[3])])
    assert len(kept) == 4  # one of the two without words stays
    items = spark.createDataFrame([(1, texts[3]), (2, texts[1])], "item_id long, text string")
    left = [tuple(row) for row in decontamination.drop_contaminated(documents, items).collect()]
    assert Counter(left) == Counter([(7, texts[2]), (None, texts[2]), (None, None), (None, "")])


def test_masks_cover_every_pair():
    rng = random.Random(2)
    for radius in (1, 2, 3, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            change = sum(1 << bit for bit in rng.sample(range(64), radius))
            assert any(not mask & change for mask in masks)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (2, 1)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_repeated_starts():
    rng = random.Random(1)
    for _ in range(150):
        letters = rng.choice([b"a", b"ab", b"\0a", bytes(range(256))])
        pool = [bytes(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(4)]
        strings = [b"".join(rng.choices(pool, k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 12))]
        length = rng.randrange(1, 40)
        count = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        for s, found in zip(strings, repeated_starts(strings, length), strict=True):
            assert found.tolist() == [i + length <= len(s) and count[s[i : i + length]] > 1 for i in range(len(s))]
        once = list(dict.fromkeys(strings))
        copied = repeated_starts(once, length, [strings.count(s) for s in once])
        assert [x.tolist() for x in copied] == [dict(zip(strings, map(np.ndarray.tolist, repeated_starts(strings, length)), strict=True))[s] for s in once]


def test_repeated_passages(documents, nothing, texts):
    data = [(text or "").encode() for text in texts]
    count = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    left = []
    for x in data:
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - 199):
            if count[x[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left.append((len(x), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), bytes(np.frombuffer(x, np.uint8)[~gone])))
    for crowd in (2800, 1):  # 1: seeds count as too frequent for one index
        found = by_id(repeated_text.repeat_report(documents, crowd=crowd))
        for i, (size, removed, spans, rest) in enumerate(left):
            assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, found[i].kept_sha256) == (size, removed, spans, hashlib.sha256(rest).hexdigest())
    assert repeated_text.repeat_report(nothing).count() == 0
    cut = repeated_text.remove_repeats(documents)
    assert cut.columns == documents.columns
    assert {i: row.text for i, row in by_id(cut).items()} == {i: None if texts[i] is None else rest.decode(errors="ignore") for i, (*_, rest) in enumerate(left)}


def test_contamination(spark, documents, nothing, texts):
    items = [(1, " ".join(words(texts[2])[20:45])), (2, "ONE two"), (3, None), (4, "..."), (10, texts[5]), (10, texts[5]), (None, " ".join(words(texts[7])[:12]))]
    windows: dict = {}
    for name, text in items:
        split = words(text)
        for k in range(max(1, len(split) - 9) if split else 0):
            windows.setdefault(tuple(split[k : k + 10]), set()).add(str(name) if name else None)
    found = by_id(decontamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string")))
    for i, text in enumerate(texts):
        split, hit, names = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(split) - size + 1):
                if tuple(split[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(split[k : k + size])]
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(split), len(hit), sorted(names - {None}))
    nobody = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(documents, nobody).where("n_hit > 0").count() == 0
    assert decontamination.contamination(nothing, nobody).count() == 0


def test_phrases_with_slack():
    places = [np.array([5, 50]), np.array([7, 51]), np.array([8, 90])]
    assert decontamination.phrase_places(places).tolist() == []
    assert decontamination.phrase_places(places, slack=1).tolist() == [5]


def test_passages_of_each_block_are_written(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"the quick brown fox {i} jumps") for i in range(6)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"brown fox {i}") for i in range(6)], "item_id long, text string")
    index = decontamination.build_index(documents)
    whole = decontamination.find_passages(index, items)
    written, write = [], decontamination.materialize
    monkeypatch.setattr(decontamination, "QUERY_WORDS", 8)
    monkeypatch.setattr(decontamination, "materialize", lambda found, name: written.append(name) or write(found, name))
    blocks = decontamination.find_passages(index, items)
    assert len(written) == 4  # three blocks of two items, and what is left
    assert whole.count() == 6 and sorted(blocks.collect()) == sorted(whole.collect())


def test_licenses(documents, nothing, texts):
    phrases = {tuple(k.split()): v for k, v in license_scan.PHRASES.items()}
    found = by_id(license_scan.scan_licenses(documents))
    for i, text in enumerate(texts):
        split = words(text)
        places = [(label, k) for k in range(len(split)) for phrase, label in phrases.items() if tuple(split[k : k + len(phrase)]) == phrase]
        assert (found[i].n_words, sorted(map(tuple, found[i].places))) == (len(split), sorted(places))
    assert {s.label for row in found.values() for s in row.spans} == {"cc-by-nc-4.0"}
    assert license_scan.scan_licenses(nothing).count() == 0


def test_each_notice_has_its_own_label():
    import pyarrow as pa

    _, _, spans = license_scan.LicenseScanner().scan(pa.array([text for _, text in license_scan.NOTICES]))
    assert [{s.label for s in found} for found in spans] == [{label} for label, _ in license_scan.NOTICES]
    assert {"isc", "zlib", "bsl-1.0", "unlicense", "epl", "agpl"} <= {label for label, _ in license_scan.NOTICES}


def test_notice_with_a_change_is_still_found():
    import pyarrow as pa

    notice = dict(reversed(license_scan.NOTICES))["mit"]
    text = "intro " + " ".join(notice.replace("free of charge", "gratis").split())
    _, _, spans = license_scan.LicenseScanner().scan(pa.array([text, None]))
    assert [s.label for s in spans[0]] == ["mit"] and not spans[1]


def test_stray_words_of_a_notice_do_not_hide_its_rest():
    import pyarrow as pa

    # A made-up insertion that repeats the notice's last words.
    notice = next(text for _, text in license_scan.NOTICES if text.startswith("Permission is hereby granted"))
    text = notice.replace("to deal in the Software", "to deal in the Software (and in copies of the Software)")
    _, _, [found, twice] = license_scan.LicenseScanner().scan(pa.array([text, f"{text}. {text}"]))
    assert [(s.label, s.first, s.covered) for s in found] == [("mit", 0, 1)]
    assert [(s.label, s.first) for s in twice] == [("mit", 0), ("mit", len(words(text)))]


def test_mix(documents, nothing, texts):
    sizes = [len(re.findall(SPACED, text or "")) for text in texts]
    names = sorted({["a", None, "b", "ü"][i % 4] for i in range(len(texts))}, key=lambda x: (x is None, x))
    total = {name: sum(size for i, size in enumerate(sizes) if ["a", None, "b", "ü"][i % 4] == name) for name in names}
    target, free, left = {}, dict(zip(names, [1, 2, 3, 1], strict=True)), float(sum(sizes))
    while True:  # give shares, fix the sources that exceed their limit, and share the rest again
        share = {name: left * weight / sum(free.values()) for name, weight in free.items()}
        full = [name for name in free if share[name] > 3 * total[name]]
        if not full:
            break
        for name in full:
            target[name] = 3.0 * total[name]
            left -= target[name]
            del free[name]
    target |= share
    found = by_id(mixing.plan_mix(documents))
    for i, size in enumerate(sizes):
        name = ["a", None, "b", "ü"][i % 4]
        assert (found[i].size, found[i].source_size) == (size, total[name])
        assert found[i].target == pytest.approx(target[name])
        copies = found[i].taken / size if size else 0
        assert copies in (0, int(target[name] / total[name]), int(target[name] / total[name]) + 1)
    taken = Counter(row.doc_id for row in mixing.mix(documents).collect())
    assert all(taken[i] * size == found[i].taken for i, size in enumerate(sizes))
    assert mixing.plan_mix(nothing).count() == mixing.mix(nothing).count() == 0


def test_mix_comes_near_its_targets(spark):
    """Lengths differ by a factor of 200, so a single draw would often be off by more than this."""
    rows = [(i, "ab"[i % 5 == 0], "word " * (1 + i * i * 37 % 200)) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    for source in mixing.plan_mix(documents.withColumn("text", F.trim("text"))).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert source.taken == pytest.approx(source.target, rel=0.03)
