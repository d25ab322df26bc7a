"""Corpus operators on rows that share ids or texts, and on labels that few rows have. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetstream.llm import language_id, mixing, quality_rules, repeated_text
from fleetstream.llm.training import training_ids, training_rows
from fleetstream.llm.words import Texts

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so"]


def prose(rng, words):
    return " ".join(rng.choice(["the", "of", "and", *("".join(rng.choices(SYLLABLES, k=3)) for _ in range(6))]) for _ in range(words))


def test_a_rare_language_tag_sets_no_standard(spark):
    rng = random.Random(2)
    clean = [prose(rng, 160) for _ in range(60)]
    junk = [text.replace(" ", "&&& ") for text in clean[:3]] + [text.upper() for text in clean[3:6]]
    for odd_tags in (["en"] * 6, ["zz"] + ["en"] * 5, ["zz"] * 6, [None] * 6):
        rows = [(i, text, lang) for i, (text, lang) in enumerate(zip(clean + junk, ["en"] * 60 + odd_tags, strict=True))]
        kept = {r.doc_id for r in quality_rules.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
        assert kept == set(range(60))


def test_mix_meets_its_targets_with_null_and_repeated_ids(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(5, 60)) for _ in range(600)]
    rows = [(None, text, "a") for text in texts[:300]] + [(7, text, "b") for text in texts[300:]]
    rows += [(1, "one two three four", "c")] * 400 + [(None, None, "c")] * 5
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    plan = mixing.plan_mix(documents).collect()
    assert len(plan) == len(rows)
    taken = defaultdict(int)
    for row in plan:
        taken[row.source_size, row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert len(taken) == 3
    for (_, target), words in taken.items():
        assert words == pytest.approx(target, rel=0.03)
    assert Counter(map(tuple, plan)) == Counter(map(tuple, mixing.plan_mix(documents.repartition(3)).collect()))
    mixed = Counter()
    for row in mixing.mix(documents).collect():
        mixed[row.source] += len((row.text or "").split())
    assert sorted(mixed.values()) == sorted(taken.values())


def brute_repeats(texts, length):
    data = [(text or "").encode() for text in texts]
    count = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    for text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(gone, prepend=False) & gone).sum())
        yield len(text), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


def test_repeats_among_equal_rows(spark):
    rng = random.Random(6)
    shared = prose(rng, 60)
    texts = [prose(rng, 90) + shared, shared + prose(rng, 90), "x" * 700, "é" * 300 + prose(rng, 50), None, "ab" * 333, prose(rng, 200)]
    rows = [(3, texts[0])] * 4 + [(None, texts[1])] * 3 + [(i, text) for i, text in enumerate(texts)]
    found = repeated_text.repeat_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    expected = [(doc_id, *row) for (doc_id, _), row in zip(rows, brute_repeats([text for _, text in rows], 200), strict=True)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_cost_of_equal_rows_and_long_runs_is_linear(spark):
    text = prose(random.Random(7), 2500)
    took = {}
    for kind in ("warm-up", "different ids", "equal rows"):
        rows = [(i if kind == "different ids" else 1, text) for i in range(400)]
        begin = time.monotonic()
        assert {r.n_removed for r in repeated_text.repeat_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {len(text)}
        took[kind] = time.monotonic() - begin
    assert took["equal rows"] < 3 * took["different ids"] + 5
    assert len(repeated_text.segments(Texts(spark.createDataFrame([("a" * 2_000_000,)], "text string").toArrow()["text"].chunk(0)))["text"]) == 1
    run = spark.createDataFrame([(1, "a" * 2_000_000)], "doc_id long, text string")
    assert repeated_text.repeat_report(run).first().n_removed == 2_000_000


def test_long_runs_that_share_a_seed_may_exceed_one_index(spark):
    rng = random.Random(8)
    rows = [(i, "x" * (30_000 + i)) for i in range(80)] + [(80, prose(rng, 200)), (81, "y" * 2_200_000)]
    found = {r.doc_id: r for r in repeated_text.repeat_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert all(found[i].n_removed == found[i].n_bytes == len(text) and found[i].n_spans == 1 for i, text in rows if i != 80)
    assert found[80].n_removed == 0


def test_training_sample_is_bounded_and_keeps_its_labels(spark):
    rows = [(1, f"text {i}", "xx") for i in range(500)] + [(1, "unlabelled", None)] + [(i, f"other {i}", "yy") for i in range(2, 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    chosen = training_ids(documents.select("doc_id", "lang"), "lang", 10)
    sample = training_rows(documents.where("lang IS NOT NULL"), chosen.select("doc_id"), ["text", "lang"]).collect()
    assert len(sample) <= 20 and len({r.doc_id for r in sample}) == len(sample)
    assert {r.lang for r in sample if r.text.startswith("other")} == {"yy"}
    assert all(r.lang == "xx" for r in sample if r.doc_id == 1)


def test_language_model_does_not_depend_on_the_file_layout(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 400) if i % 2 else prose(rng, 400).replace("a", "ü"), ["en", "de"][i % 2]) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    first, second = (language_id.learn_languages(documents.repartition(n), per_document=2) for n in (1, 7))
    assert first.languages == second.languages and np.array_equal(first.output, second.output)
