"""Token counts and archives by exact comparison, trained models by held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from folders import data_dir
from fleetstream.llm import language_id, quality_model, token_counts, warc

MODEL = "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def counter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    with open(path, "rb") as file:
        return token_counts.TokenCounter(file.read(), chunk=50, overlap=8)


def test_spliced_counts_equal_whole_ones(counter):
    rng = random.Random(3)
    for _ in range(400):
        letters = rng.choice(["ab ", "a▁ \n", "aé😀漢字 \t", "    x", "abcdefghijklm nop the", "ﬁ½Ａ １", "漢"])
        text = "".join(rng.choices(letters, k=rng.randrange(600)))
        assert counter.count([text]) == [len(counter.processor.encode(text))]


def test_token_counts_of_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, None), (2, "", None), (3, "<s> a</s>", None), (3, "b", None)], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    found = sorted(map(tuple, token_counts.count_tokens(documents, path, limit=1).collect()))
    assert found[:2] == [(1, 0, 0, False), (2, 0, 0, False)] and [row[1] for row in found[2:]] == [1, 9]
    assert token_counts.count_tokens(documents.limit(0), path).count() == 0


def test_languages_of_held_out_documents(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language_id.document_languages(spark, data_dir("sf0.01")).where("held_out").join(documents.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 + 3!", "en"), (4, "é", None)], SCHEMA)
    model = language_id.learn_languages(documents, per_language=20)
    assert [row.lang_pred == "und" for row in language_id.predict_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert language_id.learn_languages(odd.where("doc_id < 0")) is None
    assert {row.lang_pred for row in language_id.predict_languages(odd, None).collect()} == {"und"}


def test_languages_of_short_texts(spark):
    # Made-up titles, all shorter than the windows that longer texts are learned from.
    titles = {"en": "the house with the white door", "fi": "yöllä järven jäällä kävelee"}
    rows = [(i, f"{titles[lang]} {i}", lang) for i, lang in enumerate(["en", "fi"] * 40)]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn_languages(documents)
    assert model is not None and model.languages == ["en", "fi"]
    assert {row.doc_id: row.lang_pred for row in language_id.predict_languages(documents, model).collect()} == {i: lang for i, _, lang in rows}


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    found = quality_model.document_quality_scores(spark, data_dir("sf0.01")).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["quality"] == found["predicted"]).mean() > 0.9
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "x" * 100_000, None)], SCHEMA)
    assert all(0 <= row.score <= 1 for row in quality_model.score_quality(odd, quality_model.QualityModel.new()).collect())
    assert quality_model.learn_quality(odd, labels.limit(0)) is None


def test_quality_gradients():
    rng = np.random.default_rng(0)
    features, first = rng.random((9, quality_model.N_FEATURES)), np.array([0, 1, 4, 9])
    labels, weights = np.array([1, 0, 1]), np.array([1.0, 2.0, 1.0])
    model = quality_model.QualityModel({name: x.astype(float) for name, x in quality_model.QualityModel.new().arrays.items()})

    def loss():
        score = model.forward(features, first)["score"]
        return -(weights * (labels * np.log(score) + (1 - labels) * np.log(1 - score))).sum() / weights.sum()

    for name, gradient in model.gradients(features, first, labels, weights).items():
        at = (0,) * gradient.ndim
        model.arrays[name][at] += 1e-5
        above = loss()
        model.arrays[name][at] -= 2e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, rel=1e-3, abs=1e-9)
        model.arrays[name][at] += 1e-5


def test_archive_round_trip(spark, scratch):
    # Made-up pages: equal payloads above and below the limit, odd addresses, and a repeated row.
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    pages = [(i, f"http://www.site{i % 7}.example.com:80/p{i}?q={i}", f"{long}{i % 5}" if i % 2 else short) for i in range(40)]
    pages += [(100, None, None), (101, "", ""), (102, "http://[bad", long), (103, "no address", long), (103, "no address", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = warc.write_archive(frame, f"file://{scratch}")
    last = {html: max(i for i, _, x in pages if x == html) for _, _, html in pages if html and len(html.encode()) >= 1000}
    expected = []
    for i, _, html in pages:
        data, of = (html or "").encode(), last.get(html, i)
        expected.append((i, len(data), hashlib.sha1(data).hexdigest(), "response" if of == i else "revisit", None if of == i else of))
    assert sorted(map(tuple, warc.read_archive(archive).collect()), key=repr) == sorted(expected, key=repr)
    [(fields, payload)] = archive.find(pages[3][1])
    assert fields["WARC-Record-ID"] == "<urn:page:3>" and (fields["WARC-Type"] == "revisit" or payload.decode() == pages[3][2])
    assert archive.find("http://other.example.com/") == []
    assert warc.read_archive(warc.write_archive(frame.limit(0), f"file://{scratch}/none")).count() == 0


def test_archive_finds_what_follows_a_url_with_many_captures(spark, scratch, monkeypatch):
    # Made-up pages: each of three addresses fills several index files and has one other address after it.
    monkeypatch.setattr(warc, "shuffle_partitions", lambda _: 30)
    pages = spark.range(903).selectExpr("id page_id", "concat('http://example.com/', id div 301, if(id % 301 = 300, 'z', '')) url", "'' html")
    archive = warc.write_archive(pages, f"file://{scratch}")
    archive_blocks = archive.directory.count()
    assert [len(archive.find(f"http://example.com/{i}{end}")) for i in range(3) for end in ("", "z")] == [300, 1] * 3
    # A lookup reads the directory of one or two files and a few of the blocks, and starts no further Spark job.
    blocks, read_block = [], warc.read_block
    monkeypatch.setattr(warc, "read_block", lambda *place: blocks.append(place) or read_block(*place))
    monkeypatch.setattr(type(archive.directory), "collect", None)
    first = next(archive.captures("http://example.com/1"))
    assert first[0]["WARC-Target-URI"] == "http://example.com/1" and len(blocks) <= 2 < archive_blocks
    assert archive.find("http://example.com/") == [] and archive.find("zz") == []


def test_url_keys():
    assert warc.url_key("https://www.Example.com/a?b=1") == "com,example,www)/a?b=1"
    assert warc.url_key("http://example.com") == "com,example)/"
    assert warc.url_key(None) == ""
