"""Classifiers and the pipeline: held-out accuracy on small tables.  All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from rigflow.llm import html_text, quality, toxicity
from rigflow.llm.samples import label_share, labelled_texts

SYLLABLES = "er th an on re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()
CALM = ["".join(random.Random(k).choices(SYLLABLES, k=random.Random(-k).randint(1, 4))) for k in range(2000)]


def _texts(seed: int, count: int, insults: list[str]) -> tuple[list[str], list[int]]:
    pick = random.Random(seed)
    texts, labels = [], []
    for number in range(count):
        words = pick.choices(CALM, k=pick.randint(15, 120))
        if number % 2:
            for place in pick.sample(range(len(words)), 3):
                words[place] = pick.choice(insults)
        texts.append(" ".join(words))
        labels.append(number % 2)
    return texts, labels


def test_toxicity_knows_misspelt_insults_that_it_never_saw():
    model = toxicity.fit_toxicity_model(*_texts(1, 400, ["blockheaded", "numbskulls", "dimwitted"]))
    texts, labels = _texts(2, 200, ["blockheadedd", "numbskulll", "dimwittedly"])
    right = sum((model.score(text) >= 0.5) == label for text, label in zip(texts, labels))
    assert right >= 180
    assert 0 <= model.score("") < 0.5


def test_quality_tells_junk_from_prose():
    good, _ = _texts(3, 200, CALM)
    junk = [" ".join(f"{word}{random.Random(k).choice(['$$$', '%%%', '###'])}" for word in text.split()) for k, text in enumerate(good)]
    model = quality.fit_quality_model([*good[:100], *junk[:100]], [1] * 100 + [0] * 100)
    assert all(model.probability(text) > 0.5 for text in good[100:])
    assert all(model.probability(text) < 0.5 for text in junk[100:])


def test_quality_is_calibrated_to_the_share_of_good_texts():
    texts, labels = _texts(7, 400, ["good", "fine", "sound"])
    # Half of the labels say nothing about the text, so chances stay away from 0 and 1.
    noisy = [label if random.Random(number).random() < 0.6 else number // 2 % 2 for number, label in enumerate(labels)]
    for share in (0.2, 0.8):
        model = quality.fit_quality_model(texts, noisy, share)
        chances = [model.probability(text) for text in texts]
        ones = [chance for chance, label in zip(chances, noisy) if label]
        zeros = [chance for chance, label in zip(chances, noisy) if not label]
        mean = share * sum(ones) / len(ones) + (1 - share) * sum(zeros) / len(zeros)
        assert mean == pytest.approx(share, abs=0.1)


def test_long_texts_do_not_crowd_out_a_class(spark):
    documents = spark.createDataFrame([(k, "x" * (500 if k % 10 else 5)) for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k // 10 % 2) for k in range(200)] + [(500, None)], "doc_id long, toxic int")
    texts, found = labelled_texts(documents, labels, "toxic", rows_per_class=8, longest=100)
    assert texts == ["xxxxx"] * 16 and sum(found) == 8
    assert label_share(labels, "toxic") == 0.5 and label_share(labels.limit(0), "toxic") is None


def test_samples_are_bounded_and_leave_out_unlabelled_rows(spark):
    documents = spark.createDataFrame([(k, "x" * k if k else None, 1) for k in range(20)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(k, k % 3 if k % 3 < 2 else None) for k in range(25)], "doc_id long, toxic int")
    texts, found = labelled_texts(documents, labels, "toxic", rows_per_class=4, longest=15)
    assert len(texts) == len(found) <= 8 and all(text is not None and len(text) <= 15 for text in texts)
    assert labelled_texts(documents.limit(0), labels, "toxic") == ([], [])


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<article><h1>Pumps &amp; rods {0}</h1><p>First   paragraph<br>of page {0} about a pump that runs well.<p>Second <b>paragraph</b> of page {0}.</article>
<div class="comments"><p>A reader wrote {0} words.</p></div><footer>&copy; site {0}</footer>"""


@pytest.fixture(scope="module")
def labeller():
    return html_text.fit_block_labeller([PAGE.format(number) for number in range(60)])


def test_article_text(spark, labeller):
    rows = [(1, PAGE.format("x"), "own"), (2, None, None), (3, "", ""), (4, "<script>never closed", "a"), (5, PAGE.format("x"), "again")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {row["page_id"]: row["text"] for row in html_text.extract_text(pages, labeller).collect()}
    article = "Pumps & rods x\nFirst paragraph of page x about a pump that runs well.\nSecond paragraph of page x."
    assert found == {1: article, 2: "", 3: "", 4: "", 5: article}
    assert html_text.extract_text(pages.limit(0), labeller).count() == 0


def test_pipeline_removes_what_each_stage_is_for(spark, tmp_path):
    texts, labels = _texts(5, 200, ["blockheaded", "numbskulls", "dimwitted"])
    leak = " ".join(f"question{k}" for k in range(20))
    extra = [texts[0] + " " + leak, " ".join(f"copy{k}" for k in range(60)), " ".join(f"copy{k}" for k in range(61)), 'token = "0123456789abcdef0123456789abcdef"', None]
    rows = [(k, text, "en", "s", len(text or "")) for k, text in enumerate([*texts, *extra])]
    tables = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tables, "documents.parquet"))
    spark.createDataFrame([(k, 1, label) for k, label in enumerate(labels)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tables, "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(tables, "benchmark.parquet"))
    kept = {row["doc_id"]: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert not any(labels[k] for k in kept if k < len(labels))
    assert sum(not label for label in labels) - 2 <= sum(k < len(labels) for k in kept)
    assert 200 not in kept and {201, 203, 204} <= set(kept) and 202 not in kept
    assert kept[204]["n_tokens"] == 0 and kept[203]["n_tokens"] < 12


def test_sampled_pages_are_those_with_the_smallest_hashes(spark):
    pages = [f"<p>{number % 40}</p>" for number in range(60)] + ["x" * 500, None]
    table = spark.createDataFrame([(page,) for page in pages], "html string").repartition(5)
    hashes = {row[0]: row[1] for row in table.selectExpr("html", "xxhash64(html)").collect()}
    expected = sorted((page for page in pages[:60]), key=hashes.get)[:25]
    assert html_text.sample_pages(table, count=25, longest=100) == expected
    assert html_text.sample_pages(table.limit(0)) == []
