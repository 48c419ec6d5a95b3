"""Each stage of the corpus pipeline on documents made up for these tests, with extra columns whose names the stages use themselves."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm import language_id, main_text
from rollbook.llm.packing import TokenCoder

EXTRA = ["score", "text_key", "first_id", "leak_id", "place"]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(words(9, 40)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    """A text and its near copy, two texts that share a passage, a leaked benchmark item, and texts without words or letters."""
    base, passage = words(1, 120), " ".join(words(2, 70))
    texts = [
        " ".join(base), " ".join([*base[:60], "changed", *base[61:]]), f"{' '.join(words(3, 90))} {passage}", f"{passage} {' '.join(words(4, 90))}",
        f"{' '.join(words(5, 50))} {' '.join(words(9, 40))}", None, "12 ½ ²", " ".join(words(6, 80)),
    ]
    rows = [(i, t, "xx", "s", len(t or ""), *[f"{c} {i}" for c in EXTRA]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [("language", [0, 1, 2, 3, 4, 7]), ("similar documents", [0, 2, 3, 4, 5, 6, 7]), ("repeated passages", list(range(8))), ("benchmark leaks", [0, 1, 2, 3, 5, 6, 7])],
)
def test_stage_keeps_all_columns(spark, root, docs, stage, kept):
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, root)
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows, before = {r.doc_id: r for r in out.collect()}, {r.doc_id: r for r in docs.collect()}
    assert sorted(rows) == kept
    assert all(rows[i][c] == f"{c} {i}" for i in kept for c in EXTRA)
    changed = {i for i in kept if rows[i].text != before[i].text}
    assert len(changed & {2, 3}) == (stage == "repeated passages") and changed <= {0, 1, 2, 3}


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(0, "½ ² 12"), (1, "é"), (2, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([("xx", "some text é")], "lang string, text string")
    assert [r.lang_pred for r in language_id.identify(docs, language_id.learn_languages(labelled)).orderBy("doc_id").collect()] == ["und", "xx", "und"]


def test_token_ids_equal_the_plain_call():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, coder = Tokenizer.from_file(path), TokenCoder(path)
    for text in ["<|endoftext|> hi", "one<|endoftext|>two", "Don't stop, 12 é", " a  b\n", ""]:
        assert [int.from_bytes(coder.encode(text)[i : i + 4], "little") for i in range(0, len(coder.encode(text)), 4)] == plain.encode(text, add_special_tokens=False).ids


def test_headlines_and_class_words_of_articles():
    text = ", ".join(["some words of an article"] * 6)
    assert main_text.main_text(f"<body><h1>Head line</h1><div><p>{text}</p><p>{text}</p></div></body>") == f"Head line {text} {text}"
    page = f'<article><p class="job search">{text}</p><p class="cookie-notice">no</p><div class="comments"><p>no, {text}</p></div></article>'
    assert main_text.main_text(page) == text
