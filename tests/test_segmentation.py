"""Dictionary segmentation against the best of all ways to cut a text."""

import math

import pytest
import regex

from conftest import data_dir
from emporium.operators import segmentation
from emporium.plans import queries

RUN = regex.compile(r"[\p{L}\p{N}]+")
HAN = regex.compile(r"\p{Han}")


def best_cut(run, words, total):
    """The most probable words, by the best cut of every prefix; longer first words win ties."""
    best = {len(run): (0.0, 0)}
    for i in range(len(run) - 1, -1, -1):
        piece = 1 if HAN.match(run[i]) else len(regex.match(r"\P{Han}+", run[i:])[0])
        options = [(math.log(0.5 / total) + best[i + piece][0], piece)]
        for size in range(1, min(7, len(run) - i) + 1):
            within = regex.fullmatch(r"\P{Han}{2}", run[i + size - 1 : i + size + 1])
            if run[i : i + size] in words and not within:
                options.append((math.log(words[run[i : i + size]] / total) + best[i + size][0], size))
        best[i] = max(options)
    found, i = [], 0
    while i < len(run):
        found.append(run[i : i + best[i][1]])
        i += best[i][1]
    return found


# A made-up dictionary.
WORDS = {"研究": 50, "研究生": 40, "生命": 60, "命": 5, "起源": 30, "t恤": 9, "5g手机": 7, "手机": 90, "机壳": 2, "壳": 3, "ok": 4}


def test_most_probable_words(spark):
    dictionary = spark.createDataFrame(list(WORDS.items()), "word string, freq long")
    texts = ["研究生命起源", "白T恤 5G手机壳", "book手机ok", "  ", None, "命" * 40 + "研究"]
    rows = spark.createDataFrame([("s", i, t) for i, t in enumerate(texts)], "source string, id int, text string")
    found = segmentation.segment(rows, dictionary).orderBy("id", "token_pos", "word_pos").collect()
    words = [[r.word for r in found if r.id == i] for i in range(len(texts))]
    assert words[:5] == [["研究", "生命", "起源"], ["白", "t恤", "5g手机", "壳"], ["book", "手机", "ok"], [], []]
    assert words[5] == ["命"] * 40 + ["研究"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_phrases_and_names_of_the_tables(spark, dataset):
    source = data_dir(dataset)
    words = {r.word.lower(): r.freq for r in spark.read.parquet(f"{source}/word_dict.parquet").collect()}
    total = sum(words.values())
    pages = queries.page_log(spark, source).where("page_id = 'good_list' AND item IS NOT NULL").collect()
    texts = [("search", r.log_id, r.item) for r in pages]
    texts += [("product", r.id, r.spu_name) for r in spark.read.parquet(f"{source}/dim_spu.parquet").collect()]
    want = {
        (kind, i, token, place, word) for kind, i, text in texts for token, run in enumerate(RUN.findall(text.lower()))
        for place, word in enumerate(best_cut(run, words, total))
    }
    found = queries.keyword_tokens_dictionary(spark, source)
    assert set(map(tuple, found.collect())) == want
    assert found.where("source = 'product' AND word_pos > 0").count() > 0
