"""The corpus operators on small made-up texts, against brute-force versions and round trips."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from emporium.llm import (
    decontamination,
    language_model,
    page_text,
    sentence_pieces,
    shingle_join,
    substring_dedup,
    text_quality,
    token_counts,
    token_files,
    url_templates,
)
from emporium.llm.scratch import new_folder

RANDOM = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(f"p{i}{',' if i % 9 == 8 else ''}" for i in range(60)) + "."
COPIED = " ".join(RANDOM.choices(WORDS, k=120))
TEXTS = [
    None, "", "   \n\t ", "one", "one two", "One  TWO", COPIED, COPIED, COPIED.replace("w", "W"), COPIED + " more words here",
    f"start of this. {PASSAGE} the end here", f"another text, {PASSAGE}\nlast line", "x" * 50_000, "a b c " * 5_000, "é 漢字 \x00 <|endoftext|> it's",
    *[" ".join(RANDOM.choices(WORDS, k=RANDOM.randint(1, 200))) for _ in range(40)],
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, word string, prefix string"
SPACES = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, an id that repeats, a row without an id, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 5 else None, "s", len(t or ""), 1, "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[20], (None, "text without an id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in sentence_pieces.encode_texts(docs.where("doc_id IS NOT NULL"), path).collect():
        assert row.ids == library.encode(TEXTS[row.doc_id] or "")
        assert row.decoded == library.decode(row.ids)
    assert sentence_pieces.piece_digests(empty, path).count() == 0
    model = sentence_pieces.load_model(path)
    texts = [" " * n + w for n in range(70) for w in ("", "the", "\n")] + ["".join(RANDOM.choices("thea \nx▁", k=90)) for _ in range(500)]
    assert [x.tolist() for x in model.encode(texts)] == library.encode(texts)


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library, folder = Tokenizer.from_file(path), new_folder(spark, "files")
    token_files.write_token_files(docs, folder, path, end_id=2)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda d: -1 if d is None else d)
    start = 0
    for row in rows:
        text = "text without an id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += len(row.ids)
    sums = {r.start: r.ids_crc32 for r in token_files.read_token_files(spark, folder, digest=True).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4")) for r in rows}
    folder = new_folder(spark, "files")
    token_files.write_token_files(empty, folder, path, end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_codes_are_short_and_complete():
    counts = np.array([1 << i for i in range(30)] + [0])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths.max() == 8 and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths[:-1]) == 1
    assert token_files.code_lengths(np.array([5, 1, 1, 2])).tolist() == [1, 3, 3, 2]


def test_line_token_counts_add_up(docs, empty):
    path = tokenizer("byte_bpe_50k.tiktoken")
    encoding = token_counts.load_ranks(path)[0]
    found = Counter()
    for row in token_counts.section_token_counts(docs.where("doc_id != 20"), path).collect():
        found[row.doc_id] += row.n_tokens
    assert found == Counter({i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(TEXTS) if i != 20})
    # tokens of 2, 4 and 2 bytes; the second has three of its bytes in the second section
    assert token_counts.attribute(np.array([2, 4, 2]), np.array([0, 3])).tolist() == [1, 2]
    assert token_counts.attribute(np.array([2, 4, 2]), np.array([0, 4])).tolist() == [2, 1]
    assert token_counts.section_token_counts(empty, path).count() == 0


def test_quality_counts(docs, empty):
    for row in text_quality.judge_quality(docs.where("doc_id IS NOT NULL")).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(SPACES, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(SPACES, line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert text_quality.judge_quality(empty).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, docs, empty, width, percent):
    base = RANDOM.choices(WORDS, k=150)
    copies = [" ".join(w if RANDOM.random() > p else "edit" + str(RANDOM.random()) for w in base) for p in [0.01] * 25 + [0.03] * 25]
    texts = dict(enumerate(TEXTS + copies))
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n long")
    found = shingle_join.near_duplicates(rows, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in texts}
    assert shingle_join.near_duplicates(docs).count() == docs.count()
    assert shingle_join.near_duplicates(empty).count() == 0


def test_near_duplicates_link_inside_a_group(spark):
    """The least id of three texts with equal prefixes is similar to neither of the others, which are to each other."""
    texts = []
    for tail in ("x y", "p q", "p r"):
        texts += [" ".join(f"t{i}w{k}" for k in range(20)) + f" {tail}" for i in range(60)]
    # One slice for each tail: shingles of a triple are then counted as rare, and its prefixes are often equal.
    rows = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 3), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(rows, width=3, percent=90).collect()}
    assert found == {i: i - 60 if i >= 120 else i for i in range(180)}


def test_histograms_never_hide_a_shared_shingle():
    """Also where a bin has more shingles than it counts."""
    numbers = np.random.default_rng(3)
    for size in (0, 5, 900, 60_000):
        a, b, both = (numbers.integers(-(1 << 63), (1 << 63) - 1, size) for _ in range(3))
        a, b = np.union1d(a[: size // 9], both), np.union1d(b, both)
        bins = [shingle_join.histogram(x).astype(int) for x in (a, b)]
        assert len(np.intersect1d(a, b)) <= min(len(a) - np.maximum(bins[0] - bins[1], 0).sum(), len(b) - np.maximum(bins[1] - bins[0], 0).sum())


def test_repeated_passages_stay_once(docs, empty):
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect() if r.doc_id != 20}
    assert PASSAGE in rows[10].text and "p30" not in rows[11].text
    assert rows[11].text.startswith("another text") and rows[11].text.endswith("last line")
    assert rows[11].n_chars == len(rows[11].text) and rows[0].text is None
    assert rows[30].text == TEXTS[30]
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_passages_go_as_an_all_pairs_search_says(spark, monkeypatch):
    """Runs of many documents, some twice in one; with and without runs that count as hot."""
    sentences = [" ".join(RANDOM.choices(WORDS, k=9)) + ". " for _ in range(60)]
    texts = [sentences[0] * 8, *["".join(sentences[(at + k) % 60] for at in RANDOM.choices(range(60), k=4) for k in range(5)) for _ in range(60)]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        parts = [part + ". " for part in text.split(". ")[:-1]]
        gone = set()
        for at in range(len(parts) - 2):
            run = tuple(parts[at : at + 3])
            if run in seen:
                gone |= {at, at + 1, at + 2}
            seen.add(run)
        expected[i] = "".join(part for at, part in enumerate(parts) if at not in gone)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (1, substring_dedup.HOT_RUNS):
        monkeypatch.setattr(substring_dedup, "HOT_RUNS", most)
        assert {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(rows).collect()} == expected


def test_passages_go_up_to_their_last_clause(spark):
    """Clauses of one to twelve words, or Chinese sentences without spaces; extra columns are named like the operator's own."""
    def passage():
        return "".join(" ".join(RANDOM.choices(WORDS, k=RANDOM.choice((1, 2, 5, 12)))) + RANDOM.choice((", ", ". ")) for _ in range(16))

    shared = [passage() for _ in range(30)]
    shared.append("".join("".join(chr(RANDOM.randint(0x4E00, 0x9000)) for _ in range(20)) + "。" for _ in range(10)))
    rows = [(i + 100 * copy, f"Begin {i} {copy}. {text}end {i} {copy}.", 1, 2) for i, text in enumerate(shared) for copy in (0, 1)]
    found = {r.doc_id: r.text for r in substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, doc int, runs int")).collect()}
    assert found == {i: text if i < 100 else f"Begin {i - 100} 1. end {i - 100} 1." for i, text, _, _ in rows}


def test_edit_distance_equals_the_table():
    def table(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    for _ in range(300):
        item, text = ("".join(RANDOM.choices("abc", k=RANDOM.randint(1, 12))) for _ in range(2))
        assert decontamination.best_match(item, text, 99) == table(item, text)


def test_benchmark_items_are_found_with_edits(spark, docs, empty):
    item = " ".join(f"question{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one"), (5, "never seen in any of the texts")], "item_id long, text string")
    texts = [(1, f"some words {item.upper()} and more"), (2, item.replace("question5", "quest5on")), (3, item[:60]), (4, None), (5, "One")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    found = {tuple(r) for r in decontamination.find_items(rows, benchmark).collect()}
    assert found == {(1, 1, 0), (2, 1, 2), (5, 4, 0)}
    assert [r.doc_id for r in decontamination.without_items(rows, benchmark).orderBy("doc_id").collect()] == [3, 4]
    assert decontamination.find_items(empty, benchmark).count() == 0
    assert decontamination.without_items(docs, benchmark.where("false")).count() == docs.count()


def test_pages_lose_their_template(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>Menu</nav><div class='box'>Follow us on every page</div>"
        "<div>{}<p>Body &amp; {} text<br>two&nbsp;lines<p>Next</div><div class='comments'>me too</div><script>x='</p>'</script><footer>f"
    )
    rows = [(i, f"http://a.example/{i}", page.format("<h2>Title</h2>", i)) for i in range(12)]
    rows += [(90, None, None), (91, "x", ""), (92, "http://b.example/", "<aside>s</aside><article><h1>A</h1><p>B <b>c</b></article><p>out")]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title\nBody & {i} text two lines\nNext" for i in range(12)} | {90: "", 91: "", 92: "A\nB c"}


def test_articles_in_named_layout_stay():
    def text(html):
        return page_text.parse(html)[0]

    for tag in ("main", "article"):
        assert text(f"<div class='content-sidebar-wrap'><{tag}><p>Body</p><div class='comments'>me too</div></{tag}></div>") == ["Body"]
    assert text("<article><p>Body</p><div class='comments'><article>me too</article></div></article>") == ["Body"]
    assert text("<main><div class='with sidebar'><article>Body</article></div></main>") == ["Body"]
    assert text("<article>Body</article><div class='comments'><article>me too</article></div>") == ["Body"]
    assert text("<div>Body</div><div class='related'><article>More</article></div>") == ["Body", "More"]
    assert text("<nav><article>Menu</article></nav><p>Body") == ["Body"]


def test_an_article_on_some_pages_of_a_large_site_stays(spark):
    page = "<div>Site name</div><div>{}</div><p>Page {}"
    rows = [(i, f"http://a.example/{i}", page.format("Copied article" if i < 10 else f"Article {i}", i)) for i in range(100)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{'Copied article' if i < 10 else f'Article {i}'}\nPage {i}" for i in range(100)}


def test_boxes_that_recur_inside_articles_go(spark):
    """The box has no telling class. One host has it on all pages, the other on one; ten pages of the third are copies of an article."""
    page = "<article><h1>Title {0}</h1><p>A text of its own, number {0}, with many words</p><div class='x1'>Follow the <b>site</b></div></article>"
    copy = "<article><h1>{}</h1><section>This article was copied to all pages</section></article>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(20, "http://b.example/", page.format(20))]
    rows += [(30 + i, f"http://c.example/{i}", copy.format(i)) for i in range(12)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = "Title {0}\nA text of its own, number {0}, with many words"
    assert found == (
        {i: own.format(i) for i in range(12)}
        | {20: own.format(20) + "\nFollow the site"}
        | {30 + i: f"{i}\nThis article was copied to all pages" for i in range(12)}
    )


def test_classes_tell_only_by_all_their_words():
    def text(html):
        return page_text.parse(html)[0]

    assert text("<main><div class='elementor-widget'><p>Whole article</p></div></main>") == ["Whole article"]
    assert text("<article><section id='related-work'>A</section><div class='share-price'>B</div></article>") == ["A", "B"]
    assert text("<article>A<div class='x comments-area'>B</div><div id='cookie_notice'>C</div></article>") == ["A"]
    assert text("<article><p>A <span hidden>B</p></article>") == ["A"]


def test_deeply_nested_pages_take_linear_time():
    for tag in ("div", "b"):
        blocks, subtrees = page_text.parse(f"<{tag}>" * 300_000 + "text" + "</i>" * 300_000)
        assert blocks == ["text"] and len(subtrees) == (300_000 if tag == "div" else 0)


def test_no_pages(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_urls_by_rule_and_template(spark):
    rows = [(i, f"http://H.Example.org/bad/{i}", True if i % 2 else None) for i in range(200)]
    rows += [(1000 + i, f"http://h.example.org/good/{i}?q", False if i % 2 else None) for i in range(200)]
    rows += [(2000, "https://www.site.com/en/1#x", None), (2001, None, None), (2002, "no scheme", None), (2003, "http://site.com", None)]
    rules = [("com", "/", "allow"), ("site.com", "/en/", "block"), ("www.site.com", "/en/", "allow")]
    found = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), rules).collect()}
    assert len(found) == len(rows)
    assert all(found[i].verdict == "block" and found[1000 + i].verdict == "allow" for i in range(200))
    assert (found[2000].host, found[2000].path, found[2000].rule) == ("www.site.com", "/en/1", "www.site.com/en/")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (2001, 2002, 2003)] == [("", "", None), ("", "", None), ("site.com", "", None)]


def test_a_bad_section_of_a_large_host_is_blocked(spark):
    """One of 150 sections of equal size: each has less than a hundredth of the host's urls."""
    rows = [(i, f"http://large.example/s{chr(97 + i % 150 // 26)}{chr(97 + i % 150 % 26)}/{i}", i % 150 == 7) for i in range(4500)]
    found = url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), []).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(7, 4500, 150))


def judged(spark, rows):
    found = url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad boolean"), []).collect()
    assert len(found) == len(rows)
    return {r.page_id for r in found if r.verdict == "block"}


def test_one_good_label_frees_no_section(spark):
    rows = [(i, f"http://bad.example/main/{i}", True) for i in range(2000)]
    rows += [(3000 + i, f"http://bad.example/part/{i}", False if i == 0 else None) for i in range(40)]
    rows += [(5000 + i, f"http://good.example/{i}", False) for i in range(9000)]
    assert judged(spark, rows) == {*range(2000), *range(3000, 3040)}


def test_sections_that_differ_only_below_stay_apart(spark):
    """Both sections, and both names below them, have as many good pages as bad ones."""
    kinds = [("a/x", False), ("b/y", False), ("a/y", True), ("b/x", True)]
    rows = [(i, f"http://site.example/{kinds[i % 4][0]}/{i}", kinds[i % 4][1]) for i in range(400)]
    assert judged(spark, rows) == {i for i in range(400) if i % 4 > 1}


def test_no_urls(spark):
    assert judged(spark, []) == set()


def test_model_beats_word_counts_on_held_out_texts(spark, empty):
    from pyspark.sql import functions as F

    def text(letter):  # two made-up languages
        return " ".join(letter + str(min(RANDOM.randrange(60), RANDOM.randrange(60))) for _ in range(100))

    rows = [(i, text("ab"[i % 2])) for i in range(1500)] + [(5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 1501 and len(held) == 300
    assert sum(r.score > r.base_score for r in held) > 0.95 * len(held)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_word_classes_grow_with_the_corpus(spark):
    counts = [(i * 977, n) for i, n in enumerate([40] * 600 + [1] * 3000)]
    small, large = (language_model.make_vocabulary(spark.createDataFrame(c, "word long, n long")) for c in (counts[500:], [(w, n * 100) for w, n in counts]))
    assert (small.word_classes, large.word_classes) == (255, 600)
    assert len(large.share) == 1 + 600 + language_model.ENDINGS


def test_remembered_sums_change_no_probability(monkeypatch):
    """With far fewer places than contexts."""
    monkeypatch.setattr(language_model, "SUMS_HELD", 7)
    numbers = np.random.default_rng(4)
    model, known = language_model.Model(np.full(30, 1 / 30)), language_model.ContextSums()
    for _ in range(3):
        one, two = numbers.integers(0, 30, (2, 50))
        found = [np.exp(model.log_probabilities(np.full(50, c), one, two, known)) for c in range(30)]
        assert np.allclose(sum(found), 1, atol=1e-4)


def test_all_stages_take_odd_rows(spark, docs, tmp_path):
    spark.createDataFrame([(1, "some benchmark item that no text contains")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in kept)[20] == 1 and {6, 7, 8} & {r.doc_id for r in kept} == {6}
