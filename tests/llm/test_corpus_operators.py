"""Corpus operators against direct results on small rows. All texts are made up for the tests."""

from __future__ import annotations

import datetime
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from qualitas.llm import exact_duplicates, mixing, near_duplicates, packing, page_text, repeated_passages, toxicity, url_filters, vector_search
from qualitas.llm.huffman import Codebook, code_lengths
from qualitas.llm.words import gram_hashes
from qualitas.operators.hash_cells import split_by_keys

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string, size string"


def _docs(spark):
    long = " ".join(WORDS)
    rows = [
        (1, long, "a", "x"), (2, long + "  ", "a", None), (3, long.replace("w7 ", "other "), "b", "x"),
        (4, None, None, "x"), (5, "", "a", "x"), (6, "one two", "b", "x"), (7, "ONE two", "b", "x"),
        (8, "pre " + " ".join(WORDS[:40]) + " post", "b", "x"), (9, "again " * 90, "b", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_equal_texts_stay_apart_when_only_their_digest_is_equal(spark):
    docs = spark.createDataFrame([(1, "a  b"), (2, "a b"), (3, "c d"), (4, None), (5, "")], "doc_id long, text string")
    rows = exact_duplicates.find_copies(spark, docs, digest=lambda text: F.length(text).cast("string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        1: (1, 2, True), 2: (1, 2, False), 3: (3, 1, True), 4: (4, 2, True), 5: (4, 2, False),
    }
    assert exact_duplicates.drop_copies(spark, docs).count() == 3


def test_near_duplicates_link_similar_texts_only(spark):
    rows = near_duplicates.find_clusters(spark, _docs(spark)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}
    assert {r.doc_id: r.n_shingles for r in rows}[9] == 1


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for family in range(12):
        words = [f"f{family}x{i}" for i in range(int(rng.integers(20, 120)))] + (passage if family % 2 else [])
        for _ in range(12):
            edited = list(words)
            for place in rng.integers(0, len(words), int(rng.integers(0, 5))):
                edited[place] = f"e{rng.integers(1000)}"
            texts.append(" ".join(edited[int(rng.integers(0, 6)) :]))
            words = edited if rng.random() < 0.5 else words
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    name = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if 100 * len(x & sets[j]) >= 75 * len(x | sets[j]) and name[i] != name[j]:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.find_clusters(spark, docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(name))
    assert 12 < len(set(name)) < len(texts) / 2


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.find_clusters(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_windows_are_removed_everywhere(spark):
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(spark, _docs(spark)).collect()}
    assert rows[8].kept == "pre post"
    assert rows[9].n_removed == 90
    assert rows[1].n_removed == 400 and rows[3].kept == "w0 w1 w2 w3 w4 w5 w6 other"
    assert rows[4].n_words == 0 and rows[6].kept == "one two"


def _repeats(texts, window=35):
    """The words that no repeated window covers, by a count of all windows."""
    texts = [(text or "").split() for text in texts]
    counts = Counter(tuple(words[i : i + window]) for words in texts for i in range(len(words) - window + 1))
    for words in texts:
        gone = {i + k for i in range(len(words) - window + 1) if counts[tuple(words[i : i + window])] > 1 for k in range(window)}
        yield len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.mark.parametrize("group_rows", [50_000, 3])
def test_repeated_windows_match_a_count_of_all_windows(spark, group_rows):
    rng = np.random.default_rng(8)
    passages = [" ".join(f"p{n}" for n in rng.integers(0, 50, size)) for size in (34, 35, 60, 120)]
    texts = [None, "", "few words", *passages, passages[2], "on and on " * 40]
    for _ in range(60):
        own = [" ".join(f"o{n}" for n in rng.integers(0, 500, size)) for size in rng.integers(0, 80, 3)]
        texts.append(f"{own[0]}  {passages[rng.integers(4)]}\n{own[1]} {passages[rng.integers(4)][40:]} {own[2]}")
    ids = [None, None, *[i // 2 for i in range(2, len(texts))]]  # ids are absent or repeated
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    rows = repeated_passages.remove_repeats(spark, docs, group_rows=group_rows).collect()
    expected = Counter((i, *row) for i, row in zip(ids, _repeats(texts), strict=True))
    assert Counter(tuple(row) for row in rows) == expected


def test_short_texts_are_searched_for_repeats_together(monkeypatch):
    calls = []
    monkeypatch.setattr(repeated_passages, "gram_hashes", lambda *given: calls.append(1) or gram_hashes(*given))
    texts = [" ".join(f"w{(i * k) % 97}" for k in range(40 + i)) for i in range(1, 60)]

    def anchors(*batches):
        found = Counter()
        for batch in repeated_passages._anchors(35)(pa.record_batch({"text": batch}) for batch in batches):
            found.update(dict(zip(*batch.to_pydict().values(), strict=True)))
        return found

    together = anchors(texts)
    assert len(calls) == 1
    assert together == anchors(*[[text] for text in texts])


def test_subtrees_follow_inner_nodes_only(monkeypatch):
    followed, factorize = [], repeated_passages.pd.factorize
    monkeypatch.setattr(repeated_passages.pd, "factorize", lambda values: followed.append(len(values)) or factorize(values))
    words = np.append(np.arange(1000), np.arange(100, 140))  # 40 of the words come again at the end
    repeats = repeated_passages._deep_nodes(words, np.arange(len(words) - 34), 35)
    assert np.flatnonzero(repeats).tolist() == [*range(100, 106), *range(1000, 1006)]
    assert max(followed[1:]) < 80


def test_mix_repeats_documents_within_the_limit(spark):
    rows = mixing.sample_copies(spark, _docs(spark)).collect()
    assert len(rows) == 9 and all(0 <= r.copies <= 3 for r in rows)
    assert sorted(rows) == sorted(mixing.sample_copies(spark, _docs(spark)).collect())


def test_vector_search_matches_all_inner_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (60, 8)).tolist() + [[1] * 8] * 20
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1, 2])]
    found = vector_search.nearest(spark, spark.createDataFrame(rows, "vec_id long, vector array<int>"), F.col("vec_id") % 20 == 0)
    expected = set()
    for q in range(0, 80, 20):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_toxicity_knows_every_word_however_few_are_broadcast(spark):
    # Made-up words: "zarg" and "vlim" stand for insults, in texts of words that hardly recur.
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice(list("abcdeilmnorstu"), 6)) for _ in range(30)]
        if i % 4 == 0:
            words[i % 30] = "zarg" if i % 8 else "vlim"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs, labels = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark, docs, labels).collect()}
    for common in (0, 50):
        others = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark, docs, labels, common=common).collect()}
        assert others == pytest.approx(scores)
    assert len(scores) == 401 and min(s for i, s in scores.items() if i % 4 == 0 and i < 900) > max(s for i, s in scores.items() if i % 4)


def test_toxicity_evidence_of_a_word_is_its_own(spark):
    # Made-up words: one that all toxic texts have, beside more than a million stretches of other words.
    docs = spark.range(20_000).select(
        F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), F.when(F.col("id") < 200, "zarg")).alias("text"),
        F.when(F.col("id") < 400, (F.col("id") < 200).cast("int")).alias("label"),
    )
    values = toxicity.word_values(toxicity.Staging(spark, "test"), docs)
    assert values.count() == 20_001
    # Only its first letter tells the classes apart: half of all words in one, one of 17 backoffs in the other.
    assert values.orderBy(F.desc("total")).first().value == pytest.approx(np.log(0.5 / (16 * 1.5 / 200 / 17)))


def test_packing_reaches_the_bound_and_keeps_every_piece(spark):
    rows = [(i, 0, 0, length, 0) for i, length in enumerate([6, 4, 7, 3, 5, 5, 10, 1, 9])]
    items = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack(spark, items, 10).collect()
    assert len(packed) == 9 and len({r.sequence_id for r in packed}) == 5
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3


@pytest.mark.parametrize("ids", [[5], [1, 1, 1, 2], list(range(300)) + [7] * 5000])
def test_codes_read_back(ids):
    ids = np.array(ids, np.uint32)
    used, counts = np.unique(ids, return_counts=True)
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and (0.5 ** lengths.astype(float)).sum() <= 1
    book = Codebook(used, lengths)
    assert (book.unpack(*book.pack(ids), len(ids)) == ids).all()


def test_page_text_keeps_the_article_only():
    page = (
        "<nav><a>Menu of this site</a></nav><article><h1>Title</h1><p>A long paragraph &amp; more of it.<p>Short."
        "</article><div class='comments'><p>A reader writes a long reply to all this.</p></div><script>x='</p>'</script>"
    )
    assert page_text.main_text(page) == "Title A long paragraph & more of it. Short."
    assert page_text.main_text(None) == "" and page_text.main_text("<p> </p>") == ""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_keeps_every_part_of_an_article(tag):
    # Made-up pages.
    long = "A long paragraph of the first section. " * 7
    parts = f"<h1>Title</h1><p>Introduction.</p><section><p>{long}</p></section><section><h2>Next</h2><p>{long[:117]}</p></section>"
    expected = f"Title Introduction. {long}Next {long[:117]}".strip()
    assert page_text.main_text(f"<body><nav>Menu</nav><{tag}>{parts}</{tag}></body>") == expected
    items = f"<p>Introduction.</p><ul><li>{long}</li><li>{long}</li></ul><p>End.</p>"
    assert page_text.main_text(f"<body><{tag}>{items}</{tag}></body>") == f"Introduction. {long}{long}End."


def test_page_text_is_not_lost_to_names_and_forms():
    # Made-up pages.
    long = "A long paragraph of the article, with more to read. " * 3
    article = (
        f"<article><h1>Title</h1><p>{long}</p><h2 id='social-history'>History</h2><p>{long}</p>"
        f"<section id='related'><h2 id='notice'>Notice</h2><p>{long}</p></section></article>"
    )
    expected = f"Title {long}History {long}Notice {long}".strip()
    menu = "<div class='site-nav'><a>Home</a></div>"
    replies = f"<div id='comments' class='comments-area'><p>{long * 9}</p></div>"
    for name in ("layout has-sidebar", "sidebar", "widget"):
        assert page_text.main_text(f"<body>{menu}<div class='{name}'>{article}{replies}</div></body>") == expected
    controls = "<input name='x'><select><option>One</select><button>Send</button>"
    assert page_text.main_text(f"<body><form action='/'>{menu}{controls}{article}</form></body>") == expected


def test_pages_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: datetime.datetime(2025, 1, n)
    events = spark.createDataFrame([("Bad.org", day(5), True), ("bad.org", day(9), False)], "entry string, changed_at timestamp, listed boolean")
    rows = [(1, "http://x.bad.org/a", day(4)), (2, "http://x.bad.org/a", day(5)), (3, "//BAD.org", day(9)), (4, None, day(6)), (5, "http://bad.org", None)]
    found = url_filters.filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), events)
    assert {r.page_id: r.blocked for r in found.collect()} == {1: False, 2: True, 3: False, 4: False, 5: False}


def test_every_capture_of_a_page_has_its_own_decision(spark):
    day = lambda n: datetime.datetime(2025, 1, n)
    events = spark.createDataFrame([("bad.org", day(5), True)], "entry string, changed_at timestamp, listed boolean")
    rows = [(page, "http://bad.org/a", day(n)) for page in (1, None) for n in (4, 6)]
    found = url_filters.filter_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), events)
    assert {(r.page_id, r.fetched_at, r.blocked) for r in found.collect()} == {(page, day(n), n == 6) for page in (1, None) for n in (4, 6)}


def test_one_row_of_each_text_stays_whatever_its_identifier(spark):
    # Made-up rows: a replayed one, copies without identifier, and two texts under one identifier.
    rows = [(1, "a b"), (1, "a b"), (None, "c d"), (None, "c  d"), (3, "e f"), (4, "e f"), (4, "g h"), (6, "i"), (5, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_duplicates.drop_copies(spark, docs).collect()
    assert sorted((r.text.split()[0], r.doc_id) for r in kept) == [("a", 1), ("c", None), ("e", 3), ("g", 4), ("i", 5)]
    kept = near_duplicates.drop_near_duplicates(spark, docs).collect()
    assert sorted((r.text.split()[0], r.doc_id) for r in kept) == [("a", 1), ("c", None), ("e", 3), ("g", 4), ("i", 5)]


def test_vector_search_takes_every_finite_vector(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 8)) * 10.0 ** rng.integers(0, 9, (60, 1))).astype(np.float32).tolist()
    vectors += [[3e38] * 8, [-3e38] * 8, [4096.0] + [0.0] * 7]
    rows = [*enumerate(vectors), (900, [float("inf")] * 8), (901, [float("nan")] * 8), (902, None), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(spark, table.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % 3 == 0)
    whole = [[int(np.floor(np.float64(np.float32(x)) * 256)) for x in v] for v in vectors]
    expected = set()
    for q in range(0, len(whole), 3):
        scores = sorted((-sum(x * y for x, y in zip(whole[q], v, strict=True)), i) for i, v in enumerate(whole) if i != q)[:5]
        expected |= {(q, rank, i, -s if -(2**63) <= -s < 2**63 else None) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_counts_of_shingles_take_little_memory_of_the_driver(spark):
    counts = near_duplicates.shingle_counts(_docs(spark))
    assert counts.nbytes <= 2 * near_duplicates.CELLS
    in_one_text = near_duplicates.shingles("pre " + " ".join(WORDS[:4]))
    in_three = near_duplicates.shingles(" ".join(WORDS[100:105]) + " " + WORDS[105])
    assert counts[near_duplicates._cell(in_one_text)].max() < counts[near_duplicates._cell(in_three)].min()


def test_splitting_by_keys_loses_no_row_with_a_key(spark):
    rows = spark.range(-500, 500).select(F.when(F.col("id") != 7, F.col("id")).alias("key"), F.lit("x").alias("value"))
    keys = rows.filter("key % 9 = 0 OR key IS NULL")
    near, far = split_by_keys(rows, keys, "key", 1 << 12)
    assert near.columns == far.columns == rows.columns
    assert near.unionAll(far).exceptAll(rows).count() == 0 and near.count() + far.count() == 1000
    assert keys.exceptAll(near).count() == 0 and near.count() < 200
