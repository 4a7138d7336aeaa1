"""The corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import time
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from revkit.llm import (exact_dedup, language_id, license_scan, mixing, packing, page_text, simhash, token_counts,
                        tokenizing, vector_search)

LONG = "lorem ipsum dolor sit amet " * 4000
# Made up for the tests: nulls, blanks, repeats, letter case, special tokens and very long texts.
TEXTS = [None, "", " \n\t ", "One two", "one TWO", "a  b \n\n c\td ", "<|endoftext|> x  y", "Ü é 東京 🙂 don't", LONG, LONG + "end",
         "the quick brown fox jumps over the lazy dog again and again", "the quick brown fox jumps over the lazy dog again and again"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "en", i) for i, t in enumerate(TEXTS)]
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, digest string, row int")


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def folded(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_copies(spark, docs, empty, tmp_path):
    index = exact_dedup.open_index(spark, "text_digests", 4, str(tmp_path / "index"))
    rows = exact_dedup.deduplicate(docs, index, 4).collect()
    by_text: dict[bytes, list[int]] = {}
    for i, text in enumerate(TEXTS):
        by_text.setdefault(folded(text), []).append(i)
    assert len(rows) == len(TEXTS)
    for r in rows:
        copies = by_text[folded(TEXTS[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (max(copies), len(copies), r.doc_id == max(copies))
        assert r.digest == hashlib.sha256(folded(TEXTS[r.doc_id])).digest()
    # A second delivery finds its texts in the index; only the new one stays.
    more = spark.createDataFrame([(100, "one two"), (101, "new"), (101, "new"), (None, "other")], "doc_id bigint, text string")
    again = exact_dedup.deduplicate(more, index, 4).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in again) == [(0, 0, True), (100, 4, False), (101, 101, False), (101, 101, True)]
    assert exact_dedup.deduplicate(empty, index, 4).count() == 0
    # The same deliveries again, as after a stop, keep the same documents.
    first = sorted((r.doc_id, r.keep_id, r.kept) for r in rows)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs, index, 4).collect()) == first
    repeated = exact_dedup.deduplicate(more, index, 4).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in repeated) == sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in again)


def test_near_copies_are_told_apart_by_text(spark):
    near = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(1, near), (2, near), (2, "something else entirely in this row"), (None, near)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[3]]))


def test_drop_copies_keeps_columns(spark, docs, tmp_path):
    index = exact_dedup.open_index(spark, "other_digests", 4, str(tmp_path / "index"))
    kept = exact_dedup.drop_copies(docs.unionByName(docs), index, 4)
    assert kept.columns == docs.columns
    assert kept.count() == len({folded(t) for t in TEXTS})


def test_simhash_groups(spark, docs, empty):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.int64)
    near = np.concatenate([base] + [base ^ (1 << int(b)) ^ (1 << int(c)) for b, c in rng.integers(0, 62, (8, 2))] + [base[:1] ^ (1 << b) for b in range(60)])
    prints = np.unique(near)
    frame = spark.createDataFrame([(i, int(f)) for i, f in enumerate(prints)], "id bigint, fp bigint")
    links = {(r.src, r.dst) for r in simhash.link_fingerprints(frame, 4).collect()}
    parent = list(range(len(prints)))

    def root(x: int, of: list[int]) -> int:
        while of[x] != x:
            x = of[x]
        return x

    for a, b in links:
        assert np.bitwise_count(np.uint64(prints[a] ^ prints[b])) <= 4
        parent[max(root(a, parent), root(b, parent))] = min(root(a, parent), root(b, parent))
    exact = list(range(len(prints)))
    for a in range(len(prints)):
        for b in np.flatnonzero(np.bitwise_count((prints[a] ^ prints).view(np.uint64)) <= 4):
            x, y = root(a, exact), root(int(b), exact)
            exact[max(x, y)] = min(x, y)
    assert [root(i, parent) for i in range(len(prints))] == [root(i, exact) for i in range(len(prints))]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert rows[0].fp == rows[1].fp == 0 and rows[2].component_id == 0
    assert rows[3].fp == np.uint64(xxhash.xxh64_intdigest(b"one two", 42)).view(np.int64) and rows[4].component_id == 3
    assert rows[11].component_id == 10 and len(rows) == len(TEXTS)
    assert simhash.near_duplicates(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    many = spark.createDataFrame([(i, "w " * (1 + i * 7 % 40), f"s{i % 4}") for i in range(2000)], "doc_id bigint, text string, source string")
    rows = mixing.mix(many).collect()
    for source in range(4):
        mine = [r for r in rows if r.source == f"s{source}"]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40
    assert all(r.taken <= 2 * r.size and len(r.shards) == r.copies and all(0 <= s < 16 for s in r.shards) for r in rows)
    assert sum(r.target / 500 for r in rows) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = mixing.mix(many.repartition(7)).collect()
    assert {r.doc_id: (r.taken, r.shards) for r in rows} == {r.doc_id: (r.taken, r.shards) for r in again}
    odd = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert len(odd) == len(TEXTS) and odd[0].taken == 0 and odd[9].source is None
    assert mixing.mix(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_fills_up_around_a_long_document(spark):
    sizes = [4000] + [3] * 1000
    rows = [(i, "w " * n, "s") for i, n in enumerate(sizes)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), block_docs=16).collect()
    # One pass and half of another, for which the long document is too long: all others come twice.
    assert {r.doc_id: r.copies for r in found} == {i: 1 if i == 0 else 2 for i in range(len(sizes))}
    assert len({s for r in found for s in r.shards}) == 16


def test_mixed_documents_keep_null_and_repeated_ids(spark):
    rows = [(None, "a b", "s"), (None, "c d", "s"), (1, "e f", "s"), (1, "g h", "s"), (1, "g h", "s")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mixed_documents(frame, total_share=1.0, cap=1.0)
    assert sorted(r.text for r in mixed.collect()) == [text for _, text, _ in rows]


def test_packing_covers_every_token(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in TEXTS]
    rows = packing.pack(docs).collect()
    covered = [0] * len(TEXTS)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        covered[r.doc_id] += r.length
    assert covered == [len(i) for i in ids] and max(ends.values()) <= 4096
    assert packing.pack(empty).count() == 0


def test_patterns_cover_demand():
    # Pieces cut from 20,000 full sequences, so that many sequences are known to be enough.
    rng = np.random.default_rng(1)
    cuts = np.sort(rng.integers(0, 65, (20_000, 3)), axis=1)
    pieces = np.diff(np.c_[np.zeros(len(cuts), int), cuts, np.full(len(cuts), 64)], axis=1).ravel()
    sizes, demand = np.unique(pieces[pieces > 0], return_counts=True)
    patterns, counts = packing.plan_patterns(sizes, demand, 64)
    assert (counts @ patterns == demand).all() and (patterns @ sizes <= 64).all()
    assert 20_000 <= counts.sum() <= 20_100


def test_token_counts_equal_the_tokenizer(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in token_counts.count_tokens(docs, sample_every=1).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.over_limit) == (len(text.encode()), r.n_tokens > 1024)
    assert token_counts.count_tokens(empty).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    # Made-up languages: words from two sets of syllables.
    rng = np.random.default_rng(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "oft", "und"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30)), lang) for i in range(200) for lang in ["aa" if i % 2 else "bb"]]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.train(frame.filter("doc_id < 100"))
    for r in language_id.identify(frame.filter("doc_id >= 100"), found).collect():
        assert r.lang_pred == ("aa" if r.doc_id % 2 else "bb") and r.score > 0.99 and not r.rejected
    odd = {r.doc_id: r for r in language_id.identify(docs, found).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2)) and len(odd) == len(TEXTS)
    nothing = language_id.train(frame.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(empty, found).count() == 0


def test_kneser_ney_sums_to_one():
    classes = language_id.char_classes("abcdefgh")
    grams, n = np.unique(language_id.ngrams("a bad cab had a bad gag" * 3, classes), return_counts=True)
    model = language_id.KneserNey.fit(grams, n)
    for context in (grams >> np.uint32(6))[:5].tolist() + [12345]:
        following = np.uint32(context << 6) | np.arange(64, dtype=np.uint32)
        assert np.exp(model.log_probability(following)).sum() == pytest.approx(1)


def test_word_ids_match_the_tokenizer():
    text = tokenizing.tokenizer_text("word_bpe_49k.json")
    whole, by_word = tokenizing.encoder(text), tokenizing.WordEncoder(text)
    # Made up: contractions, digits, accents composed and apart, control characters, special tokens.
    for word in ["", "Don't", "''s", "we'll,we'd", "a1b22", "É", "E\u0301te\u0301!", "ß\u00a0x", "a\tb\x1cc", "東京2", "🙂", "İI",
                 "x<|endoftext|>y", "²½", "ǅ", "_a-b_", "Ωμέγα", "\u0301", "A" * 5000]:
        assert by_word(word) == np.array(whole(word), dtype="<u4").tobytes(), word


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1200, 16)).astype(np.float32)
    x[100:400] = x[0]  # one vector with many copies
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [None] + [1.0] * 15), (2060, [float("nan")] * 16), (2080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    for r in vector_search.nearest(frame, frame.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 1200, 20))
    hits = 0
    wide = x.astype(float)
    for q, near in found.items():
        scores = wide @ wide[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in near} & set(np.lexsort((np.arange(1200), -scores.round(9)))[:20].tolist()))
        assert [r["rank"] for r in near] == list(range(1, 21))
        assert all(r.score == pytest.approx(scores[r.vec_id]) for r in near)
    assert hits / 20 / len(found) >= 0.9
    assert vector_search.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_page_text(spark):
    menu = "home news sport weather travel culture science arts books music film games and more"
    pages = [(i, f"https://a.example/{i}", f"<body><div>{menu}</div><div>{i} says &amp; means {i}</div></body>") for i in range(4)]
    pages += [(10, None, None), (11, "x", ""), (12, "https://b.example/",
               "<title>t</title><nav>menu</nav><article><h1>Head</h1><p>one<b>two</b>&nbsp;3<script>var t='</p>'</script><div class='ad'>buy</div>"
               "<p>four<br>five</article><div id=comments>me too</div><footer>end</footer>")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    text = {r.page_id: r.text for r in page_text.extract(frame).collect()}
    assert text == {**{i: f"{i} says & means {i}" for i in range(4)}, 10: "", 11: "", 12: "Head onetwo 3 four five"}
    assert page_text.extract(frame.limit(0)).count() == 0


def test_repeated_blocks_of_a_host(spark):
    # Made-up pages: a short notice on two of them, a copy of one, and articles that share passages.
    pages = [(0, "https://a.example/0", "<div>Log in</div><div>Zero</div>"), (1, "https://a.example/1", "<div>Log in</div><div>One</div>"),
             (2, "https://c.example/2", "<div>Twice</div>"), (3, "https://c.example/3", "<div>Twice</div>")]
    pages += [(i, f"https://b.example/{i}", f"<article><p>Rate this</p><p>Text {i}</p>{'<p>Quote</p>' if i % 3 == 0 else ''}</article>")
              for i in range(10, 40)]
    text = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert text == {0: "Zero", 1: "One", 2: "Twice", 3: "Twice",
                    **{i: f"Text {i}" + (" Quote" if i % 3 == 0 else "") for i in range(10, 40)}}


@pytest.mark.parametrize("page", [
    '<div class="container has-sidebar"><article>All of it</article><div class="sidebar">Links</div></div>',
    '<div class="site no-sidebar"><div>All of it</div><div class="site-footer">Imprint</div></div>',
    '<div class="post comments-open"><main>All of it</main></div><div id="comments"><article>Me too</article></div>',
    '<main><div class="social"><article>All of it</article></div></main>',
    '<article>All of it</article><div class="related"><article>Read more</article></div>',
])
def test_layout_wrappers_are_no_side_parts(page):
    assert page_text.split_page(f"<body>{page}</body>")[1] == ["All of it"]


@pytest.mark.parametrize(("page", "text"), [
    ("<form id=aspnet><article>Story</article></form>", ["Story"]),
    ("<form><div>A long story without an article element.</div></form><div>Top</div>", ["A long story without an article element.", "Top"]),
    ("<div>A story that is longer than its form.</div><form>Your name</form>", ["A story that is longer than its form."]),
    ('<p class="notice">Note<p>Story one<p>Story two', ["Story one", "Story two"]),
    ("<ul><li class=ad>Buy<li>Item<ul><li>Inner</ul></ul>", ["Item", "Inner"]),
    ("<a title=it's>link</a><p>don't stop</p>", ["link", "don't stop"]),
    ('<p title="a > b">text</p>', ["text"]),
])
def test_untidy_markup(page, text):
    assert page_text.split_page(f"<body>{page}</body>")[1] == text


@pytest.mark.parametrize("piece", ["<a ", "<div class=menu>", "</b>", '<p title="', "<!", "<p>x", "<li><b>", "<article>"])
def test_long_broken_pages_take_linear_time(piece):
    start = time.process_time()
    page_text.split_page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_license_notices(docs, empty, spark):
    text = "Some words first. Released under the MIT license! And then: licensed under the Apache License, version 2.0"
    frame = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = license_scan.scan(frame).first().notices
    assert [(n.license, n.first_word, n.n_words) for n in found] == [("MIT", 3, 5), ("Apache-2.0", 10, 8)]
    assert all(r.notices == [] for r in license_scan.scan(docs).collect())
    assert license_scan.scan(empty).count() == 0


def test_each_licence_is_told_from_its_relatives():
    templates = license_scan.all_templates()
    find = license_scan.Scanner(templates, 0.8)
    for name, text in templates:
        found = find(f"Some words first. {text} And some after.")
        assert [(n, similarity) for n, similarity, _, _ in found] == [(name, 1)], text[:200]
    assert {"AGPL-3.0", "LGPL-3.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC0-1.0", "EPL-2.0"} <= {name for name, _ in templates}
