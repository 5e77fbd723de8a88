"""The text operators against brute force and the tokenizers' own libraries, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import xxhash

from kinship import session
from kinship.llm import decontamination, html_text, language_id, licenses, quality, recompression, sentencepiece, simhash, suffix_dedup, token_count
from kinship.operators import traversal

SCHEMA = "doc_id long, text string, lang string, doc string, anchors int"


def made_up_texts() -> list[str | None]:
    """Invented word soup with copies, near copies, shared passages and odd texts."""
    pick = random.Random(5)
    words = ["the", "and", "Über", "of", "naïve", "x", "<b>", "das", "ist", "中文"] + ["".join(pick.choices("abcdeé", k=6)) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 150))) for _ in range(30)]
    passage = " ".join(pick.choices(words, k=70))
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(6)]
    texts += [texts[3], texts[3], texts[31].replace("the", "a", 1), "same " * 200, "same " * 130, "a b c d " * 60, "a b c d " * 40]
    return [*texts, None, "", " \n\t", "x" * 3000, "All rights\nreserved. CC-BY; licensed under the MIT License", "short"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "clash", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: (t or "") for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def repeats(units: dict, length: int) -> dict[int, set[int]]:
    """Places covered by a window that also starts in a document with a smaller id."""
    first: dict = {}
    for i, unit in sorted(units.items()):
        for s in range(len(unit) - length + 1):
            first.setdefault(tuple(unit[s : s + length]), i)
    return {i: {p for s in range(len(u) - length + 1) if first[tuple(u[s : s + length])] < i for p in range(s, s + length)} for i, u in units.items()}


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 3, 0])
def test_repeated_bytes(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    units = {i: t.encode() for i, t in texts.items()}
    gone = repeats(units, 50)
    for r in suffix_dedup.remove_repeats(docs).collect():
        kept = bytes(b for p, b in enumerate(units[r.doc_id]) if p not in gone[r.doc_id])
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(units[r.doc_id]), len(gone[r.doc_id]), hashlib.sha256(kept).hexdigest())


def test_stretches_of_a_common_passage_do_not_meet_in_one_group(spark, monkeypatch):
    pick, sizes = random.Random(6), spark.sparkContext.accumulator(0)
    notice = "".join(pick.choices("abcdefgh ", k=300))
    rows = [(i, "".join(pick.choices("ijklmnop ", k=100)) + notice + "".join(pick.choices("ijklmnop ", k=100)), "en", "", 0) for i in range(300)]
    windows_of = suffix_dedup.windows_of

    def counted(segments, length):
        sizes.add(len(segments))
        return windows_of(segments, length)

    monkeypatch.setattr(suffix_dedup, "CROWD", 100)
    monkeypatch.setattr(suffix_dedup, "windows_of", counted)
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.n_removed >= 300 for r in got) == 299
    assert sizes.value < 300


def test_repeated_passages(docs, texts):
    units = {i: t.encode().split() for i, t in texts.items()}
    gone = repeats(units, 50)
    for r in recompression.remove_repeated_passages(docs).collect():
        kept = b" ".join(w for p, w in enumerate(units[r.doc_id]) if p not in gone[r.doc_id])
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(units[r.doc_id]), len(gone[r.doc_id]), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("small", [simhash.SMALL_GROUP, 1, 3])
def test_near_duplicates(docs, texts, small, monkeypatch):
    """Whether groups are compared in pairs or by the values around their members."""
    monkeypatch.setattr(simhash, "SMALL_GROUP", small)
    prints = {}
    for i, t in texts.items():
        words = t.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_near_duplicates_broadcast_no_table(docs, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return session.stage(df)

    monkeypatch.setattr(simhash, "stage", noted)
    monkeypatch.setattr(traversal, "stage", noted)
    plans.append(simhash.near_duplicates.__wrapped__(docs)._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 3
    assert not any("Broadcast" in plan for plan in plans)


def test_token_counts_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_count.count_tokens(docs, path, 100).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 100)


def test_pieces_match_the_library_and_decode(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, library = sentencepiece.PieceTable(path), SentencePieceProcessor(model_file=path)
    for r in sentencepiece.decode_tokens(sentencepiece.encode_texts(docs, table), table).collect():
        assert r.token_ids == library.encode(texts[r.doc_id])
        assert r.decoded == texts[r.doc_id]


def test_licenses(docs, texts):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    row = next(found[i] for i, t in texts.items() if t.startswith("All rights"))
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels) == (10, 2, 0, 3, "cc-by,reserved", "cc-by,mit,reserved")
    for i, t in texts.items():
        assert found[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))


@pytest.mark.parametrize(
    "text, label",
    [
        ("licensed under the GNU General\n * Public License version 2", "gpl-2.0"),
        ("subject  to the terms of the Creative\n# Commons Attribution-ShareAlike license", "cc-by-sa"),
        ("Permission is hereby granted, free\n// of charge, to any person obtaining a copy", "mit"),
        ("released under the Expat license", "mit"),
        ("The person who associated a work with this deed has dedicated the work", "cc0-1.0"),
    ],
)
def test_wrapped_license_notices(text, label):
    assert label in licenses.LicenseScanner().describe(text.encode())["labels"].split(",")


def test_every_rule_passes_its_own_gates():
    for rule in licenses.signature_rules():
        pattern = rule.pattern.pattern.replace(licenses.GAP, b" ")
        assert all(gate in pattern for gate in rule.gates), rule


def test_repeated_windows_and_lines():
    assert quality.repeated_words(b"a b c x a b c a b".split()) == 6
    assert quality.repeated_words(b"a b c d".split()) == 0
    assert quality.repeated_lines(b"a\n\na\n \nb\na") == 2


def test_clean_texts_of_every_language_are_kept(spark):
    pick = random.Random(8)
    # Invented words in the letters of each language, made up for the test.
    letters = {"ru": "абвгдежзиклмнопрст", "el": "αβγδεζηθικλμνοπρστ", "ar": "ابتثجحخدذرزسشصضطظع", "en": "abcdefghiklmnoprst"}
    prose = {code: [" ".join("".join(pick.choices(of, k=pick.randint(2, 9))) for _ in range(150)) + "." for _ in range(20)] for code, of in letters.items()}
    soup = " ".join("".join(pick.choices("#*$%&|<>=+", k=6)) for _ in range(150))
    rows = [(t, code) for code, texts in prose.items() for t in texts] + [(prose["ru"][0], None), (soup, "ru"), (soup, "en")]
    docs = spark.createDataFrame([(i, t, code, "", 0) for i, (t, code) in enumerate(rows)], SCHEMA)
    references = quality.language_references(docs)
    assert {r.doc_id for r in quality.score_quality(docs, references).where("kept").collect()} == set(range(81))
    assert {r.doc_id for r in quality.keep_good(docs, references).collect()} == set(range(81))


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.fit([tuple(r) for r in language_id.training_sample(docs.where("doc_id % 2 = 0")).collect()])
    unseen = docs.where("doc_id % 2 = 1")
    rows = language_id.predict_language(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_benchmark_items_with_edits_are_found(spark, docs):
    pick = random.Random(3)
    items = [(i, " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(30))) for i in range(20)]
    # Deliberately corrupted copies, made up for the test.
    leaks = [(100 + i, f"Some words before {t[:50]}{t[51:90]}zz{t[92:]} and after", "en", "", 0) for i, t in items]
    found = decontamination.find_leaks(docs.unionByName(spark.createDataFrame(leaks, SCHEMA)), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + i, i) for i, _ in items}


def test_benchmark_items_inside_unspaced_text_are_found():
    pick = random.Random(4)
    # Invented strings of Chinese, Thai and Latin characters, made up for the test.
    for letters in ([chr(c) for c in range(0x4E00, 0x5200)], [chr(c) for c in range(0x0E01, 0x0E2F)], list("acgt")):
        before, item, after = ("".join(pick.choices(letters, k=k)) for k in (333, 90, 200))
        question = "What is the capital of the country that lies north of here?"
        finder = decontamination.LeakFinder([(1, item), (2, question)])
        texts = [before + item + after, before + after, f"{before}{question}{after}", f'{{"id":"0123456789","question":"{question}"}}']
        assert finder.find([t.encode() for t in texts]) == [{1: 0}, {}, {2: 0}, {2: 0}]


def test_page_text(spark):
    page = '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>A &amp;  B</h1><p>One<br>two<p><b>Three</b></article><div class="comments"><p>Me too</p></div><footer>F</footer>'
    plain = "<body><div>Welcome to the site</div><div class='post'><p>Story {}</p></div></body>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), *((10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(8))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\nOne two\nThree"
    assert got[2] == got[3] == ""
    assert got[12] == "Story 2"


def test_own_text_in_a_template_place_stays(spark):
    page = "<body><div class='lead'><p>{}</p></div><div class='post'><p>Story {}</p></div></body>"
    leads = {3: "A summary", 7: "No description</p><p>but a remark"}
    rows = [(i, f"http://c.example/{i}", page.format(leads.get(i, "No description"), i)) for i in range(30)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: {3: "A summary\n", 7: "but a remark\n"}.get(i, "") + f"Story {i}" for i in range(30)}


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single right-sidebar"><article>{}</article><div class="sidebar">Links</div>',
        '<body><article class="post comments-open long-form">{}</article><div id="comments"><article class="comment">Me too</article></div>',
        '<html class="no-share"><body><div class="has-sidebar"><main id="search">{}</main><div class="sidebar">Links</div></div>',
        '<body><div class="layout with-sidebar"><div id="form"><article>{}</article></div></div><div class="related">More</div>',
    ],
)
def test_layout_names_around_articles_do_not_hide_them(page):
    _, blocks = html_text.parse(page.format("<p>A story"))
    assert [text for place, text in blocks if place.purpose >= 0] == ["A story"]


def test_empty_tables(nothing, spark):
    table = sentencepiece.PieceTable(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    frames = [
        suffix_dedup.remove_repeats(nothing),
        suffix_dedup.cut_repeats(nothing),
        recompression.remove_repeated_passages(nothing),
        simhash.near_duplicates(nothing),
        licenses.scan_licenses(nothing),
        quality.score_quality(nothing, quality.language_references(nothing)),
        language_id.predict_language(nothing, language_id.fit([])),
        decontamination.find_leaks(nothing, spark.createDataFrame([], "item_id long, text string")),
        sentencepiece.decode_tokens(sentencepiece.encode_texts(nothing, table), table),
        html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)


def test_short_benchmark_items(spark):
    """Items too short for an edit stand there word for word; made-up texts with near misses."""
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "cat"), (3, "猫は何"), (4, " "), (5, None), (6, "who wrote the book of love")], "item_id long, text string")
    texts = ["so, WHAT  is\n2+2? four", "what is 2+22?", "concatenate", "a cat.", "彼の猫は何を食べる", "who wrote a the book of love", "who wrote thy book of love", "cáts", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1, 0), (3, 2, 0), (4, 3, 0), (6, 6, 1)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {1, 2, 5, 7, 8}


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p>a</p><svg class='x'/><p>b</p><svg><text>no</text></svg></article>", ["a", "b"]),
        ("<article><p>Take <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p></article>", ["Take x=2."]),
        ('<article><div class="related-work">W</div><p class="social-history">H</p><ul class="menu"><li>Soup</ul><div class="related-posts">No</div></article>', ["W", "H", "Soup"]),
        ('<body><div class="content-sidebar-wrap"><p>Story</p></div><div class="sidebar">No</div><ul class="menu"><li>No</ul>', ["Story"]),
        ("<article><p data-x=it's>Hello</p><a title='1 > 0'>you</a></article>", ["Hello", "you"]),
    ],
)
def test_article_text_is_kept_whole(page, text):
    _, blocks = html_text.parse(page)
    assert [t for place, t in blocks if place.purpose >= 0] == text


def test_deeply_nested_pages(spark):
    page = "<div>" * 10_000 + "<p>Story {}" + "</div>" * 10_000 + "<p>Same on all"
    rows = [(i, "http://d.example/", page.format(i)) for i in range(6)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(6)}


def test_alignment_keeps_parents_and_order():
    """Against trying every set of common elements, on small made-up trees."""
    pick = random.Random(8)
    for _ in range(60):
        paths, above = [], [""]
        for label in "abcdefg":
            paths.append(html_text._path(pick.choice(above), label))
            above.append(paths[-1])
        children = {}
        for p in paths:
            children.setdefault(p[:-17], []).append(p)

        def shuffled(parent):
            own = [p for p in children.get(parent, []) if pick.random() < 0.8]
            return [x for p in pick.sample(own, len(own)) for x in (p, *shuffled(p[-16:]))]

        page, reference = shuffled(""), shuffled("")
        common = [p for p in page if p in reference]

        def fits(chosen):
            ends = {p[-16:] for p in chosen} | {""}
            return all(p[:-17] in ends for p in chosen) and chosen == [p for p in reference if p in chosen]

        most = max(len(c) for bits in range(2 ** len(common)) if fits(c := [p for i, p in enumerate(common) if bits >> i & 1]))
        found = html_text.align(tuple(page), tuple(reference))
        assert len(found) == most and fits(found)
