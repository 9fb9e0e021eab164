"""Each operator on small made-up texts, against plain statements of what it should find."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pricewell.llm import (
    decontamination,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    quality,
    simhash,
    token_counts,
    warc,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_text(seed, words=60, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


def odd_rows():
    """NULLs in every column, empty and blank texts, a repeated row, a very long text."""
    return [(None, None, None, None), (1, None), (2, ""), (3, " \n\t "), (4, "same"), (4, "same"), (None, "no id"),
            (5, "é" * 300_000), (6, made_up_text(6)), (7, "x\n" * 5000)]


# --- token counts

def test_token_counts_equal_the_library(spark, documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Hello, world! I'LL be the 3rd", "aaaaaaaaa aaaa", "<|endoftext|> is one <|END|>", "ΣΑΣ İx é",
             "中文 字符 😀", made_up_text(1), "don't you're  we've", "na" * 3000]
    found = documents(list(enumerate(texts))).select("doc_id", token_counts.token_count(spark, "text", path)).collect()
    library = tokenizers.Tokenizer.from_file(path)
    assert dict(found) == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


# --- quality rules

def test_text_statistics_equal_a_plain_count():
    texts = [None, "", "a b c a b c", "x # | y\nx # | y\n\n \n", "é ü\x0bz", *(made_up_text(i, 80, 5) for i in range(20))]
    got = quality.text_statistics(texts)
    for i, t in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [int(v[i]) for v in got.values()] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)]


def test_model_probabilities_add_up(spark, documents):
    docs = documents([(i, made_up_text(i, 30)) for i in range(10)])
    model = quality.fit(docs)["en"]
    context = np.uint64(ord("w") << 32 | ord("1") << 16 | ord("2")) << np.uint64(16)
    every = context | np.arange(1 << 16, dtype=np.uint64)
    assert np.exp(model.score(every)).sum() == pytest.approx(1, abs=1e-6)


def test_a_language_model_does_not_depend_on_other_languages(documents):
    rows = [(i, made_up_text(i, 30)) for i in range(10)]
    grams = np.unique(np.concatenate([quality.character_grams(t) for _, t in rows]))
    alone, beside = (quality.fit(documents(r))["en"].score(grams) for r in (rows, [*rows, (99, "ab " * 1_500_000, "xx")]))
    assert alone == pytest.approx(beside, abs=1e-9)


def test_texts_unlike_their_language_are_rejected(documents):
    r = random.Random(0)
    noise = " ".join("".join(chr(r.randrange(0x21, 0x7F)) for _ in range(6)) for _ in range(80))
    rows = [(i, made_up_text(i, 80)) for i in range(60)] + [(100, noise), (101, "short"), (102, "a b c " * 40)]
    judged = quality.judge(documents(rows)).select("doc_id", "quality.base_failed", "quality.kept").collect()
    assert {r.doc_id for r in judged if not r.kept} == {100, 101, 102}
    assert {r.doc_id for r in judged if r.base_failed} == {101, 102}


def test_copies_of_one_text_leave_others_in_the_band(documents):
    rows = [(i, made_up_text(i, 80)) for i in range(40)] + [(100 + i, made_up_text(0, 80)) for i in range(160)]
    assert quality.judge(documents(rows)).where("not quality.kept").count() == 0


# --- decontamination

def test_benchmark_hits_equal_a_plain_search(spark, documents):
    items = [(1, made_up_text(1, 20)), (2, "Only Three Words"), (3, None), (4, "..."), (None, made_up_text(4, 15)), (1, made_up_text(1, 20))]
    texts = [made_up_text(1, 20).upper(), "x " + made_up_text(1, 20)[8:] + " only, three\nwords only three words", "only three",
             None, "", made_up_text(4, 15), made_up_text(9, 500) + " only three words"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (500_000, 20):  # at once, and in blocks
        got = decontamination.mark_passages(documents(list(enumerate(texts))), benchmark, broadcast_windows=limit)
        for row in got.select("doc_id", "passages.*").collect():
            words = WORD.findall((texts[row.doc_id] or "").lower())
            hit, found = set(), set()
            for item, text in items:
                passage = WORD.findall((text or "").lower())
                n = min(13, len(passage))
                for k in range(len(passage) - n + 1 if n else 0):
                    for i in range(len(words) - n + 1):
                        if words[i:i + n] == passage[k:k + n]:
                            hit |= set(range(i, i + n))
                            found |= {str(item)} if item else set()
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
            assert row.contaminated == bool(hit and 20 * len(hit) >= len(words))


# --- SimHash

def test_fingerprints_follow_their_definition():
    texts = [None, " ", "One two", "a b c d", "A b c d e f a b c d", made_up_text(3)]
    for text, got in zip(texts, simhash.fingerprints(texts, 4).tolist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert got == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_tiles_link_exactly_the_near_fingerprints(spark):
    r = random.Random(5)
    prints = {r.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:60]:
        for _ in range(4):
            p ^= 1 << r.randrange(64) | 1 << r.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    nodes = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for tile_rows in (8192, 10):
        found = dict(simhash.components(simhash.near_links(nodes, 4, tile_rows)).collect())
        assert [found.get(i, i) for i in range(len(prints))] == group


def test_one_of_each_group_stays(documents):
    text = made_up_text(1, 400)
    rows = [(1, text), (2, text + " end"), (3, text), (4, made_up_text(2, 400)), (4, made_up_text(2, 400)), (5, None), (6, "")]
    assert sorted(r.doc_id for r in simhash.one_of_each(documents(rows)).collect()) == [1, 4, 5]


# --- line deduplication

def test_later_repeats_are_deleted_whole(documents):
    passage = "\n".join(made_up_text(i, 20) for i in range(4))
    rows = [(1, f"a first line\n{passage}\nan end"), (2, passage), (3, f"{passage}\nown {made_up_text(9, 50)}"),
            (4, f"{made_up_text(8, 50)}\n{made_up_text(8, 50)}"), (5, made_up_text(0, 20)), (6, "short\nshort"), (7, None)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(rows)).collect()}
    assert got == {1: rows[0][1], 2: "", 3: f"own {made_up_text(9, 50)}", 4: made_up_text(8, 50),
                   5: made_up_text(0, 20), 6: "short\nshort", 7: None}


def test_short_lines_before_a_long_one_go_with_it(documents):
    rows = [(i + 100 * copy, f"Title {i}\n\n{made_up_text(i, 200)}\n{made_up_text(50 + i, 30)}") for i in range(12) for copy in range(2)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(rows)).collect()}
    assert got == {i: text if i < 100 else "" for i, text in rows}


def test_copies_of_edited_texts_are_deleted_whole(documents):
    lines = [made_up_text(i, 12) for i in range(30)]
    rows = [(1, "\n".join(lines))]
    for k in range(1, 29):
        edited = "\n".join([*lines[:k], f"edited {k}", *lines[k + 1:]])
        rows += [(2 * k, edited), (2 * k + 1, edited)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(rows)).where("doc_id > 1").collect()}
    assert all(got[2 * k + 1] == "" and f"edited {k}" in got[2 * k] for k in range(1, 29))


def test_every_line_of_a_long_repeat_is_deleted(documents):
    r = random.Random(7)
    lines = [made_up_text(i, r.choice([0, 1, 3, 12, 30, 70]), 50) for i in range(30)]
    texts = {i: [x if r.random() < 0.9 else f"own {i} {k}" for k, x in enumerate(lines[r.randrange(25):][:r.randrange(3, 20)])] for i in range(50)}
    docs = documents([(i, "\n".join(t)) for i, t in texts.items()])
    gone = {(row.id, k) for row in line_dedup.repeated_lines(docs, "doc_id", "text", 25, 50).collect() for k in range(row.start, row.end)}
    earlier = {25: set(), 50: set()}
    must, may = set(), set()
    for i, t in texts.items():
        runs = [(a, b, len(" ".join(t[a:b]).split())) for a in range(len(t)) for b in range(a + 1, len(t) + 1)]
        for words, repeats in ((50, must), (25, may)):
            repeats |= {(i, k) for a, b, n in runs if n >= words and tuple(t[a:b]) in earlier[words] for k in range(a, b)}
            earlier[words] |= {tuple(t[a:b]) for a, b, n in runs if n >= words}
    assert must and must <= gone <= may


def test_no_long_repeated_stretch_is_left(documents):
    r = random.Random(2)
    lines = [made_up_text(i, r.randrange(1, 40), 50) for i in range(40)]
    rows = [(i, "\n".join(lines[(start := r.randrange(40)):start + r.randrange(1, 12)] + [made_up_text(1000 + i, 5)])) for i in range(60)]
    seen = {}
    for row in line_dedup.remove_repeated_lines(documents(rows)).collect():
        left = row.text.split("\n")
        for i in range(len(left)):
            for j in range(i + 1, len(left) + 1):
                if len(" ".join(left[i:j]).split()) >= 50:
                    assert seen.setdefault(tuple(left[i:j]), (row.doc_id, i)) == (row.doc_id, i)


# --- source mixing

def test_mixture_follows_the_weights_and_repeats(documents):
    docs = documents([(i, "t", "en", "a" if i % 10 else "b") for i in range(4000)])
    mixed = mixing.mix(docs, {"a": 1, "b": 3}, total=8000)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert count["a"] == pytest.approx(2000, rel=0.1) and count["b"] == pytest.approx(6000, rel=0.1)
    assert mixed.groupBy("doc_id").agg(F.max("copy").alias("m"), F.count("*").alias("n")).where("m <> n").count() == 0
    again = mixing.mix(docs, {"a": 1, "b": 3}, total=8000)
    assert mixed.exceptAll(again).count() == 0


def test_poisson_inversion_equals_the_distribution(spark):
    rates = [0.2, 3.0, 900.0]
    rows = spark.range(20_000).select(*(
        mixing.repetitions(mixing.poisson_terms(F.lit(r)), mixing.uniform("id", seed=1)).alias(f"r{i}") for i, r in enumerate(rates)))
    for i, r in enumerate(rates):
        mean, var = rows.agg(F.mean(f"r{i}"), F.variance(f"r{i}")).first()
        assert mean == pytest.approx(r, rel=0.05) and var == pytest.approx(r, rel=0.05)


# --- licenses

def test_license_join_equals_comparing_every_block(documents):
    r = random.Random(3)
    words = sorted({w for _, t in license_scan.TEMPLATES for w in WORD.findall(t.lower())}) + ["other"]
    texts = [t for _, t in license_scan.TEMPLATES] + [" ".join(r.choices(words, k=30)) for _ in range(200)]
    texts += ["MIT\nlicense, apache license. CC-BY cc by", None, "", "GNU General Public License"]
    docs = documents(list(enumerate(texts)))
    templates = [(label, WORD.findall(t.lower())) for label, t in license_scan.TEMPLATES]
    for row in docs.select("doc_id", license_scan.scan(docs, threshold=0.7).alias("s")).select("doc_id", "s.*").collect():
        found, shares = WORD.findall((texts[row.doc_id] or "").lower()), {}
        for label, t in templates:
            blocks = (found[i:i + license_scan.block_length(len(t))] for i in range(len(found)))
            best = max((len(set(t).intersection(b)) / len(set(t)) for b in blocks), default=0)
            if best >= 0.7 - 1e-9:
                shares[label] = max(best, shares.get(label, 0))
        assert row.template_labels == sorted(shares) and row.score == pytest.approx(max(shares.values(), default=0))
        at = [i for i in range(len(found)) for p in license_scan.PHRASES if found[i:i + len(p.split())] == p.split()]
        assert (row.n_phrases, row.first_word, row.last_word) == (len(at), min(at, default=None), max(at, default=None))


def test_wrapped_license_notices_are_found(documents):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mpl-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not",
        "apache-2.0": "Licensed\nunder the\n\nApache License,\nVersion\n2.0"}
    docs = documents([(i, f"{made_up_text(i)}\n{t}\n{made_up_text(i)}", label) for i, (label, t) in enumerate(notices.items())])
    found = docs.select("lang", license_scan.scan(docs)["template_labels"].alias("labels")).collect()
    assert {r.lang: r.labels for r in found} == {label: [label] for label in notices}


def test_scattered_words_are_no_license(documents):
    far = " word" * 100
    docs = documents([(1, far.join(["released", "under", "the", "MIT", "license"])), (2, "released under the well-known MIT license" + far)])
    found = dict(docs.select("doc_id", license_scan.scan(docs)["template_labels"]).collect())
    assert found == {1: [], 2: ["mit"]}


# --- language

def test_languages_are_told_apart_on_unseen_texts(spark, documents):
    common = {"en": "the of and that with which from this have they", "de": "der die und nicht mit eine auch auf sich werden",
              "fr": "le les des une est dans pour que avec nous", "es": "el los las una del para con por como pero"}
    r = random.Random(1)
    rows = [(i, " ".join(r.choices(common[lang].split(), k=r.randrange(8, 30))), lang)
            for i, lang in enumerate(sorted(common) * 60)]
    model = language_id.fit(documents([*rows[:160], (900, None, "en"), (901, "text", None), (902, "123", "xx")]))
    texts, langs = [t for _, t, _ in rows[160:]], [lang for *_, lang in rows[160:]]
    found, score = model.predict([*texts, None, "", "42 !"])
    assert np.mean([a == b for a, b in zip(found, langs, strict=False)]) > 0.95
    assert found[-3:] == ["und"] * 3 and not score[-3:].any() and (score <= 1).all()
    assert language_id.fit(documents([(1, "text", None)])).predict(["text"])[0] == ["und"]


def test_copies_of_one_text_do_not_hide_its_language(spark, documents):
    french = [f"le chat numéro {i} dort près de la fenêtre et rêve de poissons dans la rivière" for i in range(60)]
    english = [f"the cat number {i} sleeps by the window and dreams of fish in the river" for i in range(60)]
    rows = [*((t, "fr") for t in [*french, *french[:1] * 6000]), *((t, "en") for t in english)]
    docs = documents([(i, text, lang) for i, (text, lang) in enumerate(rows)])
    model = language_id.fit(docs, sample=200)
    assert model.predict(["une souris mange du fromage sous la table", "a mouse eats the cheese under that table"])[0] == ["fr", "en"]


def test_emoji_are_no_letters():
    assert language_id.letter_features(["😀 🎉", "😀 a", "𐐀", "12"])[1].tolist() == [False, True, True, False]


# --- pages

def test_article_text_without_its_surroundings(spark):
    page = ("<head><title>T</title><style>p{}</style><script>'</p>'</script></head><nav>menu</nav><article><header><h1>Big &amp; old</h1></header>"
            "<p>One <b>two</b>\n three<br>four<p>five<div class='comments'>me too</div><form>mail</form></article><footer>&copy;</footer>")
    plain = "<div>menu</div><div>own {}</div><div>footer</div>"
    rows = [(1, "http://a/x/1", page), (2, "http://b/1", plain.format(1)), (3, "http://b/2", plain.format(2)),
            (4, "http://b/3", plain.format(2)), (5, None, None), (6, "no url", ""), (7, "http://c/1", plain.format(7))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "Big & old\n\nOne two three four\n\nfive"
    assert got[5] == got[6] == "" and got[7] == "menu\n\nown 7\n\nfooter"


def test_names_hide_neither_articles_nor_headings():
    def kept(html):
        found = html_text.Blocks(html)
        return [x for x, kind in zip(found.lines, found.kinds, strict=True) if kind != html_text.ASIDE]

    assert kept("<body class='sidebar'><div>one</div><div class='ad'>two</div>") == ["one"]
    assert kept("<div id='content-no-ads'>one</div><div class='big ads'>two</div>") == ["one"]
    assert kept("<article><h1 class='header'>one</h1><p>two<div class='share'>three</div></article>") == ["one", "two"]
    assert kept("<div class='widget'><p>one</p><div><main>two</main></div><nav>three</nav><div id='menu'>four</div></div>") == ["one", "two"]


def test_broken_declarations_do_not_stop_a_page():
    for markup in ("<![foo[bar]]>", "<![ x", "<![if IE]>", "<![CDATA[x]]>", "<!x", "<![", "<!-", "</", "<?x"):
        for html in (f"<article><p>one</p>{markup}<p>two</p></article>", f"<article><p>one</p>{markup}"):
            assert html_text.Blocks(html).lines[0] == "one"


def test_compound_names_and_inner_articles():
    html = ("<main><p>Home &gt; News</p><article><p>text</p><div class='comment-list'>c</div><ul class='related-posts'><li>r</ul>"
            "<div id='cookie_notice'>k</div><div class='ad-slot-3'>a</div><div class='content-no-ads'><p>more</p></div></article>"
            "<p>Read next</p></main>")
    found = html_text.Blocks(html)
    assert html_text.main_text(found.lines, found.kinds, None)[0] == "text\n\nmore"


def test_neighbours_share_their_template():
    pages = [("h", [*"ab", str(i // 2), "z"], [1] * 4, i) for i in range(6)] + [("k", ["a"], [1], 9)]
    assert [(p, text) for p, text, _ in html_text.differenced(iter(pages))] == [(i, str(i // 2)) for i in range(6)] + [(9, "a")]


def test_common_lines_are_a_longest_subsequence():
    r = random.Random(4)
    for _ in range(300):
        a, b = (r.choices("abcd", k=r.randrange(9)) for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(html_text.common_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


# --- archives

def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/1", "<p>é\r\n\r\nWARC/1.1\r\n"), (2, "http://a/2", "same"), (3, None, "same"), (4, "a b", None), (5, "", ""),
            (7, "u", "x" * 300_000), (7, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    whole = warc.write_archives(pages, f"{tmp_path}/whole")
    index = warc.normalise_archives(spark, whole, f"{tmp_path}/seekable")
    got = sorted((int(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload).decode())
                 for r in warc.read_archives(index, f"{tmp_path}/seekable").collect())
    assert got == [(1, "response", None, 19, rows[0][2]), (2, "revisit", "3", 4, None), (3, "response", None, 4, "same"),
                   (4, "revisit", "5", 0, None), (5, "response", None, 0, b""), *[(7, "response", None, 300_000, "x" * 300_000)] * 2]


def test_archives_are_read_in_many_tasks_whatever_their_number(spark, tmp_path):
    pages = spark.range(400).selectExpr("id as page_id", "'u' as url", "concat('page ', id) as html").coalesce(1)
    index = warc.normalise_archives(spark, warc.write_archives(pages, f"{tmp_path}/whole"), f"{tmp_path}/seekable")
    read = warc.read_archives(index, f"{tmp_path}/seekable").groupBy(F.spark_partition_id()).count().collect()
    assert len(read) == 8 and sum(r["count"] for r in read) == 400
    assert [warc.arrow_uri(p) for p in ("s3a://b/x", "/x", "file:/x", "hdfs://n/x")] == ["s3://b/x", "file:///x", "file:///x", "hdfs://n/x"]


# --- odd rows and empty tables

@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, documents, rows):
    import corpus_pipeline

    names = ("text_hash", "passages", "quality", "copy", "repeats", "measured", "l", "id", "hash", "fingerprint", "n_words")
    docs = documents(rows).withColumns({n: F.lit(1) for n in names})
    benchmark = spark.createDataFrame([(1, "same")] if rows else [], "item_id long, text string")
    n = len(rows)
    assert simhash.near_duplicates(docs).count() == n
    assert line_dedup.remove_repeated_lines(docs).count() == n
    assert decontamination.mark_passages(docs, benchmark).count() == n
    assert quality.judge(docs).count() == n
    assert docs.select(language_id.identify(spark, language_id.fit(docs), "text")).distinct().count() <= n
    assert docs.select(license_scan.scan(docs)).count() == n
    assert mixing.mix(docs).columns.count("copy") == 1
    for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates):
        assert stage(spark, docs, "").columns == docs.columns
