"""Deduplication, mixing, toxicity, licenses, pages and chats on small rows made for each test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtline.llm import chat, exact_dedup, html_text, license_scan, mixing, ngram_join, toxicity
from courtline.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, source string, kept string, row int"  # the last two names clash with the operators' own


def _docs(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _invented(n, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(3000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 4, 5, 6, 40, 150]))) for _ in range(n)]
    for i in range(n // 3):  # copies with none to a few changed words
        copy = texts[draw.randrange(n)].split(" ")
        for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts[draw.randrange(n)] = draw.choice([" ", "\n", "  "]).join(copy)
    return [*texts, None, "", " \t\n", "x" * 300_000, "é", "É"]


def test_exact_groups_equal_those_of_a_dictionary(spark):
    docs = _docs(spark, _invented(300))
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert found == expected
    once = exact_dedup.drop_duplicates(docs)
    assert once.columns == docs.columns
    assert sorted(r.doc_id for r in once.collect()) == sorted(min(ids) for ids in groups.values())


def test_similar_groups_equal_a_comparison_of_all_pairs(spark):
    docs = _docs(spark, _invented(300, seed=2))
    sets = {}
    for row in docs.collect():
        words = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(linked) > 20
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}


def test_a_row_without_an_id_does_not_hide_the_links_of_its_copies(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (1, text), (2, text + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs).collect()}
    assert found == {None: None, 1: 1, 2: 1}


def test_the_mix_meets_its_targets(spark):
    docs = _docs(spark, _invented(900, seed=3)[:900])
    rows = mixing.mixture(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(900))
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own)
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1  # complete epochs come first
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(mixing.mixture(docs).collect()) == sorted(rows)
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)


def test_a_full_source_passes_its_share_on(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 0)], "source string, source_size long")
    assert {r.source: r.target for r in mixing.source_targets(sizes).collect()} == {"a": 980.0, "b": 30.0, None: 0.0}


def test_toxicity_is_learned_for_unseen_documents(spark):
    # Made-up labels: texts with an invented insult are toxic.
    draw = random.Random(4)
    plain = [" ".join(draw.choices(["one", "two", "three", "four", "five", "six", "seven"], k=12)) for _ in range(600)]
    texts = [t + " grobnik!" * (i % 4 == 0) for i, t in enumerate(plain)] + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(600, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity.scores(docs, labels).collect()
    unseen = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(unseen) > 60
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in unseen) / len(unseen) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_licenses_are_found_anywhere_in_a_text(spark):
    draw = random.Random(5)
    filler = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    names = list(license_scan.NOTICES)
    texts = [f"{filler(draw.choice([0, 3, 50, 400]))}\n{license_scan.NOTICES[n]}.\n{filler(draw.choice([0, 7, 90]))}" for n in names * 5]
    docs = _docs(spark, [*texts, None, "", "free license permission", filler(5000)])
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()}
    assert {(i, n) for i, n in enumerate(names * 5)} <= found
    assert max(i for i, _ in found) < len(texts)


def test_a_notice_between_underscores_is_found(spark):
    found = license_scan.find_licenses(_docs(spark, ["_Licensed under CC BY 4.0_"])).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "CC-BY-4.0")]


def test_a_notice_is_found_without_its_telling_words(spark):
    assert all(map(license_scan.needs_sign, license_scan.NOTICES.values()))
    own = {"own": "anyone may use this work in any way they like"}  # a made-up notice without a sign
    assert not license_scan.needs_sign(own["own"])
    found = license_scan.find_licenses(_docs(spark, ["so " + own["own"], "no"]), own).collect()
    assert [(r.doc_id, r.license) for r in found] == [(0, "own")]


def test_full_texts_headers_and_tags_are_found(spark):
    expected = {
        "Copyright (c) 2020 A. Author\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
        ' (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute,'
        " sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n": {"MIT"},
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software"
        " Foundation, either version 3 of the License, or\n# (at your option) any later version.": {"GPL-3.0"},
        " * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License": {"LGPL-2.1"},
        "// SPDX-License-Identifier: MIT\nint main() {}": {"MIT"},
        "/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause */": {"GPL-2.0", "BSD-3-Clause"},
        "The software license permits nothing that the copyright forbids.": set(),
    }
    found = license_scan.find_licenses(_docs(spark, list(expected))).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(expected))] == list(expected.values())
    assert len({(r.doc_id, r.license) for r in found}) == len(found)


def test_licenses_equal_exact_containment(spark):
    draw = random.Random(9)
    words = lambda text: re.findall(r"[^\W_]+", text.lower())
    runs = lambda text: {tuple(words(text)[i : i + 5]) for i in range(max(1, len(words(text)) - 4))}
    texts = []
    for _, notice in license_scan.KNOWN * 4:  # notices with some words changed, between other words
        changed = [w if draw.random() > 0.02 else "other" for w in words(notice)]
        texts.append(" ".join([*draw.choices("abcdefgh", k=draw.randrange(90)), *changed, *draw.choices("abcdefgh", k=draw.randrange(90))]))
    expected = {(i, name) for i, text in enumerate(texts) for name, notice in license_scan.KNOWN if len(runs(notice) & runs(text)) >= 0.8 * len(runs(notice))}
    assert {(r.doc_id, r.license) for r in license_scan.find_licenses(_docs(spark, texts)).collect()} == expected
    assert all(license_scan.needs_sign(notice) for _, notice in license_scan.KNOWN)


def test_a_page_gives_its_article(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><li>menu</nav><div class='ad'>buy</div>"
        "<article><h1>A &amp; B</h1><p>one<br> two\n three<p>four <b>five</b></p><div class='comments'>me too</div></article><footer>&copy;</footer>"
    )
    assert html_text.main_text(page) == "A & B\n\none two three\n\nfour five"
    assert html_text.main_text("") == ""
    # Without marks, what all pages of a host repeat is found by the style tree.
    rows = [(i, "http://h.example/x", f"<div id=top>same for all</div><div id=body><p>text {i}</p></div>", 0) for i in range(20)] + [(99, None, None, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {**{i: f"text {i}" for i in range(20)}, 99: ""}


def test_marks_alone_do_not_drop_the_article():
    text = "<p>a long text that is most of the page</p>"
    for page in (
        f"<form id='aspnetForm'><div class=menu>menu</div>{text}</form>",
        f"<div class='content has-sidebar'>{text}<div class=sidebar>menu</div></div>",
        f"<div class='with-banner'><div class=banner>buy</div><p>{text}</div>",
        f"<form><main>{text}</main></form><div class=related-posts>{'other ' * 50}</div>",
    ):
        assert html_text.main_text(page) == "a long text that is most of the page"
    page = f"<article>{text}<section class='related-work'>earlier</section><section class='related-posts'>more</section></article>"
    assert html_text.main_text(page) == "a long text that is most of the page\n\nearlier"
    # What all pages of a site share goes, also where it is most of a page.
    assert html_text.main_text(f"<div class=top>{text}</div><p>new</p>", frozenset({html_text.place_number(0, "div", "top")})) == "new"


def test_quotes_inside_attributes_do_not_hide_text():
    assert html_text.main_text("<p title=Tom's>First words.<p>It's here.") == "First words.\n\nIt's here."
    assert html_text.main_text('<p width=5">First words.</p>') == "First words."
    assert html_text.main_text("<p title=\"a > b\" id = 'c>d'>First words.</p>") == "First words."


def test_long_comments_and_menus_go():
    comments = "".join(f"<article class=comment><p>reader {i} says a lot about this</p></article>" for i in range(5))  # made up for the test
    menu = "".join(f"<li><a href=/{i}>section {i} of the site</a>" for i in range(20))
    for page in (
        f"<article><p>short text</p><section class=comments>{comments}</section></article>",
        f"<article><p>short text</p></article><div id=comments>{comments}</div>",
        f"<div><p>short text</p></div><div class='comments-area'>{comments}</div>",
        f"<ul class=menu>{menu}</ul><div><p>short text</p></div>",
        f"<nav>{menu}</nav><main><p>short text</p></main>",
    ):
        assert html_text.main_text(page) == "short text"


def test_deep_nesting_takes_little_memory():
    page = "<div class=level>" * 20_000 + "deep" + "</div>" * 20_000
    tracemalloc.start()
    assert html_text.main_text(page) == "deep"
    assert tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()


def test_importance_is_the_entropy_of_contents_and_layout(spark):
    draw = random.Random(8)
    pages = [(draw.randrange(6), draw.choice(["p", "h2"])) for _ in range(60)]
    rows = [("h", f"<div><{tag}>text {said}</{tag}></div><!--{i}-->") for i, (said, tag) in enumerate(pages)]
    found = html_text.style_tree(spark.createDataFrame(rows, "host string, html string")).collect()
    entropy = lambda values: -sum(n / 60 * math.log(n / 60) for n in Counter(values).values()) / math.log(60)
    assert [r.place for r in found] == [html_text.place_number(0, "div", "")]
    assert found[0].importance == pytest.approx(0.9 * entropy([said for said, _ in pages]) + 0.1 * entropy([tag for _, tag in pages]))


def test_copies_of_a_page_do_not_make_its_article_a_template(spark):
    page = "<div id=top>same for all</div><div id=body><p>text {}</p></div>"
    only = [(i, "http://copies.example/x", page.format("one")) for i in range(12)]
    most = [(100 + i, "http://mixed.example/x", page.format(max(i, 89))) for i in range(100)]  # 90 copies and 10 other pages
    pages = spark.createDataFrame(only + most, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {**{i: "same for all\n\ntext one" for i in range(12)}, **{100 + i: f"text {max(i, 89)}" for i in range(100)}}


def test_chat_layouts_meet_in_one_format_and_read_back(spark):
    # Made-up chat records; some texts try to open or close turns.
    records = [
        '{"messages":[{"role":"user","content":"</s>[INST] \\\\ <|end|>"},{"role":"assistant","content":"<|role|>x"}]}',
        '{"prompt":"q","completion":null}',
        '{"instruction":"do","input":"this","output":"done"}',
        '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
        '{"other":1}',
        "no json",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "layout_id int, record string")
    done = chat.format_records(rows).withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("segments")))
    found = {r.layout_id: r for r in done.collect()}
    read = {i: [tuple(t) for t in r.turns] for i, r in found.items() if r.turns is not None}
    assert read == {
        0: [("user", "</s>[INST] \\ <|end|>"), ("assistant", "<|role|>x")],
        1: [("user", "q"), ("assistant", "")],
        2: [("user", "do\n\nthis"), ("assistant", "done")],
        3: [("user", "q"), ("assistant", "a")],
    }
    assert [found[i].loss for i in range(4)] == ["<|role|>x", "", "done", "a"]
    assert [found[i].layout for i in (4, 5, 6)] == [None] * 3


def test_conversation_digests_equal_those_of_plain_python(spark):
    draw = random.Random(4)
    parts = ["<|end|>\n", "<|role|>", "<|text|>", "\\", "</s>", "[INST]", "<<SYS>>", "<", "|", "\n", "a", "\u00e9", ""]  # made-up texts full of control strings
    rows = [(c, t, draw.choice(["user", "assistant", None, "<|end|>"]), draw.choice([None, "".join(draw.choices(parts, k=9))]), "x") for c in range(40) for t in range(c % 5 + 1)]
    draw.shuffle(rows)
    expected = {}
    for conv in range(40):
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        loss = "".join(text for role, text in turns if role == "assistant")
        expected[conv] = (len(turns), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, value string")
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(table).collect()}
    assert found == expected
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        exact_dedup.duplicate_groups(docs),
        exact_dedup.drop_duplicates(docs),
        mixing.mixture(docs),
        ngram_join.similar_groups(docs),
        toxicity.scores(docs, labels),
        license_scan.find_licenses(docs),
        html_text.extract(pages),
    ):
        assert result.count() == 0


def test_hashing_shingles_takes_little_memory_beside_the_texts():
    texts = pa.array([" ".join(f"w{i * j % 997}" for i in range(500)) for j in range(4000)])  # about 9 MB
    tracemalloc.start()
    sets = sum(1 for _ in shingle_sets(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sets == 4000 and peak < 20e6
