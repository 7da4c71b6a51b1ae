"""Main text of made-up pages whose layouts the training has not seen."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from recontab.llm.main_text import Node, decide, describe, extract, extract_pages, page_texts, parse, trained_trees
from recontab.llm.page_layouts import MARK, labelled_pages


@pytest.fixture(scope="module")
def trees():
    return trained_trees()


def test_unseen_layouts(trees):
    pages = labelled_pages(60, seed=77)
    right = 0
    for page, text in zip(pages, extract(pages, trees)):
        marked = re.findall(rf"<(\w+) {MARK}>(.*?)</\1>", page)
        right += text == "\n".join(t for _, t in marked)
    assert right >= 57


def test_white_space_references_and_broken_markup(trees):
    page = ("<html><body><nav><a href=x>Home</a> <a href=y>News</a></nav><article><h1>A&amp;B\n &eacute;t&#233;</h1>"
            "<p>First  <b>bold</b>, with one sentence. And another one.<p>Second<br>line<script>var x = '<p>no</p>';</script>"
            "</article><footer>&copy; someone, all rights reserved</footer>")
    assert extract([page], trees) == ["A&B été\nFirst bold, with one sentence. And another one.\nSecond line"]


@pytest.mark.parametrize("start", ["<body><article>", "<article>", "<script>var x = 1;</script><body><article>"])
def test_head_without_end(trees, start):
    text = "First, a sentence of the article. And another one, a little longer than the first."
    page = f"<html><head><title>x</title><meta name=a>{start}<p>{text}</p><p>{text}</p></article></body></html>"
    assert extract([page], trees) == [f"{text}\n{text}"]
    assert parse(f"<head><title>x</title>{text}")[1] == [(0, text)]


def test_place_among_many_siblings():
    nodes, _ = parse("<p>text" * 80)
    assert np.allclose(describe(nodes)[1:, 7], np.arange(80) / 80)


def test_left_out_elements_hold_nothing_kept():
    nodes, _ = parse("<div><section><p>a</p></section><p>b</p></div>")
    kept = decide(nodes, np.array([0.0, 1.0, -9.0, 5.0, 2.0]))
    assert kept == [True, True, False, False, True]


def test_odd_pages(spark):
    rows = [(1, "u", None), (1, "u", ""), (None, None, "<"), (2, "u", "</p></div>"), (3, "u", "<div>" * 20_000), (4, "u", "<p" * 50)]
    got = extract_pages(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text"] and got.count() == len(rows)
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


TEXT = "First, a sentence of the article. And another one, a little longer than the first."


@pytest.mark.parametrize("opening,times", [("article", 1), ("article", 10), ("div class=content", 1), ("main", 3)])
def test_article_of_one_paragraph(trees, opening, times):
    text = " ".join([TEXT] * times)
    page = (f"<html><body><nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav><{opening}><p>{text}</p>"
            f"</{opening.split()[0]}><footer>Copyright someone</footer></body></html>")
    assert extract([page], trees) == [text]


@pytest.mark.parametrize("tag", ["p title=it's", 'p class="a""', 'p title="a', "p a='>' b", "p a = \"x>y\"", "p '"])
def test_stray_quotes_in_tags(tag):
    assert [text for _, text in parse(f"<div><{tag}>one<p>it's two<p>three</div>")[1]] == ["one", "it's two", "three"]


def test_decision_is_the_best_of_all_consistent_choices():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(2, 9)
        nodes = [Node("div", "", -1, 0)]
        for k in range(1, n):
            nodes.append(Node("div", "", rng.randrange(k), 1))
        odds = np.array([0.0, *(rng.uniform(-3, 3) for _ in range(n - 1))])
        consistent = [kept for kept in product([True, False], repeat=n)
                      if kept[0] and all(kept[nodes[k].parent] or not kept[k] for k in range(1, n))]
        assert tuple(decide(nodes, odds)) == max(consistent, key=lambda kept: odds[list(kept)].sum())


def test_characters_of_registered_texts(spark, scratch):
    page = f"<article><h1>Été 😀</h1><p>{TEXT}</p></article>"
    spark.createDataFrame([(1, "u", page), (2, "u", None)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert {(r.page_id, r.text, r.n_chars) for r in page_texts(spark, scratch).collect()} == {
        (1, f"Été 😀\n{TEXT}", 6 + len(TEXT)), (2, "", 0)}
