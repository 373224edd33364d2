"""Element selection on hand-written pages."""

from __future__ import annotations

import pytest

from pagesift.functions.html import Select, parse_html, parse_selector, select_all


def texts(html, sel):
    return parse_html(html).select(sel)


def test_class_token_must_be_whole_word():
    sel = Select("s", tag="div", classes=("sectionDoc",))
    html = '<div class="sectionDocTxt">x</div><div class="a sectionDoc">y</div>'
    assert texts(html, sel) == ["y"]


def test_text_joins_descendants_untrimmed():
    assert texts("<li>a<b>b</b> c</li>", Select("li", tag="li")) == ["ab c"]
    assert texts("<li>  x  </li>", Select("li", tag="li")) == ["  x  "]


def test_entities_are_decoded_in_text_and_attributes():
    html = '<a href="/p?a=1&amp;b=2">x &amp; y &#x27;z&#x27; &nbsp;</a>'
    out = texts(html, Select("a", tag="a", attrs=("href",)))
    assert out == [{"text": "x & y 'z'  ", "href": "/p?a=1&b=2"}]


def test_script_style_and_comments_are_not_text():
    html = "<div>a<script>var x = '</p>';</script><style>p{}</style><!-- c -->b</div>"
    assert texts(html, Select("d", tag="div")) == ["ab"]


def test_void_elements_close_at_once():
    html = '<div><img src="x.png"><span>t</span></div>'
    sel = Select("img", tag="img", attrs=("src",))
    assert texts(html, sel) == [{"text": "", "src": "x.png"}]
    assert texts(html, Select("d", tag="div")) == ["t"]


def test_stray_end_tags_are_ignored_and_open_elements_close_at_end():
    html = "<div>a</span>b<p>c"
    assert texts(html, Select("d", tag="div")) == ["abc"]
    assert texts(html, Select("p", tag="p")) == ["c"]


def test_end_tag_closes_inner_open_elements():
    html = "<div><p>a<b>b</div>c"
    assert texts(html, Select("d", tag="div")) == ["ab"]


def test_exact_class_attribute():
    html = '<div class="t_G_1 closestAppointMentText">x</div><div class="closestAppointMentText t_G_1">y</div>'
    sel = Select("a", class_exact="t_G_1 closestAppointMentText")
    assert texts(html, sel) == ["x"]


def test_attribute_value_and_presence():
    html = '<div role="dialog"><div class="secondDiv">MD</div></div><link rel="x"><link href="h">'
    dialog = Select("dialog", attr="role", attr_value="dialog", first=True, text=False,
                    children=(Select("cells", classes=("secondDiv",)),))
    assert texts(html, dialog) == {"cells": ["MD"]}
    link = parse_selector("link[href]", attrs=("href",))
    assert texts(html, link) == [{"text": "", "href": "h"}]


def test_first_and_exists():
    html = "<h1>one</h1><h1>two</h1>"
    assert texts(html, Select("h", tag="h1", first=True)) == "one"
    assert texts(html, Select("h", tag="h2", first=True)) is None
    assert texts(html, Select("h", tag="h1", exists=True)) is True


def test_children_search_only_inside_each_match():
    html = ('<div class="card"><a href="1">x</a></div><div class="card"></div>'
            '<div class="card"><a href="3">z</a><a href="4">w</a></div>')
    sel = Select("cards", classes=("card",), text=False,
                 children=(Select("a", tag="a", first=True, text=False, attrs=("href",)),))
    assert texts(html, sel) == [{"a": {"href": "1"}}, {"a": None}, {"a": {"href": "3"}}]


def test_selector_syntax():
    s = parse_selector("a.docPropTitle")
    assert (s.tag, s.classes) == ("a", ("docPropTitle",))
    s = parse_selector("div[role=dialog]")
    assert (s.tag, s.attr, s.attr_value) == ("div", "role", "dialog")
    with pytest.raises(ValueError):
        parse_selector("div > a")


def test_missing_page():
    assert select_all(None, (Select("h", tag="h1"),)) is None
    assert select_all("", (Select("h", tag="h1"),)) == {"h": []}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tokenizer_agrees_with_stdlib_parser_on_every_page(tables):
    import os

    import pyarrow.parquet as pq

    from conftest import data_root
    from pagesift import profile as P
    from pagesift.profile import GENERIC_ATTRS, GENERIC_SELECTORS
    from stdlib_tree import parse_with_stdlib

    generic = [parse_selector(s, attrs=GENERIC_ATTRS) for s in GENERIC_SELECTORS]
    pages = pq.read_table(os.path.join(data_root(), tables, "captures.parquet"), columns=["html"]).column(0).to_pylist()
    checked = 0
    for html in pages:
        if html is None:
            continue
        fast, slow = parse_html(html), parse_with_stdlib(html)
        for sel in (*P.RESULT_PAGE, *P.DETAIL_PAGE, *generic):
            assert fast.select(sel) == slow.select(sel), sel.name
        checked += 1
    assert checked > 100


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_has_match_agrees_with_the_tree(tables):
    import os

    import pyarrow.parquet as pq

    from conftest import data_root
    from pagesift import profile as P
    from pagesift.functions.html import has_match

    markers = [s for s in (*P.RESULT_PAGE, *P.DETAIL_PAGE) if not s.children]
    pages = pq.read_table(os.path.join(data_root(), tables, "captures.parquet"), columns=["html"]).column(0).to_pylist()
    for html in pages:
        if html is None:
            continue
        doc = parse_html(html)
        for sel in markers:
            assert has_match(html, sel) == bool(doc.find(sel)), sel.name


def test_has_match_skips_comments_and_scripts():
    from pagesift.functions.html import has_match

    sel = Select("l", classes=("t_G_11_BF",))
    assert not has_match('<!-- <div class="t_G_11_BF"> --><script>"<div class=t_G_11_BF>"</script>', sel)
    assert has_match('<p><span class="x t_G_11_BF">1</span>', sel)
    assert not has_match("", sel) and not has_match(None, sel)
