"""Tests for extracting daily rows and links from HTML. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.functions.markup import extract_day_cells, find_days, find_links
from tests.inputs import day_list_html
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("items", "days"),
    [
        ("<li><div>a</div><div></div><div> </div></li>", [["a", None, " "]]),
        ("<LI><DIV class=x>a</DIV><li><div>b</div>", [["a"], ["b"]]),
        ("<li><div>a<li><div>b", [["a"], ["b"]]),
        (
            "<li><div>a<br>b</div><div><b>c</b></div><div><i></i>d</div>",
            [["a", None, "d"]],
        ),
        ("<li><span>a</span><img src=x><div>c</div>", [[None, None, "c"]]),
        ("<li><p>a<div>b</div>", [[None, "b"]]),
        ("<li><div>5&#8451; &lt;3 < 4&amp;lt;</div>", [["5℃ <3 < 4&lt;"]]),
        ("<li><div>a<!-- x -->b</div><div>c</span>d</div>", [["a", "cd"]]),
        ('<li><div title="x>y">a</div>', [["a"]]),
        (
            "<!-- <li><div>a</div> --><script>'<li></ul>'</script><li><div>b</div>",
            [["b"]],
        ),
        (
            "<li><div>a</div><ul><li><div>inner</div></ul><li><div>b</div>",
            [["a", None], ["b"]],
        ),
        ("", []),
    ],
)
def test_find_days_follows_browser_parsing_rules(items, days):
    assert find_days(day_list_html(items)) == days


def test_find_days_requires_exact_element_path():
    page = day_list_html("<li><div>a</div></li>")
    assert find_days(page.replace('"main clearfix"', "'wide clearfix\nmain'")) == [
        ["a"]
    ]
    assert find_days(page.replace("<html><body>", "")) == [["a"]]
    assert find_days(page[: page.index("</div>") + 3]) == [["a"]]
    assert find_days(page.replace("main clearfix", "main")) == []
    assert find_days(page.replace("tian_three", "tian_three_b")) == []
    assert find_days(page.replace("<body>", "<body><section>")) == []


def test_find_links_requires_full_ancestor_path():
    page = """
        <ul><li><a href="/menu/x">menu</a></ul>
        <div class="wide tablebox"><table><tr><th><li><a href="/head/x">head</a>
        <td><ul><li><A HREF=/one/x><b>甲</b>天气<li><span><a name=end>乙</a></span></ul>
        <tr><td><a href="/bare/x">bare</a><li><a href='a&amp;b'><img></a></table></div>
        <table><tr><td><li><a href="/outside/x">outside</a></table>"""
    assert find_links(page) == [["甲", "/one/x"], ["乙", None], [None, "a&b"]]


def test_extract_day_cells_handles_truncated_multibyte_character(frame):
    page = day_list_html("<li><div>2013-03-01</div><div>晴").encode()
    bodies_df = frame(
        "body binary", [(page[: page.index("晴".encode()) + 1],), (None,)]
    )
    cells_df = bodies_df.select(extract_day_cells(col("body").cast("string")))
    assert_rows(cells_df, [([["2013-03-01", "\N{REPLACEMENT CHARACTER}"]],), ([],)])


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.text(min_size=1), max_size=5), max_size=5),
    st.sampled_from(["", "</li>"]),
)
def test_arbitrary_cell_text_round_trips(days, closing_tag):
    items = "".join(
        "<li>" + "".join(f"<div>{escape(cell)}</div>" for cell in day) + closing_tag
        for day in days
    )
    assert find_days(day_list_html(items)) == days


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- --> <div <li <td <table <a <script \" ' = / x &".split()
        )
    )
)
def test_malformed_html_returns_empty_results_without_raising(fragments):
    assert find_days("".join(fragments)) == find_links("".join(fragments)) == []
