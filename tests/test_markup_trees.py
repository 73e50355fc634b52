"""Tests for HTML parsing, using markup rendered from random reference trees and synthetic malformed markup."""

import time
from dataclasses import dataclass
from html import unescape
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casaflow.html_tree import Page

TAGS = ["div", "div", "span", "section", "link-box", "b"]
CLASSES = ["card", "card", "card-top", "discard", "wide"]
TEXTS = [
    "a card here",
    " 1.250 ",
    "m&#178;",
    "&#55;",
    "&amp;lt;",
    "\n",
    "&nbsp;",
    "<img alt='9 > 8'>",
    "x > y",
]
NOISE_ATTRIBUTES = [
    "",
    "",
    ' title="a < card > 3"',
    " data-class='card'",
    " hidden",
    " id=card",
]


@dataclass
class Element:
    tag: str
    classes: list[str]
    children: list
    start_tag: str

    @property
    def inner(self) -> str:
        return "".join(map(str, self.children))

    def __str__(self) -> str:
        return f"{self.start_tag}{self.inner}</{self.tag}>"

    def child_elements(self) -> list:
        return [child for child in self.children if isinstance(child, Element)]

    def descendants(self) -> list:
        return [
            descendant
            for child in self.child_elements()
            for descendant in (child, *child.descendants())
        ]

    def text(self, deep: bool = True) -> str:
        def get_child_text(child) -> str:
            if isinstance(child, Element):
                return child.text() if deep else ""
            return "" if child.startswith("<") else unescape(child)

        return "".join(map(get_child_text, self.children))


def generate_random_element(rng: Random, depth: int) -> Element:
    tag = rng.choice(TAGS)
    classes = rng.sample(CLASSES, rng.randrange(3))
    quote = rng.choice("\"'")
    class_attribute = f" class={quote}{' '.join(classes)}{quote}" if classes else ""
    start_tag = f"<{rng.choice([tag, tag.upper()])}{rng.choice(NOISE_ATTRIBUTES)}{class_attribute}{rng.choice(NOISE_ATTRIBUTES)}>"
    children = [
        (
            generate_random_element(rng, depth - 1)
            if depth and rng.random() < 0.6
            else rng.choice(TEXTS)
        )
        for _ in range(rng.randrange(5))
    ]
    return Element(tag, classes, children, start_tag)


def cards(root: Element) -> list[Element]:
    return [element for element in root.descendants() if "card" in element.classes]


REFERENCE_SELECTORS = {
    ".card": cards,
    "div.card": lambda root: [card for card in cards(root) if card.tag == "div"],
    "span": lambda root: [
        element for element in root.descendants() if element.tag == "span"
    ],
    ".card>b": lambda root: [
        element
        for element in root.descendants()
        if element.tag == "b"
        and any(element is child for card in cards(root) for child in card.children)
    ],
}


@pytest.mark.parametrize("selector", REFERENCE_SELECTORS)
def test_selected_element_text_matches_reference_tree(selector):
    rng = Random(0)
    for root in (generate_random_element(rng, 6) for _ in range(400)):
        page = Page(root.inner)
        actual = [
            (page.text(element), page.text(element, own=True))
            for element in page.select(selector)
        ]
        expected = [
            (element.text(), element.text(deep=False))
            for element in REFERENCE_SELECTORS[selector](root)
        ]
        assert actual == [
            tuple(" ".join(text.split()) for text in pair) for pair in expected
        ]


@pytest.mark.parametrize(
    ("markup", "elements"),
    [
        ("<ul><li>1<li>2<ul><li>3</ul></ul>4", "ul=123 li=1 li=23 ul=3 li=3"),
        ("<p>1<h2>2</h3>3", "p=1 h2=2"),
        ("<p><b>1<div>2</div>3</p>", "p=1 b=1 div=2"),
        ("<div><b>1</div>2</b></div>", "div=1 b=1"),
        ("<span><div>1</span>2</div>3", "span=123 div=12"),
        ("<a><div>1</a>2</div>3", "a=12 div=12"),
        (
            "<table><tr><td>1<td></div>2<tr><td>3</table>4",
            "table=123 tr=12 td=1 td=2 tr=3 td=3",
        ),
        ("<dl><dt>1<dd>2</dl>", "dl=12 dt=1 dd=2"),
        ("<DIV>1<2<br>3<!-- <p> --><i/>4", "div=1<2 34 br= i="),
        ("<p>1<script>'</p>'</SCRIPT >2<style>", "p=12 script= style="),
        ('<div>1<a href="/cu>t', "div=1"),
        ("<div>1<!-- cut <p>", "div=1"),
        (
            f"<b>R&D &amp;lt; &nope; &#128512; &#{'9' * 5000};",
            "b=R&D &lt; &nope; 😀 \ufffd",
        ),
    ],
)
def test_parser_follows_browser_rules(markup, elements):
    page = Page(markup)
    assert (
        " ".join(f"{element.tag}={page.text(element)}" for element in page.elements[1:])
        == elements
    )


def test_parser_handles_attribute_syntax_variants():
    page = Page(
        """<a data-href="1" href="/x?a=1&amp;b&copy=2"><a download HREF = /y/ href=z><a><a href=''>"""
    )
    assert [link.attribute("href") for link in page.select("a")] == [
        "/x?a=1&b&copy=2",
        "/y/",
        None,
        "",
    ]


_HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in "div p ul li a b h2 br td table template".split()
    for slash in ("", "/")
]


@given(
    st.lists(
        st.sampled_from(
            [*_HTML_FRAGMENTS, "text", " < ", "<!--", "-->", '<a x="', "<script>"]
        )
    )
)
def test_arbitrary_markup_yields_properly_nested_elements(fragments):
    for element in Page("".join(fragments)).elements[1:]:
        assert (
            element.parent.number < element.number < element.end <= element.parent.end
        )
        assert (
            element.parent.first_text
            <= element.first_text
            <= element.end_text
            <= element.parent.end_text
        )


@pytest.mark.parametrize(
    "piece",
    [
        "<div></span>",
        "<span><li>",
        "<a ",
        '<a b="',
        "<script ",
        "<!--",
        "<b></p>",
        "&#1",
    ],
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start = time.process_time()
    Page(piece * 100_000).select("div")
    assert time.process_time() - start < 5
