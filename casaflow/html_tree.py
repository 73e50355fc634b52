"""Single-pass HTML parser that extracts elements and text nodes with browser-style error recovery.

Follows the rules of the HTML standard that determine a text node's parent: raw text, implied and unmatched end tags,
and tags or elements left open in a truncated page. `<tag/>` is self-closing, as in XHTML. Parsing time is linear
in the page length, with no limit on nesting depth or tag length.
"""

import html
import re
import sys
from bisect import bisect_left
from collections import defaultdict
from functools import cached_property, lru_cache

# Element groups from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
    "xmp",
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_CLOSING_TAGS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr li main menu nav ol p pre search section summary table ul""".split()
)
_TABLE_PART_TAGS = frozenset("caption colgroup tbody td tfoot th thead tr".split())
_SCOPE_TAGS = frozenset(
    "applet caption html marquee object table td template th".split()
)
BLOCK_TAGS = (
    _PARAGRAPH_CLOSING_TAGS
    | _TABLE_PART_TAGS
    | _SCOPE_TAGS
    | {"body", "button", "noscript", "select"}
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)

# The parser tracks the innermost open element per category, so it never has to scan the stack of open elements.
_TAG_CATEGORIES = {
    "#block": BLOCK_TAGS,
    "#heading": HEADINGS,
    "#cell": {"caption", "td", "th"},
    "#rows": {"tbody", "tfoot", "thead"},
    "#definition": {"dd", "dt"},
    "#item bound": BLOCK_TAGS - {"address", "div", "p"},
    "#scope": _SCOPE_TAGS,
    "#paragraph scope": _SCOPE_TAGS | {"button"},
    "#list scope": _SCOPE_TAGS | {"ol", "ul"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_RAW_ELEMENT = rf"({'|'.join(RAW_TEXT_TAGS)})(?=[\s>])({_ATTRIBUTES})(?<!/)>(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?"
_TAG = rf"(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>"
_IGNORED = r"/?[a-z].*|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?"
# Matches a markup token and the text after it. Truncated tags, comments and declarations are not captured.
_TOKEN = re.compile(
    rf"(?:<(?:{_RAW_ELEMENT}|{_TAG}|{_IGNORED}))?((?:[^<]++|<(?![a-z!?/]))*+)",
    re.I | re.S | re.A,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.A
)
_REFERENCE_IN_ATTRIBUTE = re.compile(r"&(?:#\w+;?|\w+;)", re.A)
_LONG_NUMBER = re.compile(r"(?<=&#)[0-9]{9,}")


def decode_entities(text: str) -> str:
    """Decode HTML5 character references."""
    # Python rejects integers with thousands of digits. Truncate to eight, which is already outside the Unicode range.
    return html.unescape(
        _LONG_NUMBER.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(markup))
    }


_parse_attributes_cached = lru_cache(4096)(_parse_attributes)


class Element:
    """An HTML element. Its descendants and text nodes are index ranges into `Page.elements` and `Page.texts`."""

    __slots__ = (
        "attributes",
        "end",
        "end_text",
        "first_text",
        "number",
        "parent",
        "tag",
    )

    def __init__(
        self,
        tag: str,
        markup: str,
        parent: "Element | None",
        number: int,
        first_text: int,
    ):
        self.tag = tag
        self.parent = parent
        self.number = number
        self.first_text = first_text
        self.attributes = (
            _parse_attributes_cached(markup)
            if len(markup) < 200
            else _parse_attributes(markup)
        )

    def attribute(self, name: str) -> str | None:
        """Return an attribute's decoded value. Named references require a semicolon, so `&copy=1` is preserved."""
        value = self.attributes.get(name)
        return (
            _REFERENCE_IN_ATTRIBUTE.sub(lambda match: decode_entities(match[0]), value)
            if value and "&" in value
            else value
        )


@lru_cache(1024)
def _get_tag_categories(tag: str) -> tuple[str, ...]:
    return tag, *(category for category, tags in _TAG_CATEGORIES.items() if tag in tags)


@lru_cache(1024)
def _get_closing_rules(name: str) -> tuple[tuple[str, str], ...]:
    """Return (category, scope boundary) pairs for the open elements that a `tag` or `/tag` closes."""
    tag = name.removeprefix("/")
    if name == tag:
        implied_end_tags = {
            "a": [("a", "#block")],
            "body": [("head", "#block")],
            "li": [("li", "#item bound")],
            "option": [("option", "#block")],
            "tr": [("#cell", "table"), ("tr", "table")],
            **dict.fromkeys(
                _TAG_CATEGORIES["#definition"], [("#definition", "#item bound")]
            ),
            **dict.fromkeys(_TAG_CATEGORIES["#cell"], [("#cell", "table")]),
            **dict.fromkeys(
                _TAG_CATEGORIES["#rows"],
                [("#cell", "table"), ("tr", "table"), ("#rows", "table")],
            ),
            **dict.fromkeys(HEADINGS, [("#heading", "#block")]),
        }
        return *implied_end_tags.get(tag, ()), *[("p", "#paragraph scope")] * (
            tag in _PARAGRAPH_CLOSING_TAGS
        )
    if tag in ("body", "html"):
        return ()
    if tag in HEADINGS:
        return (("#heading", "#scope"),)
    boundaries = dict.fromkeys(_TABLE_PART_TAGS | {"table"}, "table")
    boundaries |= {"li": "#list scope", "p": "#paragraph scope", "template": "template"}
    return ((tag, boundaries.get(tag, "#scope" if tag in BLOCK_TAGS else "#block")),)


class Page:
    """A parsed HTML page. `elements` is in document order, starting with an unnamed root. `texts` holds the decoded
    text nodes, `owners` their parent elements, and `unclosed` the tags of elements that had no explicit end tag.
    """

    def __init__(self, markup: str):
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self.owners: list[Element] = []
        self.unclosed: set[str] = set()
        self._open: list[Element | None] = [None]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._overdue: set[Element] = set()
        self._selected: dict[str, list[int]] = {}
        self.root = self._start("", "")
        for raw_name, raw_attributes, name, attributes, text in _TOKEN.findall(markup):
            if name:
                self._read_tag(name.lower(), attributes)
            elif raw_name:
                self._start(raw_name.lower(), raw_attributes)
                self._end()
            if text:
                self.texts.append(decode_entities(text) if "&" in text else text)
                self.owners.append(self._open[-1])
        while len(self._open) > 1:
            self.unclosed.add(self._end().tag)

    def _start(self, tag: str, attributes: str) -> Element:
        element = Element(
            tag, attributes, self._open[-1], len(self.elements), len(self.texts)
        )
        for category in _get_tag_categories(tag):
            self._depths[category].append(len(self._open))
        self.elements.append(element)
        self._open.append(element)
        return element

    def _end(self) -> Element:
        element = self._open.pop()
        element.end, element.end_text = len(self.elements), len(self.texts)
        for category in _get_tag_categories(element.tag):
            self._depths[category].pop()
        return element

    def _read_tag(self, name: str, attributes: str) -> None:
        for category, boundary in _get_closing_rules(name):
            if not (depth := self._depths[category][-1]):
                continue
            if depth >= self._depths[boundary][-1]:
                while len(self._open) > depth + 1:
                    self.unclosed.add(self._end().tag)
                self._end()
                while self._open[-1] in self._overdue:
                    self._end()
            elif category in _FORMATTING_TAGS:
                # If a formatting element is closed inside a block it contains, defer closing it until that block ends.
                self._overdue.add(self._open[depth])
        if name[0] == "/":
            return
        if name == "br":
            self.texts.append(" ")
            self.owners.append(self._open[-1])
        self._start(name, attributes)
        if name in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            self._end()

    @cached_property
    def _by_tag_and_class(self) -> dict[tuple[str, str], list[int]]:
        indices = defaultdict(list)
        for element in self.elements:
            indices[element.tag, element.attributes.get("class", "")].append(
                element.number
            )
        return indices

    def _matching(self, selector: str) -> list[int]:
        """Return sorted indices of the elements matching `tag`, `.class`, `tag.class`, or `parent>child` of those."""
        if selector not in self._selected:
            parent_selector, _, child_selector = selector.rpartition(">")
            target_tag, _, target_class = child_selector.partition(".")
            indices = sorted(
                index
                for (tag, classes), indices in self._by_tag_and_class.items()
                if target_tag in ("", tag)
                and (not target_class or target_class in classes.split())
                for index in indices
            )
            if parent_selector:
                parent_indices = set(self._matching(parent_selector))
                indices = [
                    index
                    for index in indices
                    if self.elements[index].parent.number in parent_indices
                ]
            self._selected[selector] = indices
        return self._selected[selector]

    def select(
        self, selector: str, start: int = 0, end: int = sys.maxsize
    ) -> list[Element]:
        """Return the elements matching `selector` in the index range [start, end), in document order."""
        indices = self._matching(selector)
        return [
            self.elements[index]
            for index in indices[
                bisect_left(indices, start) : bisect_left(indices, end)
            ]
        ]

    def first(
        self, selector: str, start: int = 0, end: int = sys.maxsize
    ) -> Element | None:
        """Return the first element that `select` would match, or None."""
        indices = self._matching(selector)
        pos = bisect_left(indices, start)
        return (
            self.elements[indices[pos]]
            if pos < len(indices) and indices[pos] < end
            else None
        )

    def text(self, element: Element, own: bool = False) -> str:
        """Return an element's text with whitespace collapsed and trimmed.

        If `own` is true, descendants' text is excluded. The content of raw text elements is never included.
        """
        text_slice = slice(element.first_text, element.end_text)
        texts = self.texts[text_slice]
        if own:
            texts = [
                text
                for text, owner in zip(texts, self.owners[text_slice])
                if owner is element
            ]
        return " ".join("".join(texts).split())
