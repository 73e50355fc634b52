"""Split an HTML page into leaf blocks and extract features from each block's ancestors, text and position."""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from casaflow.html_tree import BLOCK_TAGS, HEADINGS, Element, Page

CONTENT = "content"

# Keywords in tags, roles, classes and ids that commonly identify each type of page section.
CUE_WORDS = {
    "comments": "comment comments commentlist discussion disqus feedback replies reply respond responses reviews",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo promoted promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "button fieldset form login newsletter search signup subscribe subscription",
    "extras": "author byline meta popular recommended related share sharing social tags teaser toolbar trending",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toc topnav",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner header masthead top topbar",
    CONTENT: "article content entry main post prose story",
}
_CUES = {cue: frozenset(words.split()) for cue, words in CUE_WORDS.items()}
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe an element's state or topic rather than its role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)-\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist noscript object select svg template video".split()
)
_STRUCTURAL_TAGS = frozenset(
    "article aside blockquote dl figure footer form header main nav ol table ul".split()
)
_DIGIT = re.compile(r"\d")


class Block(NamedTuple):
    """A span of text delimited by block elements or blank lines."""

    text: str
    features: list[str]
    is_marked_as_article: bool


class _ElementContext(NamedTuple):
    """Properties that text inherits from its element and that element's ancestors."""

    block: Element
    ancestors: frozenset[str] = frozenset()
    nearest_cue: str = "none"
    is_aside: bool = False
    in_link: bool = False
    invisible: bool = False


class _MarkupSignature(NamedTuple):
    """A leaf's markup below the nearest ancestor that contains other leaves. Article paragraphs share a signature."""

    holder: Element
    tag: str = ""
    depth: int = 0
    outermost_class: str = ""


class _Leaf(NamedTuple):
    text: str
    link_share: float
    context: _ElementContext
    place: int


@lru_cache(4096)
def _match_cue(names: str) -> str | None:
    parts = {part.lower() for part in _NAME_PART.findall(_MODIFIER.sub("", names))}
    return next(
        (cue for cue, words in _CUES.items() if not words.isdisjoint(parts)), None
    )


def _is_invisible(element: Element) -> bool:
    attributes = element.attributes
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _build_contexts(page: Page) -> list[_ElementContext]:
    """Derive each element's context from its parent's, ignoring boilerplate cues on page-level wrappers."""
    chars_before = list(
        accumulate((len(text.strip()) for text in page.texts), initial=0)
    )
    headlines_before = list(
        accumulate((element.tag == "h1" for element in page.elements), initial=0)
    )

    def is_page_wrapper(element: Element) -> bool:
        text_ratio = (
            chars_before[element.end_text] - chars_before[element.first_text]
        ) / (chars_before[-1] or 1)
        has_headline = headlines_before[element.end] > headlines_before[element.number]
        return element.tag in ("html", "body") or (
            element.tag in ("div", "form") and has_headline and text_ratio > 0.7
        )

    contexts = [_ElementContext(page.root)]
    for element in page.elements[1:]:
        block, ancestors, nearest_cue, is_aside, in_link, invisible = contexts[
            element.parent.number
        ]
        tag = names = element.tag
        if attributes := element.attributes:
            names = " ".join(
                [
                    tag,
                    *(
                        attributes.get(name, "")
                        for name in ("class", "id", "role", "itemprop")
                    ),
                ]
            )
            in_link = in_link or (tag == "a" and "href" in attributes)
            invisible = invisible or _is_invisible(element)
        if (cue := _match_cue(names)) and cue != CONTENT and is_page_wrapper(element):
            cue = None
        elif tag in _STRUCTURAL_TAGS:
            ancestors = ancestors | {f"in {tag}"}
        if cue:
            is_article_header = cue == "header" and nearest_cue == CONTENT
            nearest_cue = "article header" if is_article_header else cue
            is_aside = is_aside or not (cue == CONTENT or is_article_header)
        block = element if tag in BLOCK_TAGS else block
        contexts.append(
            _ElementContext(
                block,
                ancestors,
                nearest_cue,
                is_aside,
                in_link,
                invisible or tag in _INVISIBLE_TAGS,
            )
        )
    return contexts


def _find_block_boundaries(page: Page, visible: list[Element]) -> list[int]:
    """Return the indices into `page.texts` at which blocks start or end."""
    bounds = {
        index
        for element in visible
        if element.tag in BLOCK_TAGS
        for index in (element.first_text, element.end_text)
    }
    line_breaks = pairwise(
        element.first_text for element in visible if element.tag == "br"
    )
    empty_lines = {
        end for start, end in line_breaks if "".join(page.texts[start:end]).isspace()
    }
    return sorted({0, len(page.texts)} | bounds | empty_lines)


def _leaves(page: Page) -> list[_Leaf]:
    contexts = _build_contexts(page)
    visible = [
        element for element in page.elements if not contexts[element.number].invisible
    ]
    leaves = []
    for start, end in pairwise(_find_block_boundaries(page, visible)):
        fragments = [
            (page.texts[position], contexts[page.owners[position].number])
            for position in range(start, end)
        ]
        fragments = [
            (text, context) for text, context in fragments if not context.invisible
        ]
        if text := " ".join("".join(text for text, _ in fragments).split()):
            nonblank = [
                (len(text.strip()), context)
                for text, context in fragments
                if not text.isspace()
            ]
            link_density = sum(
                size for size, context in nonblank if context.in_link
            ) / sum(size for size, _ in nonblank)
            # Use an inline element's cue only if the element contains all of the block's text.
            context = (
                nonblank[0][1]
                if len(nonblank) == 1
                else contexts[nonblank[0][1].block.number]
            )
            leaves.append(_Leaf(text, link_density, context, start))
    return leaves


def _forms(page: Page, leaves: list[_Leaf]) -> list[_MarkupSignature]:
    positions = [leaf.place for leaf in leaves]
    signatures = [_MarkupSignature(page.root)]
    for element in page.elements[1:]:
        n_leaves = bisect_left(positions, element.end_text) - bisect_left(
            positions, element.first_text
        )
        container, _, depth, css_class = signatures[element.parent.number]
        nested = _MarkupSignature(
            container,
            element.tag,
            depth + 1,
            css_class if depth else element.attributes.get("class", ""),
        )
        signatures.append(
            _MarkupSignature(element)
            if n_leaves > 1 or element.tag == "article"
            else nested
        )
    return [signatures[leaf.context.block.number] for leaf in leaves]


def _find_paragraph_signature(
    page: Page, leaves: list[_Leaf], signatures: list[_MarkupSignature]
) -> _MarkupSignature:
    """Return the signature with the most non-link, non-boilerplate text, boosted by content cues and headlines."""
    weights = Counter({_MarkupSignature(page.root): 0})
    headline_containers = set()
    follows_headline = False
    for (text, link_density, context, _), signature in zip(leaves, signatures):
        if not context.is_aside:
            weights[signature] += (
                len(text)
                * (1 - link_density)
                * (4 if context.nearest_cue == CONTENT else 1)
            )
            is_headline = context.block.tag == "h1" and not link_density
            if is_headline or follows_headline:
                headline_containers.add(signature.holder)
            follows_headline = is_headline
    return max(
        weights,
        key=lambda signature: weights[signature]
        * (4 if signature.holder in headline_containers else 1),
    )


def _relative_position(position: int, element: Element) -> str:
    return (
        "before"
        if position < element.first_text
        else "within" if position < element.end_text else "after"
    )


class _PageOutline:
    """Page-level structure used to compute each leaf's features relative to the other leaves.

    The *core* is the paragraphs' container, and the *story* is the lowest common ancestor of the core and its headline.
    """

    def __init__(self, page: Page, leaves: list[_Leaf]):
        self._leaves = leaves
        self._forms = _forms(page, leaves)
        self._paragraphs = _find_paragraph_signature(page, leaves, self._forms)
        self._core = self._story = core = self._paragraphs.holder
        candidates = [leaf for leaf in leaves if not leaf.context.is_aside]
        headlines = [
            leaf.place
            for leaf in candidates
            if leaf.context.block.tag == "h1" and leaf.place < core.end_text
        ]
        self._headline = min(
            headlines,
            key=lambda position: abs(position - core.first_text),
            default=None,
        )
        while (
            self._headline is not None
            and _relative_position(self._headline, self._story) != "within"
        ):
            self._story = self._story.parent
        self._marks = {"in article", "in main"} & set().union(
            *{leaf.context.ancestors for leaf in candidates}
        )
        self._names_content = any(
            leaf.context.nearest_cue == CONTENT for leaf in candidates
        )

    def _zone(self, context: _ElementContext) -> str:
        if context.is_aside:
            return "aside"
        if context.nearest_cue != "none":
            return context.nearest_cue
        return "beside content" if self._names_content else "unnamed"

    def features(self) -> Iterator[list[str]]:
        first_kind_by_container: dict[Element, str] = {}
        for leaf, (previous, signature) in zip(
            self._leaves, pairwise([self._paragraphs, *self._forms])
        ):
            text, link_density, context, position = leaf
            zone, tag = f"zone {self._zone(context)}", f"tag {context.block.tag}"
            link_bucket = (
                f"link share {math.ceil(2 * link_density) + (link_density == 1)}"
            )
            shape = (
                "sentence"
                if text.rstrip('"”»)').endswith(tuple(".!?…。"))
                else "phrase"
            )
            kind = (
                "link"
                if link_density > 0.5
                else "heading" if context.block.tag in HEADINGS else shape
            )
            first_kind = first_kind_by_container.setdefault(signature.holder, kind)
            locations = (
                f"{_relative_position(position, self._core)} core",
                f"{_relative_position(position, self._story)} story",
            )
            flags = {
                "bias": True,
                "headline": position == self._headline,
                "before headline": position < (self._headline or 0),
                "like the paragraphs": signature == self._paragraphs,
                "wrapped unlike them": signature != self._paragraphs
                and signature.depth > 1,
                "named unlike them": signature.outermost_class
                not in ("", self._paragraphs.outermost_class),
                "follows sibling": signature.holder is previous.holder,
                "odd one at the end": leaf is self._leaves[-1]
                and signature.tag != previous.tag,
                "copyright notice": text.startswith(("©", "Copyright")),
                "short with digits": len(text) < 60 and _DIGIT.search(text),
            }
            yield [
                *(
                    zone,
                    tag,
                    link_bucket,
                    f"cue {context.nearest_cue}",
                    *sorted(context.ancestors),
                ),
                *(
                    f"not {landmark}"
                    for landmark in sorted(self._marks - context.ancestors)
                ),
                *(
                    f"{zone}, {feature}"
                    for feature in (
                        tag,
                        *locations,
                        link_bucket,
                        shape,
                        min(len(text).bit_length(), 9),
                    )
                ),
                (
                    f"held by core, {tag}"
                    if signature.holder is self._core
                    else f"group opened by {first_kind}"
                ),
                *(name for name, is_set in flags.items() if is_set),
            ]


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, with HTML entities decoded and whitespace collapsed."""
    page = Page(html)
    leaves = _leaves(page)
    return [
        Block(
            text, features, "in article" in context.ancestors and not context.is_aside
        )
        for (text, _, context, _), features in zip(
            leaves, _PageOutline(page, leaves).features()
        )
    ]
