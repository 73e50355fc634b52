"""Synthetic labelled pages for training the extractor on common layouts that a corpus's own labels may not cover.

Pages are assembled at random from typical site components, using semantic tags, descriptive class names, opaque class
names or table layouts. The words are placeholders, since the features depend only on the shape of the text.
"""

from collections.abc import Callable, Iterator
from random import Random

from casaflow.llm.page_blocks import CONTENT, CUE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "form": "form",
}
_SYLLABLES = (
    "al",
    "be",
    "cor",
    "di",
    "en",
    "fa",
    "gru",
    "is",
    "lo",
    "mun",
    "o",
    "pre",
    "st",
    "tion",
    "ve",
)


class _PageGenerator:
    """Generates one page and records its article blocks in `main_text`."""

    def __init__(self, rng: Random):
        self.rng = rng
        self.style = rng.choice(
            ["semantic", "semantic", "named", "named", "unnamed", "table"]
        )
        self.paragraph_tag = "div" if rng.random() < 0.1 else "p"
        self.paragraph_frame = "<div>{}</div>" if rng.random() < 0.1 else "{}"
        self.main_text: list[str] = []

    def phrase(self, min_words: int, max_words: int) -> str:
        n_words = self.rng.randint(min_words, max_words)
        return " ".join(
            "".join(self.rng.choices(_SYLLABLES, k=2)) for _ in range(n_words)
        ).capitalize()

    def sometimes(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self.rng.random() < probability else ""

    def several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self.rng.randint(min_count, max_count))
        )

    def wrapped(self, tags: list[str], inner_html: str) -> str:
        return "<{0}>{1}</{0}>".format(self.rng.choice(tags), inner_html)

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.phrase(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.rng.random() < 0.4:
            return self.link(max_words) + self.several(
                1, 5, lambda: f" | {self.link(max_words)}"
            )
        return (
            f"<ul>{self.several(2, 5, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def box(self, cue: str, inner_html: str) -> str:
        if self.style == "semantic" and cue in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[cue]}>{inner_html}</{_SEMANTIC_TAGS[cue]}>"
        use_cue_word = self.style in ("semantic", "named") and (
            cue == CONTENT or self.rng.random() < 0.9
        )
        css_class = (
            self.rng.choice(CUE_WORDS[cue].split())
            if use_cue_word
            else f"x{self.rng.randrange(99)}"
        )
        return f'<div class="{css_class}">{inner_html}</div>'

    def title(self) -> str:
        return self.wrapped(["h2", "h3", "h4"], self.phrase(1, 4))

    def message(self, cue: str) -> str:
        text = self.phrase(2, self.rng.choice([8, 25, 70])) + self.rng.choice(
            [".", ".", "", f". {self.link()}"]
        )
        inner_html = self.rng.choice([text, f"<p>{text}</p>"])
        button = self.sometimes(
            0.7 * (cue in ("form", "notice")),
            lambda: f"<button>{self.phrase(1, 2)}</button>",
        )
        return self.box(cue, self.sometimes(0.2, self.title) + inner_html + button)

    def extras(self) -> str:
        return self.box(
            "extras",
            self.sometimes(0.6, self.title) + self.links(self.rng.choice([2, 9])),
        )

    def teasers(self) -> str:
        tag = "article" if self.style == "semantic" else "div"
        return self.several(
            2,
            4,
            lambda: f"<{tag}><h3>{self.link(8)}</h3><p>{self.phrase(5, 50)}.</p></{tag}>",
        )

    def byline(self) -> str:
        return self.box(
            "extras",
            f"{self.phrase(2, 4)} {self.rng.randint(1, 28)}, {self.rng.randint(1990, 2030)}",
        )

    def comments(self) -> str:
        tag = self.rng.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )

        def generate_comment() -> str:
            text = f"<p>{self.phrase(2, self.rng.choice([20, 90]))}.</p>"
            return f"<{tag}>{self.sometimes(0.7, self.byline)}{text}{self.sometimes(0.4, self.link)}</{tag}>"

        return self.box(
            "comments",
            self.sometimes(0.8, self.title) + self.several(1, 5, generate_comment),
        )

    def kept(self, tag: str, text: str, link_text: str = "") -> str:
        self.main_text.append(f"{link_text} {text}".strip())
        return (
            f'<{tag}><a href="/">{link_text}</a> {text}</{tag}>'
            if link_text
            else f"<{tag}>{text}</{tag}>"
        )

    def paragraph(self) -> str:
        suffix = self.rng.choices(
            [".", "", "!!", ":", " 2.0", " 1987.", " © 2001."], [30, 5, 1, 1, 2, 2, 1]
        )[0]
        text = self.phrase(1, self.rng.choice([4, 30, 60, 120])) + suffix
        link_text = self.sometimes(0.2, lambda: self.phrase(1, 4))
        return self.paragraph_frame.format(
            self.kept(self.paragraph_tag, text, link_text)
        )

    def article_part(self) -> str:
        def generate_items(tag: str, max_words: int) -> str:
            suffix = self.rng.choice([".", "", "", " 7"])
            return self.several(
                2, 3, lambda: self.kept(tag, self.phrase(1, max_words) + suffix)
            )

        generator_weights = {
            self.paragraph: 24,
            lambda: self.kept(
                self.rng.choice(["h2", "h2", "h3", "h4"]), self.phrase(1, 7)
            )
            + self.paragraph(): 4,
            lambda: self.wrapped(["ul", "ol"], generate_items("li", 15)): 2,
            lambda: f"<blockquote>{self.paragraph()}</blockquote>": 1,
            lambda: self.kept(
                self.rng.choice(["pre", "blockquote"]), self.phrase(3, 30)
            ): 1,
            lambda: f"<table><tr>{generate_items('th', 2)}</tr><tr>{generate_items('td', 5)}</tr></table>": 1,
            lambda: f"<dl>{self.kept('dt', self.phrase(1, 2))}{self.kept('dd', self.phrase(3, 20))}</dl>": 0.5,
            lambda: f"<figure><img>{self.kept('figcaption', self.phrase(3, 12))}</figure>": 0.7,
            lambda: self.wrapped(
                ["section", "div"], self.several(1, 4, self.paragraph)
            ): 3,
            lambda: self.message(
                self.rng.choice(["advert", "advert", "sidebar", "form", "notice"])
            ): 2,
            self.extras: 1,
        }
        return self.rng.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def article(self) -> str:
        header = self.sometimes(
            0.9,
            lambda: self.kept(
                self.rng.choices(["h1", "h2"], [8, 1])[0], self.phrase(1, 12)
            ),
        )
        header += self.sometimes(0.3, self.byline)
        if self.style in ("semantic", "named") and self.rng.random() < 0.3:
            header = self.box("header", header)
        body = self.paragraph() + self.several(
            0, self.rng.choice([2, 10]), self.article_part
        )
        if self.rng.random() < 0.4:
            body = self.box(CONTENT, body)
        footer = self.sometimes(0.15, lambda: self.message("footer")) + self.sometimes(
            0.1, self.comments
        )
        if self.style == "semantic":
            return self.wrapped(["article"] * 4 + ["main"], header + body + footer)
        omit_wrapper = self.style == "table" or self.rng.random() < 0.15
        return (
            header + body + footer
            if omit_wrapper
            else self.box(CONTENT, header + body + footer)
        )

    def top(self) -> str:
        site_name = self.wrapped(
            ["h1", "div", "p"], self.rng.choice([self.link(), self.phrase(1, 6)])
        )
        return (
            self.sometimes(0.4, lambda: self.message("notice"))
            + self.sometimes(0.7, lambda: self.box("header", site_name))
            + self.sometimes(0.9, lambda: self.box("menu", self.links()))
            + self.sometimes(0.3, lambda: self.message("advert"))
        )

    def bottom(self) -> str:
        legal_text = f"{self.rng.choice(['© 2020 ', '© ', ''])}{self.phrase(2, 25)}."
        footer = self.rng.choice(
            [
                legal_text,
                self.links(),
                f"<p>{legal_text}</p>",
                f"{self.links()}<p>{legal_text}</p>",
            ]
        )
        if self.style == "table":
            return footer
        notice = self.sometimes(0.15, lambda: self.message("notice"))
        return self.sometimes(0.9, lambda: self.box("footer", footer)) + notice

    def page(self) -> str:
        main_column = (
            self.article()
            + self.sometimes(0.3, self.extras)
            + self.sometimes(0.5, self.comments)
        )
        main_column += self.sometimes(0.15, self.teasers) + self.sometimes(
            0.2, lambda: self.message("form")
        )
        if self.rng.random() < 0.4:
            main_column = (
                f"<main>{main_column}</main>"
                if self.style == "semantic"
                else self.box(CONTENT, main_column)
            )
        blurb = self.several(0, 2, lambda: f"<p>{self.phrase(4, 60)}.</p>")
        columns = [
            main_column,
            self.sometimes(
                0.6, lambda: self.box("sidebar", self.title() + blurb + self.links(7))
            ),
        ]
        self.rng.shuffle(columns)
        layout = (
            "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>"
            if self.style == "table"
            else "{}{}{}{}"
        )
        return f"<html><body>{layout.format(self.top(), *columns, self.bottom())}</body></html>"

    def bare_page(self) -> str:
        """Generate a minimal page with only main text, only a menu and footer, or both."""
        template = self.rng.choice(
            [
                "{}",
                self.box("menu", self.links()) + "{}" + f"<div>{self.bottom()}</div>",
            ]
        )
        if template != "{}" and self.rng.random() < 0.4:
            return template.format("")
        if self.rng.random() < 0.2:
            return template.format(
                self.kept(self.rng.choice(["span", "body", "div"]), self.phrase(1, 60))
            )
        headline = self.sometimes(0.5, lambda: self.kept("h1", self.phrase(1, 9)))
        return template.format(headline + self.several(1, 5, self.paragraph))


def generate_labelled_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield `n_pages` pairs of HTML and main text. The output is deterministic for a given seed."""
    rng = Random(seed)
    for _ in range(n_pages):
        generator = _PageGenerator(rng)
        html = generator.bare_page() if rng.random() < 0.12 else generator.page()
        yield html, "\n\n".join(generator.main_text)
