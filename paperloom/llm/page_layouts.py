"""Generate synthetic web pages with labelled main text, to train an extractor when no labelled data exists.

Each page randomises its markup style (semantic tags, descriptive class names or opaque ones), boilerplate
and text lengths, so a model cannot rely on any single feature. The words are placeholder text.
"""

import random
import re
import string
from collections.abc import Callable

from paperloom.llm.dom import CUE_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def compose_page(seed: int) -> str:
    """Generate a page where elements with a ``data-main`` attribute contain all the main text and no other text."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.semantic, self.telling = self.chance(0.5), self.chance(0.6)
        self.stops = self.rng.choice([0, 0.05, 0.15, 0.15, 0.3])
        self.wordy = self.rng.choice(
            [4, 15, 60, 60, 120, 400]
            if self.semantic or self.telling
            else [30, 60, 120, 400]
        )

    def page(self) -> str:
        if self.chance(0.04):
            return self.rng.choice([self.article, self.paragraph, self.body_text])()
        article = "" if self.chance(0.03) else self.article()
        main_column = (
            self.some(0.15, self.menu, self.advert)
            + article
            + self.some(0.3, self.sharing, self.comments)
        )
        if self.chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self.semantic
                else self.box("content", main_column)
            )
        columns = self.shuffled(
            main_column, self.some(0.5, self.sidebar), self.some(0.35, self.advert)
        )
        top = "".join(
            self.shuffled(
                self.some(0.4, self.notice), self.some(0.6, self.masthead, self.menu)
            )
        )
        bottom = (
            self.some(0.2, self.form, self.teasers)
            + self.some(0.85, self.footer)
            + self.some(0.15, self.notice)
        )
        if not self.semantic and self.chance(0.2):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(filter(None, columns))}<tr><td>{bottom}</table>"
        else:
            body = top + self.wrapped("".join(columns)) + bottom
        return f"<html><head><title>{self.words(8)}</title></head><body>{self.wrapped(body)}</body>"

    def article(self) -> str:
        tag = self.rng.choice(["h1", "h1", "h1", "h2"])
        headline = (
            f"<{tag} data-main>{self.words(14)}</{tag}>" if self.chance(0.85) else ""
        )
        if headline and self.chance(0.2):
            headline = (
                f"<header>{headline}</header>"
                if self.semantic
                else self.box("header", headline)
            )
        if not self.semantic and self.chance(0.08):
            return f"<div data-main>{headline}{'<br>'.join(self.prose() for _ in range(self.size(12)))}</div>"
        sections = [self.body_text() for _ in range(self.rng.choice([1, 1, 1, 2, 3]))]
        if self.chance(0.4):
            use_section_tag = self.chance(0.3)
            sections = [
                (
                    f"<section>{body}</section>"
                    if use_section_tag
                    else self.box("content", body)
                )
                for body in sections
            ]
        content = (
            headline
            + "".join(sections)
            + self.some(0.1, self.sharing, self.teasers, self.footer, self.comments)
        )
        return (
            f"<article>{content}</article>"
            if self.semantic and self.chance(0.85)
            else self.box("content", content)
        )

    def body_text(self) -> str:
        builders = [
            self.paragraph,
            self.subheading,
            self.listing,
            self.quotation,
            self.table,
            self.interruption,
        ]
        weights = [12, *[self.chance(0.5) for _ in builders[1:]]]
        selected_builders = [
            self.paragraph,
            *self.rng.choices(builders, weights, k=self.size(24) - 1),
        ]
        if self.chance(0.06 if self.semantic else 0.15):
            return f"<div data-main>{'<br><br>'.join(self.prose() for _ in selected_builders)}</div>"
        html = "".join(builder() for builder in selected_builders)
        return re.sub(r"<(/?)p\b", r"<\1div", html) if self.chance(0.1) else html

    def paragraph(self) -> str:
        return f"<p data-main>{self.prose()}</p>"

    def subheading(self) -> str:
        return f"<h3 data-main>{self.words(8)}</h3>"

    def listing(self) -> str:
        return f"<ul data-main>{''.join(f'<li>{self.prose()}</li>' for _ in range(1 + self.size(6)))}</ul>"

    def quotation(self) -> str:
        templates = [
            "<blockquote data-main><p>{}</p></blockquote>",
            "<blockquote data-main>{}</blockquote>",
        ]
        templates += [
            "<pre data-main>{}</pre>",
            "<figure data-main><img><figcaption>{}</figcaption></figure>",
        ]
        return self.rng.choice(templates).format(self.prose())

    def table(self) -> str:
        rows = [
            f"<tr><td>{self.words(5)}</td><td>{self.words(20)}</td></tr>"
            for _ in range(self.size(5))
        ]
        return f"<table data-main>{''.join(rows)}</table>"

    def interruption(self) -> str:
        extra_builders = [self.notice, self.sidebar] if self.telling else []
        return self.rng.choice(
            [
                self.advert,
                self.advert,
                self.teasers,
                self.form,
                self.sharing,
                *extra_builders,
            ]
        )()

    def menu(self) -> str:
        return self.box("menu", self.links(3))

    def masthead(self) -> str:
        template = self.rng.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
        )
        site_name = template.format(self.words(3))
        return self.box(
            "header",
            site_name
            + self.some(0.4, self.remark, self.menu)
            + self.some(0.2, self.form),
        )

    def footer(self) -> str:
        return self.box(
            "footer",
            self.some(0.5, self.menu) + self.remark("&copy; " * self.chance(0.5)),
        )

    def sidebar(self) -> str:
        return self.box(
            "sidebar",
            self.some(0.5, self.remark, self.menu, self.advert, self.form)
            or self.teasers(),
        )

    def teasers(self) -> str:
        tag = "article" if self.semantic and self.chance(0.5) else "div"
        cards = [
            f"<{tag}><h3><a>{self.words(10)}</a></h3>{self.remark()}</{tag}>"
            for _ in range(1 + self.size(3))
        ]
        return self.box(
            "sidebar",
            self.some(0.6, self.caption)
            + self.rng.choice(["".join(cards), self.links(12)]),
        )

    def advert(self) -> str:
        link = f"<a>{self.words(15)}</a>"
        return self.box(
            "advert",
            self.remark() if self.chance(0.6 if self.telling else 0.1) else link,
        )

    def notice(self) -> str:
        action = self.rng.choice(
            ["<button>ok</button>", f" <a>{self.words(2)}</a>", ""]
        )
        return self.box("notice", self.remark() + action)

    def form(self) -> str:
        fields = (
            f"<label>{self.words(3)}</label><input><button>{self.words(2)}</button>"
        )
        return self.box("form", self.some(0.5, self.caption, self.remark) + fields)

    def sharing(self) -> str:
        return self.box("share", self.links(2))

    def comments(self) -> str:
        tag = self.rng.choice(["div", "li", "article" if self.semantic else "div"])
        author_template = self.rng.choice(
            ["<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", *[""] * self.telling]
        )
        attrs = self.name("comments" if self.chance(0.7) else None)
        reply = self.rng.choice(["", "", "<a>reply</a>"])
        bodies = [
            f"<p>{self.words(30)} {self.words(self.rng.choice([20, 150]))}</p>"
            for _ in range(self.size(10))
        ]
        entries = [
            f"<{tag}{attrs}>{author_template.format(self.words(3))}{body}{reply}</{tag}>"
            for body in bodies
        ]
        if self.telling and self.chance(0.2):
            entries = bodies
        return self.box(
            "comments",
            self.some(0.6, self.caption) + "".join(entries) + self.some(0.3, self.form),
        )

    def caption(self) -> str:
        return f"<h3>{self.words(3)}</h3>"

    def remark(self, prefix: str = "") -> str:
        return self.rng.choice(["{}", "<p>{}</p>"]).format(
            prefix + self.words(self.rng.choice([15, 40, 200]))
        )

    def links(self, max_words: int) -> str:
        links = [f"<a>{self.words(max_words)}</a>" for _ in range(1 + self.size(7))]
        return self.rng.choice(
            [
                " | ".join(links),
                f"<ul><li>{'<li>'.join(links)}</ul>",
                f"<p>{'<p>'.join(links)}</p>",
            ]
        )

    def box(self, role: str, content: str) -> str:
        if self.semantic and role in _SEMANTIC_TAGS and self.chance(0.85):
            tag = _SEMANTIC_TAGS[role]
            return f"<{tag}{self.name(None)}>{content}</{tag}>"
        return f"<div{self.name(role)}>{f'<div>{content}</div>' if self.chance(0.2) else content}</div>"

    def wrapped(self, content: str) -> str:
        """Add random layout wrappers, some with class names that would mislead a rule-based extractor."""
        for _ in range(self.rng.choice([0, 0, 1, 2])):
            tag, css_class = self.rng.choice(
                [("div", "")] * 8
                + [("div", "has-sidebar"), ("div", "no-ads"), ("form", "")]
            )
            content = f'<{tag} class="{css_class}">{content}</{tag}>'
        return content

    def name(self, role: str | None) -> str:
        if role and self.telling and self.chance(0.95):
            return f' class="{self.rng.choice(CUE_KEYWORDS[role].split())}"'
        return self.rng.choice(["", f' class="x{self.rng.randrange(999)}"'])

    def prose(self) -> str:
        link = (
            f" <a>{self.words(4)}</a> {self.words(self.wordy)}"
            if self.chance(0.2)
            else ""
        )
        return f"{self.words(self.wordy)} {self.words(self.wordy) if self.chance(0.8) else ''}{link}"

    def words(self, max_words: int) -> str:
        lengths = self.rng.choices(range(1, 11), k=self.size(max_words))
        return " ".join(
            string.ascii_lowercase[:length] + "." * self.chance(self.stops)
            for length in lengths
        )

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self.chance(probability))

    def shuffled(self, *fragments: str) -> list[str]:
        return self.rng.sample(fragments, len(fragments))

    def size(self, max_size: int) -> int:
        """Sample a log-uniform integer from 1 to ``max_size``."""
        return int((max_size + 1) ** self.rng.random())

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
