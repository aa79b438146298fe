"""Synthetic pages labelled with their main text, for training until real labels are available.

Page sections have random lengths and use one of five layouts: semantic elements, named ``div``
elements, anonymous ``div`` elements, no containers, and misleading markup. In the last three, word
counts and link densities are needed to separate the article from the boilerplate.
"""

from __future__ import annotations

from itertools import count, cycle, islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetframe.llm.html_cues import LAYOUT_NAMES, NAME_CUES

LAYOUTS = ("semantic", "named", "anonymous", "flat", "misleading")
SEMANTIC, NAMED, ANONYMOUS, FLAT, MISLEADING = LAYOUTS

# The semantic tag for each page section that has one.
_SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "content": "article",
    "sidebar": "aside",
    "newsletter": "form",
    "footer": "footer",
}


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``layout, html, text`` rows, where ``text`` has one article block per line."""
    rng = Random(seed)
    # Misleading pages vary the most, so generate twice as many of them.
    layouts = islice(cycle([*LAYOUTS, MISLEADING]), n_pages)
    pages = (
        (_MisleadingPage if layout == MISLEADING else _SyntheticPage)(layout, rng)
        for layout in layouts
    )
    return spark.createDataFrame(pa.Table.from_pylist([page.row() for page in pages]))


class _SyntheticPage:
    def __init__(self, layout: str, rng: Random) -> None:
        self._layout, self._random = layout, rng
        self._numbers = count()
        self._main_text: list[str] = []

    def row(self) -> dict[str, str]:
        before_content = [
            self._part("header", self._label()),
            self._part("menu", self._links(3, 8)),
        ]
        widgets = (self._links(2, 4) + self._label() for _ in range(3))
        after_content = [self._part("sidebar", "".join(widgets))]
        if self._layout != FLAT:
            before_content += self._some(
                self._prose("cookie", 1), self._prose("advert", 1)
            )
            after_content += self._some(
                self._prose("comments", 3), self._prose("newsletter", 1)
            )
            after_content += self._some(f"<div><p>{self._words(3, 30)}</p></div>")
            self._random.shuffle(after_content)
        footer = self._part("footer", f"{self._links(1, 4)}<p>{self._words(3, 9)}</p>")
        is_content_only = self._random.random() < 0.3
        title = f"<h1>{self._main(1, 12)}</h1>" if self._random.random() < 0.6 else ""
        outer_title, inner_title = (
            (title, "") if self._random.random() < 0.3 else ("", title)
        )
        content = outer_title + self._part(
            "content", inner_title + self._article(is_content_only, bool(outer_title))
        )
        body = (
            content
            if is_content_only
            else "".join([*before_content, content, *after_content, footer])
        )
        return self._row(body)

    def _row(self, body: str) -> dict[str, str]:
        html = f"<html><body>{body}</body></html>"
        return {
            "layout": self._layout,
            "html": html,
            "text": "\n".join(self._main_text),
        }

    def _article(self, is_content_only: bool, follows_title: bool) -> str:
        is_marked = self._layout in (SEMANTIC, NAMED)
        # A very short article can only be identified by its markup.
        is_short = is_marked and self._random.random() < 0.4
        parts = self._some(self._links(1, 3)) if is_marked and not follows_title else []
        parts.append(self._paragraph(is_short))
        for _ in range(
            self._random.randint(0 if is_marked or is_content_only else 2, 5)
        ):
            parts += [self._insert(is_marked), self._paragraph(is_short)]
        return "".join([*parts, *self._some(self._links(1, 4))])

    def _paragraph(self, is_short: bool) -> str:
        words = (self._main(1, 12) if is_short else self._main(18, 90)).split()
        n_linked = self._random.choice(
            (0, 0, self._random.randint(0, len(words) * 2 // 3))
        )
        return f'<p><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</p>'

    def _insert(self, is_marked: bool) -> str:
        kind = self._random.choice(
            ("heading", "list", "remark", "advert", "links", "none")
        )
        if kind == "heading":
            return f"<h2>{self._main(1, 7)}</h2>"
        if kind == "list":
            return (
                f"<ul>{''.join(f'<li>{self._main(1, 12)}</li>' for _ in range(3))}</ul>"
            )
        if kind == "remark":
            return f"<p>{self._main(1, 12)}</p>"
        if kind == "links" and is_marked:
            return self._links(1, 3)
        return self._prose("advert", 1) if kind == "advert" and is_marked else ""

    def _part(self, name: str, inner_html: str) -> str:
        if self._layout == FLAT:
            return inner_html
        if self._layout == ANONYMOUS:
            return f"<div>{inner_html}</div>"
        if self._layout == SEMANTIC and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        return f'<div class="{name}">{inner_html}</div>'

    def _prose(self, name: str, max_paragraphs: int) -> str:
        paragraphs = [
            f"<p>{self._words(2, 30)}</p>"
            for _ in range(self._random.randint(1, max_paragraphs))
        ]
        return self._part(name, "".join([*self._some(self._label()), *paragraphs]))

    def _label(self) -> str:
        tag = self._random.choice(("p", "h3"))
        return f"<{tag}>{self._words(1, 6)}</{tag}>"

    def _links(self, min_links: int, max_links: int) -> str:
        labels = [
            self._words(1, 6) for _ in range(self._random.randint(min_links, max_links))
        ]
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{label}</a></li>' for label in labels)
            + "</ul>"
        )

    def _some(self, *parts: str) -> list[str]:
        return [part for part in parts if self._random.random() < 0.5]

    def _main(self, min_words: int, max_words: int) -> str:
        self._main_text.append(self._words(min_words, max_words))
        return self._main_text[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{n}"
            for n in islice(self._numbers, self._random.randint(min_words, max_words))
        )


class _MisleadingPage(_SyntheticPage):
    """A page whose main content has boilerplate-like names and whose teasers use article tags."""

    def row(self) -> dict[str, str]:
        choose = self._random.choice
        tag = choose(("article", "article", "main", "div"))
        is_short = tag == "article" and self._random.random() < 0.3
        has_title = is_short or self._random.random() < 0.7
        class_names = " ".join(
            ["post" * (tag == "div"), *self._some(self._misleading())]
        )
        teasers = "".join(
            self._teaser(tag == "main") for _ in range(choose((0, 1, 1, 3)))
        )
        inner_teasers, outer_teasers = (
            (teasers, "") if tag != "article" and choose((0, 1)) else ("", teasers)
        )

        story = f'<{tag} class="{class_names}">{self._story(has_title, is_short)}{inner_teasers}</{tag}>'
        after_content = [choose(("{}", "<aside>{}</aside>")).format(outer_teasers)]
        after_content += self._some(
            self._comments(), self._box(), self._named("notice_name")
        )
        after_content += self._some(f"<form><p>{self._words(3, 45)}</p></form>")
        self._random.shuffle(after_content)
        wrapper_class = choose(
            (self._misleading(), f"content-{self._name('side_name')}", "")
        )
        body = choose(
            (f'<div class="{wrapper_class}">{{}}</div>', "{}", "<main>{}</main>")
        )
        body = body.format(story + "".join(after_content[: choose((0, 1, 5, 5))]))

        menu = f"<nav>{self._links(3, 8)}</nav>"
        header = f"<header><h1>{self._words(1, 4)}</h1>{menu}</header>"
        before_content = self._some(choose((menu, header)), self._named("advert_name"))
        footer = choose(
            (f"<footer>{self._words(3, 45)}</footer>", self._named("footer_name"))
        )
        # Legal text can be longer than the main content and have no markup that identifies it.
        legal_text = "".join(
            f"<p>{self._words(10, 90)}</p>" for _ in range(choose((0, 0, 1, 2, 4)))
        )
        return self._row(
            "".join(
                [*before_content, body, f"<div>{legal_text}</div>", *self._some(footer)]
            )
        )

    def _story(self, has_title: bool, is_short: bool) -> str:
        choose, parts = self._random.choice, []
        if has_title:
            headline = choose(("{}", '<a href="/">{}</a>')).format(self._main(1, 12))
            title = (
                f"<h1>{headline}</h1>"
                if is_short or choose((0, 1, 1))
                else f"<h2>{headline}</h2>"
            )
            parts.append(choose(("{}", "{}", "<header>{}</header>")).format(title))
        parts.append(self._paragraph(is_short))
        for _ in range(self._random.randint(0, 3)):
            parts.append("" if is_short else self._passage())
            parts += [self._paragraph(is_short) for _ in range(choose((0, 1, 1)))]
        aside = f"<aside><p>{self._words(5, 45)}</p></aside>"
        extras = (
            aside,
            f"<footer>{self._label()}</footer>",
            self._comments(),
            self._box(),
        )
        return "".join([*parts, *self._some(choose(extras))])

    def _passage(self) -> str:
        kind = self._random.choice(
            ("section", "section", "heading", "link", "advert", "box")
        )
        if kind == "section":
            heading = (
                f"<h2>{self._main(1, 7)}</h2>" if self._random.random() < 0.7 else ""
            )
            return f'<section id="{self._misleading()}">{heading}{self._paragraph(False)}</section>'
        if kind == "heading":
            return f'<h2 id="{self._misleading()}">{self._main(1, 7)}</h2>{self._paragraph(False)}'
        if kind == "link":
            return f'<p><a href="/">{self._main(3, 45)}</a></p>'
        return self._named("advert_name") if kind == "advert" else self._box()

    def _teaser(self, allow_untitled: bool) -> str:
        if not allow_untitled or self._random.random() < 0.6:
            title = f'<h3><a href="/">{self._words(2, 9)}</a></h3>'
            return f"<article>{title}<p>{self._words(4, 25)}</p></article>"
        return f"<article><p>{self._words(4, 25)}</p></article>"

    def _comments(self) -> str:
        tag = self._random.choice(("article", "div"))
        texts = (self._words(3, 45) for _ in range(self._random.randint(1, 3)))
        comments = "".join(f"<{tag}><p>{text}</p></{tag}>" for text in texts)
        return f'<section id="{self._name("comment_name")}">{comments}</section>'

    def _box(self) -> str:
        class_name = self._random.choice((self._name("side_name"), self._misleading()))
        return f'<div class="{class_name}">{self._label()}{self._links(2, 4)}</div>'

    def _named(self, cue: str) -> str:
        return f'<div class="{self._name(cue)}">{self._words(1, 45)}</div>'

    def _name(self, cue: str) -> str:
        choose = self._random.choice
        return "-".join(
            [choose(NAME_CUES[cue].split()), *self._some(choose(sorted(LAYOUT_NAMES)))]
        )

    def _misleading(self) -> str:
        return f"{self._random.choice(' '.join(NAME_CUES.values()).split())}-topic"
