"""Synthetic labelled training pages, built from placeholder text in common web layouts.

Labels from a crawl tend to cover only a few templates. These pages train the extractor on other
cases, such as comments inside an article, pages without semantic tags, and misleading class names.
"""

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()
# Common CSS class names for each page component.
CLASS_NAMES = {
    "masthead": "header masthead topbar banner",
    "menu": (
        "menu nav navbar navigation breadcrumb breadcrumbs pagination share sharing social tags"
    ),
    "sidebar": "sidebar aside rail widget related recommended popular trending complementary",
    "comments": "comments comment replies respond discussion disqus_thread",
    "notice": "ad ads advert advertisement sponsored promo cookie consent notice popup newsletter",
    "footer": "footer copyright legal contentinfo",
    "article": "post entry story content article",
    "layout": "site page wrapper container box area inner block left top",
}
BOILERPLATE_KINDS = ["menu", "sidebar", "comments", "notice", "footer"]


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs. The output is deterministic for a given `seed`."""
    rng = Random(seed)
    for _ in range(n_pages):
        layout = _Layout(rng)
        yield layout.page(), "\n\n".join(layout.main_blocks)


class _Layout:
    """Builds one page, marking its components with semantic tags, class names, or neither."""

    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self.main_blocks: list[str] = []

    def page(self) -> str:
        header = self._some(self._masthead, self._menu, self._notice)
        content = [
            self._article() + self._some(self._comments),
            self._some(self._sidebar),
        ]
        self.random.shuffle(content)
        content = self._maybe_wrapped("".join(content), "div", "main", *self._frames())
        page = self._maybe_wrapped(
            header + content, "div", "form", *self._frames(), chance=0.25
        )
        page += self._some(self._notice, self._form, self._footer)
        page = self._maybe_wrapped(page, "div", "form", *self._frames(), chance=0.3)
        return f"<html><body>{page}</body></html>"

    def _article(self) -> str:
        heading_tag = self.random.choice(["h1", "h1", "h1", "h2"])
        title = (
            _wrap_in_tag(heading_tag, self._main(2, 10)) if self._chance(0.85) else ""
        )
        blocks = [
            _wrap_in_tag("p", self._main(*self.random.choice([(3, 20), (20, 150)])))
        ]
        blocks += [
            self._passage() for _ in range(self.random.choice([0, 1, 1, 2, 4, 8]))
        ]
        if self.style == "bare":
            return _wrap_in_tag(
                "div", title + "".join(blocks) + _wrap_in_tag("p", self._main(40, 150))
            )
        body = self._maybe_wrapped(
            "".join(blocks), "div", "section", self._named("div", "article")
        )
        title = self._maybe_wrapped(
            title, "header", 'div class="post-header"', chance=0.3
        )
        boilerplate = self._some(self._comments, self._footer, self._form, chance=0.2)
        tag = "article" if self.style == "tags" else "div"
        tag_with_classes = f'{tag} class="{self._word("article")} {self._misnomer()}"'
        start_tag = self.random.choice(
            [self._part("article", "article"), tag_with_classes]
        )
        article = _wrap_in_tag(start_tag, title + body + boilerplate)
        return self._maybe_wrapped(article, *self._frames(), chance=0.2)

    def _frames(self) -> list[str]:
        """Return start tags for article wrappers, which are often named after nearby boilerplate."""
        return [self._named("div", "article"), f'div class="{self._misnomer()}"']

    def _misnomer(self) -> str:
        boilerplate_class = self._word(self.random.choice(BOILERPLATE_KINDS))
        return f"{self.random.choice(['has', 'with', 'no', 'category', self._coinage()])}-{boilerplate_class}"

    def _chapter(self) -> str:
        """Generate an article section with a topic-based `id` that may resemble boilerplate."""
        topic = self.random.choice(
            [self._word(self.random.choice(BOILERPLATE_KINDS)), self._coinage()]
        )
        heading = _wrap_in_tag("h2", self._main(1, 5)) if self._chance(0.5) else ""
        paragraphs = (
            _wrap_in_tag("p", self._main(10, 90))
            for _ in range(self.random.randint(1, 3))
        )
        tag = self.random.choice(["section", "section", "div"])
        return _wrap_in_tag(
            f'{tag} id="{topic}-{self._coinage()}"', heading + "".join(paragraphs)
        )

    def _passage(self) -> str:
        kinds = "p p p p p h2 ul table quote section inset inset chapter chapter"
        kind = self.random.choice(kinds.split())
        if kind == "chapter":
            return self._chapter()
        if kind == "inset" and self.style != "bare":
            return self.random.choice(
                [self._notice, self._menu, self._sidebar, self._hidden]
            )()
        if kind == "ul":
            return _wrap_in_tag(
                "ul", "".join(_wrap_in_tag("li", self._main(1, 15)) for _ in range(3))
            )
        if kind == "table":
            cells = "".join(_wrap_in_tag("td", self._main(1, 4)) for _ in range(2))
            return _wrap_in_tag("table", _wrap_in_tag("tr", cells))
        if kind in ("quote", "section"):
            tag = (
                "blockquote"
                if kind == "quote"
                else self.random.choice(["section", "div"])
            )
            return _wrap_in_tag(tag, self._maybe_wrapped(self._main(2, 60), "p"))
        if kind == "h2":
            return _wrap_in_tag("h2", self._main(1, 8))
        text = self._main(*self.random.choice([(1, 5), (5, 120)]))
        link_text = text[
            : int(len(text) * self.random.choice([0, 0, 0, 0.1, 0.3, 0.7]))
        ]
        start_tag = f'p class="{self._coinage()}"' if self._chance(0.2) else "p"
        if self._chance(0.1):
            return _wrap_in_tag(
                "div",
                _wrap_in_tag(f'span class="{self._coinage()}"', text[:9]) + text[9:],
            )
        return _wrap_in_tag(
            start_tag, _wrap_in_tag("a", link_text) + text[len(link_text) :]
        )

    def _masthead(self) -> str:
        site_name = self._maybe_wrapped(self._words(1, 4), "a")
        site_name = _wrap_in_tag(
            self.random.choice(["h1", "div", "div", "p"]), site_name
        )
        start_tag = self._part("header", "masthead")
        return _wrap_in_tag(start_tag, site_name + self._some(self._menu, self._blurb))

    def _menu(self) -> str:
        links = [
            _wrap_in_tag("a", self._words(1, 6))
            for _ in range(self.random.randint(2, 5))
        ]
        list_html = _wrap_in_tag(
            "ul", "".join(_wrap_in_tag("li", link) for link in links)
        )
        return _wrap_in_tag(
            self._part("nav", "menu"),
            self.random.choice([list_html, " | ".join(links)]),
        )

    def _sidebar(self) -> str:
        teaser = self._maybe_wrapped(
            self._blurb(), "article" if self.style == "tags" else "div"
        )
        inner_html = (
            _wrap_in_tag("h3", self._words(1, 3)) + teaser + self._some(self._menu)
        )
        return _wrap_in_tag(self._part("aside", "sidebar"), inner_html)

    def _comments(self) -> str:
        if self.style == "bare":
            return ""
        n_comments = self.random.choice([1, 1, 2, 5])
        texts = [_wrap_in_tag("p", self._words(3, 150)) for _ in range(n_comments)]
        tag = self.random.choice(["article", "div", "div"])
        if self._chance(0.25):
            return "".join(
                _wrap_in_tag(f'{tag} class="comment"', text) for text in texts
            )
        start_tag = self.random.choice(
            [tag, f'{tag} class="comment"', 'div class="text"', None]
        )
        comments = "".join(
            _wrap_in_tag(start_tag, text) if start_tag else text for text in texts
        )
        heading = self._some(lambda: _wrap_in_tag("h2", self._words(1, 2)))
        container_tag = self._named(
            self.random.choice(["section", "div", "div"]), "comments", coined=0
        )
        return _wrap_in_tag(container_tag, heading + comments)

    def _notice(self) -> str:
        tag_with_class = self._named(
            self.random.choice(["div", "div", "div", "p"]), "notice"
        )
        start_tag = "div" if self.style == "bare" else tag_with_class
        return _wrap_in_tag(
            start_tag, self._words(3, 30) if start_tag[0] == "p" else self._blurb()
        )

    def _form(self) -> str:
        return _wrap_in_tag(
            "form", self._some(self._blurb) + _wrap_in_tag("button", self._words(1, 2))
        )

    def _footer(self) -> str:
        return _wrap_in_tag(
            self._part("footer", "footer"), self._blurb() + self._some(self._menu)
        )

    def _hidden(self) -> str:
        return _wrap_in_tag(
            self.random.choice(["p hidden", 'p class="ad"']), self._words(3, 40)
        )

    def _blurb(self) -> str:
        return self._maybe_wrapped(
            self._words(3, 25 if self.style == "bare" else 70), "p"
        )

    def _part(self, tag: str, kind: str) -> str:
        return {"tags": tag, "names": self._named("div", kind), "bare": "div"}[
            self.style
        ]

    def _named(self, tag: str, kind: str, coined: float = 0.1) -> str:
        suffixes = [
            "",
            f"-{self._word('layout')}",
            f"-{self._word(kind)}",
            f"-{self._coinage()}",
        ]
        (suffix,) = self.random.choices(suffixes, [0.6, 0.2, 0.1, coined])
        return f'{tag} class="{self._word(kind)}{suffix}"'

    def _word(self, kind: str) -> str:
        return self.random.choice(CLASS_NAMES[kind].split())

    def _coinage(self) -> str:
        """Generate a random identifier that is unlikely to appear on any other page."""
        return "".join(self.random.choices(ascii_lowercase, k=7))

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a main-text block. Its full stop distinguishes it from boilerplate."""
        self.main_blocks.append(f"{self._words(min_words, max_words)}.")
        return self.main_blocks[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        )

    def _some(self, *builders: Callable[[], str], chance: float = 0.6) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _maybe_wrapped(
        self, inner_html: str, *start_tags: str, chance: float = 0.5
    ) -> str:
        return (
            _wrap_in_tag(self.random.choice(start_tags), inner_html)
            if self._chance(chance)
            else inner_html
        )

    def _chance(self, chance: float) -> bool:
        return self.random.random() < chance


def _wrap_in_tag(start_tag: str, inner_html: str) -> str:
    return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>" if inner_html else ""
