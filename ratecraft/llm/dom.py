"""Parse HTML into a tree of container nodes and text runs, and compute per-node features."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np

# HTML elements grouped by parsing and rendering behavior.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "script style title template noscript svg iframe object select textarea datalist canvas "
    "audio video".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Node traits implied by each tag's semantics in the HTML standard.
TAG_TRAITS = {
    "article": "article main",
    "furniture": "nav aside footer menu dialog search button label fieldset",
    "form": "form",
    "section": "section",
    "header": "header",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl table figure",
    "item": "li dd dt tr td th tbody thead tfoot caption figcaption",
}
TRAITS = ["text", "hidden", "inline", "main", *TAG_TRAITS]
TRAIT_BITS = {trait: 1 << index for index, trait in enumerate(TRAITS)}
TAG_BITS = {
    tag: TRAIT_BITS[trait] for trait, tags in TAG_TRAITS.items() for tag in tags.split()
}
TAG_BITS["main"] |= TRAIT_BITS["main"]
BOILERPLATE_MASK = TRAIT_BITS["furniture"] | TRAIT_BITS["form"] | TRAIT_BITS["hidden"]
HEADLINE_MASK = TRAIT_BITS["title"] | TRAIT_BITS["heading"]
BODY_TEXT_MASK = HEADLINE_MASK | TRAIT_BITS["paragraph"] | TRAIT_BITS["item"]

OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TextRun(NamedTuple):
    """Text between two node boundaries. Runs in the same `block` render without a line break."""

    node: int
    block: int
    parts: list[str]


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    unshown: bool


class Page(HTMLParser):
    """Lenient HTML parser that accepts any string. Nodes are numbered in preorder from root 0.

    Block elements become nodes, as do controls and named elements between blocks. A node's `names`
    are the tokens in its class, id, role and itemprop attributes. Missing and unmatched end tags
    are tolerated. Text that a browser would not render as page content is skipped.
    """

    def __init__(self, html: str):
        super().__init__()
        self.parents = [0]
        self.traits = [0]
        self.depths = [0]
        self.runs: list[TextRun] = []
        self.names: dict[int, set[str]] = {}
        self._chars, self._link_chars = [0], [0]
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._block = 0
        # Browsers accept marked sections and overlong character references, but HTMLParser raises.
        html = OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<!-["
        )
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        # Flush the remaining input as text, unless the page was truncated inside a tag or comment.
        if not self.rawdata.startswith("<"):
            self.close()
        subtree_ends = list(range(len(self.parents)))
        for node in reversed(range(len(subtree_ends))):
            subtree_ends[self.parents[node]] = max(
                subtree_ends[self.parents[node]], subtree_ends[node]
            )
        self._lasts = np.array(subtree_ends)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            self._end("p")
            while tag in IMPLICITLY_CLOSED_BY and self._is_ended_by(tag):
                self._pop()
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        _, node, in_link, skip_text = self._open[-1]
        traits, names = TAG_BITS.get(tag, 0), set()
        if attrs and tag not in ("html", "body"):
            traits = traits | TRAIT_BITS["hidden"] * _is_hidden(attrs)
            names = _names(attrs)
        if (
            tag in BLOCK_TAGS
            or traits & BOILERPLATE_MASK
            or names
            and not self._is_in_text(node)
        ):
            node = self._add(
                node, traits | TRAIT_BITS["inline"] * (tag not in BLOCK_TAGS)
            )
            if names:
                self.names[node] = names
        self._open.append(
            _OpenElement(
                tag, node, in_link or tag == "a", skip_text or tag in NON_TEXT_TAGS
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        self._end(tag)

    def handle_data(self, data: str) -> None:
        _, parent, in_link, skip_text = self._open[-1]
        if skip_text:
            return
        run = self.runs[-1] if self.runs else None
        in_block = run is not None and run.block == self._block
        n_chars = len(data.strip())
        if not (in_block and self.parents[run.node] == parent):
            if not (in_block or n_chars):
                return
            self.runs.append(
                run := TextRun(self._add(parent, TRAIT_BITS["text"]), self._block, [])
            )
        run.parts.append(data)
        self._chars[run.node] += n_chars
        self._link_chars[run.node] += n_chars * in_link

    def shapes(self) -> np.ndarray:
        """Return content and position features, one row per node, independent of `names`."""
        traits = np.array(self.traits)
        parents = np.array(self.parents)
        own_chars = np.array(self._chars)
        own_non_link_chars = own_chars - self._link_chars
        chars = self.totals(own_chars)
        non_link_chars = self.totals(own_non_link_chars)
        density = self._density(own_non_link_chars)
        page_total = max(non_link_chars[0], 1)
        is_title = traits & TRAIT_BITS["title"] > 0
        is_article = traits & TRAIT_BITS["article"] > 0
        body_text_chars = np.bincount(
            parents, non_link_chars * (traits & BODY_TEXT_MASK > 0), len(parents)
        )
        is_headline = traits & HEADLINE_MASK > 0
        features = [
            np.ones(len(parents)),
            np.log1p(np.minimum(chars, 2000)) / 8,
            1 - non_link_chars / np.maximum(chars, 1),
            non_link_chars / page_total,
            (np.cumsum(own_non_link_chars) - own_non_link_chars) / page_total,
            body_text_chars / np.maximum(chars, 1),
            density,
            self.above(density == 1),
            self.above(is_title),
            self.above(is_headline & (np.cumsum(is_headline) == 1)),
            self.above(is_article & (np.cumsum(is_article) == 1)),
            self.totals(is_article) > is_article,
        ]
        return np.vstack([traits >> np.arange(len(TRAITS))[:, None] & 1, features]).T

    def standings(self, boilerplate_scores: np.ndarray) -> np.ndarray:
        """Return features comparing each node with the rest of the page, given boilerplate scores.

        A high score down-weights a node's text but never to zero, so some text always ranks first.
        """
        traits = np.array(self.traits)
        weights = np.exp(self._inherited(np.log(1.001 - boilerplate_scores)))
        weighted_chars = (np.array(self._chars) - self._link_chars) * weights
        density = self._density(weighted_chars)
        is_content = weights > 0.5
        is_article = (traits & TRAIT_BITS["article"] > 0) & is_content
        has_title = self.above((traits & TRAIT_BITS["title"] > 0) & is_content)
        has_article = self.above(is_article)
        features = [
            boilerplate_scores,
            self.totals(weighted_chars) / max(weighted_chars.sum(), 1),
            density,
            self.above(density == 1) & ~has_article[0],
            has_title,
            has_article,
            self.totals(is_article) > is_article,
            is_article & has_title,
            is_article & ~has_title[0],
        ]
        return np.transpose(features)

    def masses(self) -> np.ndarray:
        """Return each node's fraction of the page's text, excluding its descendants."""
        return np.array(self._chars) / max(sum(self._chars), 1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.cumsum(values)
        return prefix_sums[self._lasts] - prefix_sums + values

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Extend `mask` to include all ancestors of the selected nodes."""
        return self.totals(mask) > 0

    def below(self, mask: np.ndarray) -> np.ndarray:
        """Extend `mask` to include all descendants of the selected nodes."""
        return np.maximum.accumulate(np.where(mask, self._lasts, -1)) >= np.arange(
            len(mask)
        )

    def _inherited(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(
            values - np.bincount(self._lasts + 1, values, len(values) + 1)[:-1]
        )

    def _density(self, char_counts: np.ndarray) -> np.ndarray:
        """Score nodes by the text in their own or their children's runs, scaled by the page max."""
        direct = np.bincount(self.parents, char_counts, len(char_counts))
        scores = np.maximum(
            direct, np.bincount(self.parents, np.append(0, direct[1:]), len(direct))
        )
        return scores / max(scores.max(), 1)

    def _is_in_text(self, node: int) -> bool:
        block_has_text = bool(self.runs) and self.runs[-1].block == self._block
        return block_has_text or self.traits[node] & BODY_TEXT_MASK > 0

    def _add(self, parent: int, traits: int) -> int:
        self.parents.append(parent)
        self.traits.append(traits)
        self.depths.append(self.depths[parent] + 1)
        self._chars.append(0)
        self._link_chars.append(0)
        return len(self.parents) - 1

    def _is_ended_by(self, tag: str) -> bool:
        innermost = self._open[-1]
        is_inline = (
            innermost.node > 0
            and innermost.tag not in BLOCK_TAGS
            and not innermost.unshown
        )
        return is_inline or innermost.tag in IMPLICITLY_CLOSED_BY[tag]

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def blocks(runs: Iterable[TextRun]) -> Iterator[tuple[int, str]]:
    """Yield `(block_id, text)` for each non-blank block, with whitespace collapsed."""
    for block_id, block_runs in groupby(runs, lambda run: run.block):
        # bytes.split() only splits on ASCII whitespace, preserving no-break spaces as browsers do.
        words = (
            "".join(part for run in block_runs for part in run.parts).encode().split()
        )
        if text := b" ".join(words).decode().strip():
            yield block_id, text


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    values = (
        value or ""
        for name, value in attrs
        if name in ("class", "id", "role", "itemprop")
    )
    return {word.lower() for value in values for word in NAME_WORD.findall(value)}


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name, value) == ("aria-hidden", "true")
        or (name == "style" and HIDDEN_STYLE.search(value or ""))
        for name, value in attrs
    )
