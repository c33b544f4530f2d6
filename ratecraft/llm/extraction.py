"""Main text extraction from web pages, using a graphical model over their DOM trees."""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ratecraft.llm.batches import map_texts
from ratecraft.llm.columns import with_fields
from ratecraft.llm.dom import TRAIT_BITS, BOILERPLATE_MASK, HEADLINE_MASK, Page, blocks
from ratecraft.llm.fitting import HASH_RANGE, bounded_sample
from ratecraft.llm.node_names import NameModel
from ratecraft.llm.page_layouts import generate_synthetic_pages
from ratecraft.llm.tree_model import CLUTTER, CONTENT, FRAME, Forest, TreeModel
from ratecraft.runtime import materialize

log = logging.getLogger(__name__)

MAX_PAGE_BYTES = 200_000
ARTICLE_TAG = r"<(?i:article|main)"
EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "n_chars": pa.int64(), "confidence": pa.float64()}
)


@dataclass(frozen=True)
class MainTextExtractor:
    model: TreeModel
    names: NameModel
    n_labelled_pages: int = 0

    @classmethod
    def fit(
        cls,
        labelled_pages: DataFrame,
        max_pages: int = 300,
        max_page_bytes: int = MAX_PAGE_BYTES,
        n_starter_pages: int = 800,
    ) -> "MainTextExtractor":
        """Train on `html` labelled with its main `text`, in the block format `extract` returns.

        Collects a hash-based sample of at most `max_pages` pages, each at most `max_page_bytes`,
        to the driver; rows with a null are ignored. Synthetic starter pages are added, so empty
        input still produces a working model. `n_labelled_pages` counts the input pages used.
        """
        within_size_limit = (
            greatest(octet_length("html"), octet_length("text")) <= max_page_bytes
        )
        valid_pages = (
            labelled_pages.select("html", "text").dropna().filter(within_size_limit)
        )
        sampled_rows = sorted(bounded_sample(valid_pages, max_pages, "html").collect())
        examples = [
            (Page(html), text)
            for html, text in [
                *sampled_rows,
                *generate_synthetic_pages(n_starter_pages),
            ]
        ]
        if not examples:
            raise ValueError("There are no pages to learn from.")
        log.info(
            "Learning from %d labelled and %d starter pages",
            len(sampled_rows),
            n_starter_pages,
        )
        pages, states = zip(
            *((page, _label_node_states(page, text)) for page, text in examples)
        )
        name_model = NameModel.fit(
            pages, [page_states == CLUTTER for page_states in states]
        )
        return cls(
            TreeModel.fit(_build_forest(pages, name_model), np.concatenate(states)),
            name_model,
            len(sampled_rows),
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the main `text`, `n_chars` and `confidence` for each full `html` page.

        A text run is kept if its content probability exceeds 0.5. Character references are decoded,
        whitespace within a block is collapsed to one space, and blocks are joined by a blank line.
        The confidence is the expected fraction of the page's text that is classified correctly.

        Null pages, empty pages and pages without main text produce an empty string. Malformed markup
        and arbitrary nesting depth are supported. Rows, including duplicates, are processed independently.
        """
        return with_fields(
            pages, map_texts(col("html"), self._extract_all, EXTRACTION_TYPE)
        )

    def _extract_all(self, documents: list[bytes]) -> Iterator[tuple[str, int, float]]:
        pages = [Page(html.decode(errors="replace")) for html in documents]
        forest = _build_forest(pages, self.names)
        content_probs = self.model.marginals(forest)[CONTENT]
        roots = np.flatnonzero(forest.depths == 0)
        error_rates = np.add.reduceat(
            np.minimum(content_probs, 1 - content_probs) * forest.masses, roots
        )
        for page, is_content, error_rate in zip(
            pages, np.split(content_probs > 0.5, roots[1:]), error_rates
        ):
            text = _join_content_text(page, is_content)
            yield text, len(text), min(1 - error_rate, 1.0)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add or replace `text` with a training label derived from the semantic markup in `html`.

    The label is the text of the page's single `article` element, falling back to `main`. It excludes
    what the HTML standard treats as separate: navigation, asides, forms and nested articles (comments).
    Node names are not used to select the text, so the name model can be trained on these labels.
    The label is null for pages without such an element, and when a named node holds a minority of
    the content, since that node could be either a chapter or an advert.
    """

    def label_batch(documents: list[bytes]) -> Iterable[str | None]:
        return (
            _main_text_from_markup(Page(html.decode(errors="replace")))
            for html in documents
        )

    return pages.withColumn("text", map_texts(col("html"), label_batch, pa.string()))


def sample_labelled_pages(
    pages: DataFrame, sample_size: int, *keys: str, max_page_bytes: int = MAX_PAGE_BYTES
) -> DataFrame:
    """Sample `sample_size` pages that `label_by_markup` labels and `fit` accepts, or all if fewer.

    Sampling is by a hash of `keys`. Parsing is expensive, so labelling starts with a narrow hash
    range and expands it until it contains enough pages or covers the whole table.
    """
    sample_hash = pmod(xxhash64(*keys), lit(HASH_RANGE))
    within_size_limit = (
        greatest(octet_length("html"), octet_length("text")) <= max_page_bytes
    )
    fraction = 2 * sample_size / max(pages.count(), 1)
    while True:
        candidates = pages.filter(
            (sample_hash < fraction * HASH_RANGE) & col("html").rlike(ARTICLE_TAG)
        )
        labelled_pages = materialize(
            label_by_markup(candidates).filter(isnotnull("text") & within_size_limit)
        )
        if fraction >= 1 or labelled_pages.count() >= sample_size:
            return materialize(
                labelled_pages.orderBy(sample_hash, *keys, "html").limit(sample_size)
            )
        fraction *= 8


def _main_text_from_markup(page: Page) -> str | None:
    traits = np.array(page.traits)
    outside_boilerplate = ~page.below(traits & BOILERPLATE_MASK > 0)
    is_candidate = (traits & TRAIT_BITS["article"] > 0) & outside_boilerplate
    is_article = is_candidate & (traits & TRAIT_BITS["main"] == 0)
    is_candidate = is_article if is_article.any() else is_candidate
    is_first = is_candidate & (np.cumsum(is_candidate) == 1)
    in_subtree = page.below(is_first)
    if not is_first.any() or (is_candidate & ~in_subtree).any():
        return None
    is_content = (
        in_subtree
        & outside_boilerplate
        & ~page.below(page.above(is_candidate & ~is_first) & in_subtree & ~is_first)
    )
    masses = page.totals(page.masses() * is_content)
    if any(
        0 < 2 * masses[node] < masses[0]
        for node in page.names
        if not traits[node] & HEADLINE_MASK
    ):
        return None
    return _join_content_text(page, is_content)


def _join_content_text(page: Page, is_content: np.ndarray) -> str:
    content_runs = (run for run in page.runs if is_content[run.node])
    return "\n\n".join(text for _, text in blocks(content_runs))


def _label_node_states(page: Page, main_text: str) -> np.ndarray:
    """Label main text as CONTENT up to its lowest common ancestor, FRAME above, CLUTTER elsewhere."""
    target_texts = set(main_text.split("\n\n"))
    main_blocks = {
        block_id for block_id, text in blocks(page.runs) if text in target_texts
    }
    is_main = np.zeros(len(page.parents), bool)
    is_main[[run.node for run in page.runs if run.block in main_blocks]] = True
    subtree_counts = page.totals(is_main)
    states = np.where(subtree_counts > 0, CONTENT, CLUTTER)
    common_ancestors = np.flatnonzero(
        (subtree_counts == subtree_counts[0]) & (subtree_counts > 0)
    )
    # Label a single paragraph's container as content, consistent with the multi-paragraph case.
    is_container = (
        np.array(page.traits)[common_ancestors]
        & (TRAIT_BITS["text"] | TRAIT_BITS["paragraph"])
        == 0
    )
    states[common_ancestors[is_container][:-1]] = FRAME
    return states


def _build_forest(pages: Sequence[Page], name_model: NameModel) -> Forest:
    def build_features(page: Page) -> np.ndarray:
        shapes = page.shapes()
        return np.hstack([shapes, page.standings(name_model.suspicions(page, shapes))])

    offsets = np.cumsum([0, *(len(page.parents) for page in pages)])
    return Forest(
        np.concatenate(
            [np.add(page.parents, offset) for page, offset in zip(pages, offsets)]
        ),
        np.concatenate([page.depths for page in pages]),
        np.concatenate([build_features(page) for page in pages]),
        np.concatenate([page.masses() for page in pages]),
    )
