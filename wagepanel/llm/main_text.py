"""Extract the main text of web pages, removing boilerplate with a minimum cut.

Each text block is a node. Its capacity to the source or sink is the classifier's log-odds that it
is content, i.e. the difference between the two label costs. Adjacent and sibling blocks are
connected by edges whose capacity decays with DOM distance. As a result, the cut keeps a short line
in the middle of an article and drops a long one in the middle of a menu.

The classifier is weakly supervised and needs no labelled pages. It is trained on blocks with
semantic markup and generalizes to pages without it.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import inf, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagepanel.llm.batches import apply_to_texts, flatten_list_array
from wagepanel.llm.columns import with_struct_fields
from wagepanel.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, Block, split_blocks
from wagepanel.llm.min_cut import find_min_cut

# Classifier weights before training, in the feature order of ``_extract_features``.
PRIOR_WEIGHTS = (-6.5, 0.7, -4.0, 0.5, 1.0, 1.5, 2.0, 5.5)

# L2 regularization strength towards the prior weights: a per-example term and a constant term.
_PULL_PER_EXAMPLE, _PULL = 0.02, 5.0

# Log-odds. The feature score is clipped so that explicit markup outweighs it.
_MAX_FEATURE_LOG_ODDS = 3.0
_REGION_LOG_ODDS = {ARTICLE: 5.0, UNMARKED: 0.0, FURNITURE: -9.0}
_OUTSIDE_ARTICLE_LOG_ODDS = -5.0
_ALL_LINKS_LOG_ODDS = -4.0

# Penalties, in log-odds, for labelling two blocks differently. Capacities are integer hundredths.
_ADJACENT, _SAME_PARENT = 1.5, 1.0
_CAPACITY_SCALE = 100

_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_MIN_MENU_LINKS = 3


def fit_block_classifier(
    pages: DataFrame,
    html_col: str = "html",
    sample_pages: int = 2000,
    blocks_per_page: int = 50,
) -> tuple[float, ...]:
    """Fit logistic regression weights on about ``sample_pages`` distinct pages sampled by hash.

    Each page contributes up to ``blocks_per_page`` examples. If there are no examples, the prior
    weights are returned.
    """

    def extract_examples(chunk: pa.Array) -> list:
        return [
            [
                _sample_training_examples(split_blocks(page), blocks_per_page)
                for page in chunk.to_pylist()
            ]
        ]

    is_sampled = F.pmod(F.xxhash64(html_col), F.lit(pages.count() or 1)) < sample_pages
    sample = pages.filter(is_sampled).select(html_col).distinct()
    examples = apply_to_texts(
        html_col, lambda: extract_examples, "examples array<double>"
    )["examples"]
    values, _ = flatten_list_array(
        sample.select(examples).toArrow()[0].combine_chunks()
    )
    training_data = values.reshape(-1, len(PRIOR_WEIGHTS) + 1)
    return _fit_logistic_regression(training_data[:, :-1], training_data[:, -1])


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in order, joined by a single space.

    The text is empty if the page is null or has no content. Malformed HTML is parsed on a
    best-effort basis. All rows are preserved, including duplicates, regardless of their other
    columns. An existing ``text`` column is replaced. No shuffle is required.
    """

    def extract(chunk: pa.Array) -> list:
        return [[extract_page_text(page, weights) for page in chunk.to_pylist()]]

    return with_struct_fields(
        pages, apply_to_texts(html_col, lambda: extract, "text string")
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the main text of a single page."""
    blocks = split_blocks(html)
    if not blocks:
        return ""
    terminal_capacities = (
        np.rint(_CAPACITY_SCALE * _log_odds(blocks, weights)).astype(int).tolist()
    )
    is_content = find_min_cut(terminal_capacities, _smoothness_edges(blocks))
    return " ".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _extract_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature row per block from its text, tag and position relative to the main content."""
    prose_chars = Counter()
    for block in blocks:
        if block.region != FURNITURE:
            prose_chars[block.container] += block.prose_chars
    total_chars = prose_chars.total() or 1
    content_range = _find_content_range(blocks, prose_chars)
    rows = [
        (
            1,
            log1p(block.text.count(" ")),
            _link_density(block),
            block.text[-1] in ".!?",
            block.tag == "p",
            block.tag in _HEADINGS,
            prose_chars[block.container] / total_chars,
            i in content_range,
        )
        for i, block in enumerate(blocks)
    ]
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _find_content_range(blocks: Sequence[Block], prose_chars: Counter) -> range:
    """Return the block range of the lowest common ancestor of the main container and its headline.

    The main container is the one with the most prose. An ``h1`` followed by a menu is treated as
    the site title, not the headline. Without a headline, a container with less than twice the
    prose of the runner-up is treated as one of several sections.
    """
    if not prose_chars:
        return range(0)
    (main_container, main_chars), *runners_up = prose_chars.most_common(2)
    indices = [i for i, block in enumerate(blocks) if block.container == main_container]
    first, last, cursor, n_links = indices[0], indices[-1], indices[-1], 0
    while cursor and blocks[cursor].tag != "h1" and n_links < _MIN_MENU_LINKS:
        cursor -= 1
        n_links += cursor < first and _link_density(blocks[cursor]) > 0.5
    has_headline = blocks[cursor].tag == "h1"
    first = min(first, cursor) if has_headline else first
    depth = min((block.fork for block in blocks[first + 1 : last + 1]), default=inf)
    if not has_headline and any(
        main_chars < 2 * other_chars for _, other_chars in runners_up
    ):
        depth = max(
            block.fork for block in (blocks[first], *blocks[last + 1 : last + 2])
        )
    while first and blocks[first].fork >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].fork >= depth:
        last += 1
    return range(first, last + 1)


def _link_density(block: Block) -> float:
    """Return the link density, or 0 for an ``h1`` since headlines often link to their own page."""
    return 0.0 if block.tag == "h1" else block.link_share


def _log_odds(blocks: Sequence[Block], weights: Sequence[float]) -> np.ndarray:
    region_chars = Counter()
    for block in blocks:
        region_chars[block.region] += len(block.text)
    region_scores = dict(_REGION_LOG_ODDS)
    # A marked article beside ten times as much unmarked text is a teaser, not the main content.
    if 10 * region_chars[ARTICLE] > region_chars[UNMARKED]:
        region_scores[UNMARKED] = _OUTSIDE_ARTICLE_LOG_ODDS
    markup_scores = [
        region_scores[block.region] + _ALL_LINKS_LOG_ODDS * _link_density(block) ** 2
        for block in blocks
    ]
    return (
        np.clip(
            _extract_features(blocks) @ weights,
            -_MAX_FEATURE_LOG_ODDS,
            _MAX_FEATURE_LOG_ODDS,
        )
        + markup_scores
    )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield (u, v, capacity) edges between adjacent blocks and between sibling blocks.

    Siblings are at DOM distance 2; each further step halves the capacity between adjacent blocks.
    """
    last_child: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, round(_CAPACITY_SCALE * _ADJACENT) >> max(
                block.distance - 2, 0
            )
        sibling = last_child.get(block.container, i - 1)
        if sibling < i - 1:
            yield sibling, i, round(_CAPACITY_SCALE * _SAME_PARENT)
        last_child[block.container] = i


def _sample_training_examples(blocks: Sequence[Block], limit: int) -> np.ndarray:
    """Sample marked blocks evenly across the page and return their flattened features and labels."""
    regions = np.array([block.region for block in blocks])
    examples = np.c_[_extract_features(blocks), regions == ARTICLE][regions != UNMARKED]
    return examples[:: 1 + len(examples) // (limit + 1)][:limit].ravel()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit weights by Newton's method, using an upper bound on the Hessian to avoid overshooting."""
    prior = np.array(PRIOR_WEIGHTS)
    reg_strength = _PULL + _PULL_PER_EXAMPLE * len(labels)
    inverse_hessian = np.linalg.inv(
        features.T @ features / 4 + reg_strength * np.eye(len(prior))
    )
    weights, step = prior, np.inf
    while np.max(np.abs(step)) > 1e-6:
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        step = inverse_hessian @ (
            features.T @ errors + reg_strength * (weights - prior)
        )
        weights = weights - step
    return tuple(weights.round(3).tolist())
