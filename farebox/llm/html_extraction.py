"""Extract the main text of web pages with a conditional random field (CRF) over each page's DOM tree.

Every node has one of three states: *frame* (an ancestor of the article), *content* or *boilerplate*.
Edge potentials link a node's state to its parent's, so a short paragraph inside the article is kept and a long
one in the comments is dropped. A text node is kept if its marginal probability of being content exceeds 0.5.

Class name hints are also learned from the labelled pages: which words indicate boilerplate, and in which
contexts they are reliable. The only hard-coded exclusion is for hidden elements.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from farebox.llm import dom
from farebox.llm.arrays import decode_texts
from farebox.llm.columns import make_text_udf
from farebox.llm.dom import DomForest
from farebox.llm.starter_pages import generate_seed_pages
from farebox.llm.tree_crf import TreeCRF

FRAME, CONTENT, BOILERPLATE = range(3)

_LENGTH_BINS = (1, 12, 40, 120, 300)
_RATIO_BINS = (0.01, 0.1, 0.3, 0.6, 0.9, 0.999)
_ABSENT, _IS, _HOLDS, _INSIDE, _BEFORE, _AFTER = range(6)
# Weight given to text inside an article or main element when locating the article body.
_IN_ARTICLE_WEIGHT = 10
_MASKED_SCORE = -1e6
# Minimum occurrences for a word to enter the lexicon, and the boilerplate rate thresholds for mixed and boilerplate hints.
_LEAST_SIGHTINGS, _WORD_SHARES = 2, (0.1, 0.95)
_SLICE_BYTES = 2 << 20

_FeatureTemplate = Sequence[tuple[np.ndarray, int]]


@dataclass(frozen=True)
class Extractor:
    lexicon: dict[str, int]
    """Maps each known word in a class, id or role attribute to its hint."""

    believed: np.ndarray
    """For each hint context, whether a boilerplate hint was mostly correct there during training."""

    crf: TreeCRF


def train_extractor(
    labelled_df: DataFrame | None = None,
    max_pages: int = 2000,
    n_starter_pages: int = 600,
    steps: int = 100,
) -> Extractor:
    """Fit the model on seed pages with common layouts and up to ``max_pages`` of ``labelled_df``, sampled by hash.

    In a labelled page's ``html``, ``data-content="1"`` marks elements whose text is content and
    ``data-content="0"`` marks exceptions within them. That attribute is never used as a feature.
    """
    pages = generate_seed_pages(n_starter_pages)
    if labelled_df is not None:
        sample_df = (
            labelled_df.select("html")
            .dropna()
            .orderBy(xxhash64("html"))
            .limit(max_pages)
        )
        pages += decode_texts(sample_df.toArrow()["html"].combine_chunks())
    if not pages:
        raise ValueError("The extractor needs at least one page to learn from.")
    lexicon = _learn_lexicon(DomForest(pages))
    forest = DomForest(pages, lexicon)
    hint_reliability = _learn_hint_reliability(forest)
    features, n_features = _build_features(forest, hint_reliability)
    # Feature indices start with the node kinds, followed by the hints.
    constraints = np.zeros((n_features, 3, 3))
    constraints[
        : dom.KINDS, [CONTENT, BOILERPLATE, BOILERPLATE], [FRAME, FRAME, CONTENT]
    ] = _MASKED_SCORE
    constraints[[dom.TEXT, dom.PARAGRAPH, dom.TITLE, dom.HEADING], :, FRAME] = (
        _MASKED_SCORE
    )
    constraints[dom.KINDS + dom.HIDDEN, :, [FRAME, CONTENT]] = _MASKED_SCORE
    crf = TreeCRF.fit(
        forest.parent,
        forest.depth,
        features,
        _states(forest),
        constraints,
        steps,
        penalty=0.3,
    )
    return Extractor(lexicon, hint_reliability, crf)


def extract_text(pages_df: DataFrame, model: Extractor) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``, with boilerplate removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order with a
    single space. A null page or one without content yields an empty string, and malformed markup is repaired as
    in a browser. If several elements tie for the most text, the first is used as the article body. Rows are
    processed independently, so duplicates are preserved, empty input gives empty output, and there is no shuffle.
    """

    def extract_batch(html: pa.Array) -> list[str]:
        return extract_main_texts(decode_texts(html), model)

    return pages_df.withColumn(
        "text", make_text_udf(extract_batch, "string", _SLICE_BYTES)("html")
    )


def extract_main_texts(pages: Sequence[str], model: Extractor) -> list[str]:
    if not pages:
        return []
    forest = DomForest(pages, model.lexicon)
    marginals = model.crf.edge_marginals(
        forest.parent, forest.depth, _build_features(forest, model.believed)[0]
    )
    return forest.texts(marginals[:, :, CONTENT].sum(1) > 0.5)


def _states(forest: DomForest) -> np.ndarray:
    """Derive target states from labels. The article is the lowest element containing all content; its ancestors are frame."""
    content_chars = forest.totals(forest.chars * forest.label)
    has_all_content = (
        (content_chars > 0)
        & (content_chars == content_chars[forest.kind == dom.ROOT][forest.page])
        & (forest.kind != dom.TEXT)
    )
    return np.select(
        [forest.totals(has_all_content) > 1, content_chars > 0],
        [FRAME, CONTENT],
        BOILERPLATE,
    )


def _learn_lexicon(forest: DomForest) -> dict[str, int]:
    """Assign each word a hint from the boilerplate rate of the elements it appears on.

    Frame elements are skipped because their names do not describe the article they wrap.
    """
    states = _states(forest)
    labels_by_word = defaultdict(list)
    has_article = _page_totals(forest, forest.totals(states == CONTENT)) > 0
    for node in np.flatnonzero(has_article & (states != FRAME) & (forest.name > 0)):
        for word in set(forest.names[forest.name[node]].words) - {"header"}:
            labels_by_word[word].append(states[node] == BOILERPLATE)
    hints = dom.CONTENT_HINT, dom.MIXED_HINT, dom.BOILERPLATE_HINT
    boilerplate_rates = {
        word: np.mean(labels)
        for word, labels in labels_by_word.items()
        if len(labels) >= _LEAST_SIGHTINGS
    }
    return {
        word: hints[np.digitize(rate, _WORD_SHARES)]
        for word, rate in boilerplate_rates.items()
    }


def _learn_hint_reliability(forest: DomForest) -> np.ndarray:
    """Decide by majority vote whether hints are reliable in each context.

    In unseen or tied contexts, a hint is trusted unless the element wraps the page.
    """
    context_ids, n_contexts = _cross_features(_hint_context(forest))
    votes = np.bincount(
        context_ids, np.where(_states(forest) == BOILERPLATE, 1, -1), n_contexts
    )
    return np.where(votes == 0, np.arange(n_contexts) < n_contexts // 2, votes > 0)


def _hint_context(forest: DomForest) -> _FeatureTemplate:
    """Return the features that determine hint reliability. The first is whether the element wraps the whole page."""
    kind = forest.kind
    non_link_chars = forest.totals(forest.chars - forest.link_chars)
    n_titles = forest.totals((kind == dom.TITLE) & (non_link_chars > 0))
    text_share = non_link_chars / np.maximum(_page_totals(forest, non_link_chars), 1)
    has_all_titles = n_titles == _page_totals(forest, n_titles)
    is_large = (
        (text_share > 0.3)
        | (forest.totals(kind == dom.ARTICLE) > 0)
        | (forest.hint != dom.BOILERPLATE_HINT)
    )
    wraps_page = ((n_titles > 0) & is_large) | (has_all_titles & (text_share > 0.9))

    is_text_block = np.isin(kind, (dom.TEXT, dom.PARAGRAPH, dom.HEADING)) & (
        forest.parent >= 0
    )
    child_text_chars = np.bincount(
        forest.parent[is_text_block], non_link_chars[is_text_block], len(kind)
    )
    is_prose = child_text_chars > 0.3 * forest.totals(forest.chars)
    only_id = np.array([name.only_id for name in forest.names])[forest.name]
    starts_with_heading = np.append(kind[1:], dom.TEXT) == dom.HEADING
    parent_has_text = child_text_chars[forest.parent] > 0
    section_category = (only_id & is_prose) * (
        1 + starts_with_heading + 2 * parent_has_text
    )
    return [
        (wraps_page, 2),
        (forest.hint, dom.HINTS),
        (kind, dom.KINDS),
        (section_category, 5),
    ]


def _build_features(
    forest: DomForest, hint_reliability: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return one row of feature indices per feature template, and the total number of features."""
    kind = forest.kind
    hint = forest.hint
    is_leaf = forest.kind == dom.TEXT
    chars = forest.totals(forest.chars)
    link_chars = forest.totals(forest.link_chars)
    maybe_boilerplate = (kind == dom.FORM) | (hint >= dom.MIXED_HINT)
    is_flagged = (
        (kind == dom.CHROME)
        | (hint == dom.HIDDEN)
        | (
            maybe_boilerplate
            & hint_reliability[_cross_features(_hint_context(forest))[0]]
        )
    )
    hint = np.where(maybe_boilerplate & ~is_flagged, dom.NO_HINT, hint)
    in_flagged = forest.under(is_flagged)
    in_header = forest.under((kind == dom.HEADER) | (hint == dom.HEADER_HINT))
    non_link_chars = (forest.chars - forest.link_chars) * ~in_flagged
    title, body, container = _find_landmarks(forest, non_link_chars, in_header)
    in_declared_article = forest.under(
        ((kind == dom.ARTICLE) | (hint == dom.CONTENT_HINT)) & ~in_flagged
    )
    # 0 if the page's markup declares no article; otherwise 1 outside the declared article and 2 inside it.
    in_article = (
        _page_totals(forest, forest.totals(in_declared_article)) > 0
    ) + in_declared_article.astype(int), 3
    has_link_heading = (
        forest.totals((kind == dom.HEADING) & (link_chars == chars)) > 0,
        2,
    )

    length = np.digitize(chars, _LENGTH_BINS), len(_LENGTH_BINS) + 1
    link_density = (
        np.digitize(link_chars / np.maximum(chars, 1), _RATIO_BINS),
        len(_RATIO_BINS) + 1,
    )
    non_link_totals = forest.totals(non_link_chars)
    text_share = (
        np.digitize(
            non_link_totals / np.maximum(_page_totals(forest, non_link_totals), 1),
            _RATIO_BINS,
        ),
        link_density[1],
    )
    mean_text_length = (
        np.digitize(chars / np.maximum(forest.totals(is_leaf), 1), _LENGTH_BINS),
        length[1],
    )
    node_kind = (kind, dom.KINDS)
    parent_kind = (kind[forest.parent] * (forest.parent >= 0), dom.KINDS)
    title_relation, body_relation, container_relation = (
        (_relation_to_landmarks(forest, landmark), _AFTER + 1)
        for landmark in (title, body, container)
    )

    templates = (
        [node_kind],
        [(hint, dom.HINTS)],
        [(is_flagged, 2)],
        [(in_flagged, 2), node_kind],
        [(forest.totals(kind == dom.FORM) > 0, 2), container_relation],
        [text_share],
        [has_link_heading, container_relation],
        [in_article, container_relation, (in_flagged, 2)],
        [in_article, link_density],
        [node_kind, parent_kind],
        [node_kind, link_density],
        [(is_leaf, 2), length],
        [link_density, mean_text_length],
        [title_relation, body_relation],
        [container_relation, (in_flagged, 2)],
        [title_relation, (in_header, 2)],
        [container_relation, (in_header, 2)],
        [container_relation, node_kind],
    )
    rows, n_features = [], 0
    for template in templates:
        indices, cardinality = _cross_features(template)
        rows.append(n_features + indices)
        n_features += cardinality
    return np.stack(rows), n_features


def _cross_features(template: _FeatureTemplate) -> tuple[np.ndarray, int]:
    """Return each node's index in the feature cross, and the number of possible combinations."""
    values, cardinalities = zip(*template)
    return np.ravel_multi_index(
        [value.astype(np.int64) for value in values], cardinalities
    ), int(np.prod(cardinalities))


def _page_totals(forest: DomForest, totals: np.ndarray) -> np.ndarray:
    return totals[forest.kind == dom.ROOT][forest.page]


def _find_landmarks(
    forest: DomForest, non_link_chars: np.ndarray, in_header: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each page's title, body (the element with the most direct text) and their lowest common ancestor; -1 if absent."""
    nodes = np.arange(len(non_link_chars))
    kind = forest.kind
    is_text_block = np.isin(
        kind, (dom.PARAGRAPH, dom.TITLE, dom.HEADING, dom.QUOTE, dom.ITEM, dom.LIST)
    )
    ancestor = np.maximum(forest.parent, 0)
    for _ in range(3):
        ancestor = np.where(is_text_block[ancestor], forest.parent[ancestor], ancestor)
    weight = (
        non_link_chars
        * ~in_header
        * np.where(forest.under(kind == dom.ARTICLE), _IN_ARTICLE_WEIGHT, 1)
    )
    body = _argmax_per_page(forest, np.bincount(ancestor, weight, len(nodes)))

    is_title_candidate = (
        (kind == dom.TITLE)
        & (forest.totals(non_link_chars) > 0)
        & (nodes < forest.end[body][forest.page])
    )
    title = _argmax_per_page(forest, is_title_candidate * (nodes + 1))
    low = np.where(title < 0, body, np.minimum(title, body))
    high = np.maximum(title, body)
    container = _argmax_per_page(
        forest,
        ((nodes <= low[forest.page]) & (forest.end > high[forest.page])) * (nodes + 1),
    )
    return title, body, container


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return each page's first node with the highest score, or -1 if no score is positive."""
    best = np.lexsort((-np.arange(len(scores)), scores, forest.page))[
        forest.end[forest.kind == dom.ROOT] - 1
    ]
    return np.where(scores[best] > 0, best, -1)


def _relation_to_landmarks(forest: DomForest, landmarks: np.ndarray) -> np.ndarray:
    nodes = np.arange(len(forest.page))
    landmark = landmarks[forest.page]
    precedes = nodes < landmark
    conditions = (
        landmark < 0,
        nodes == landmark,
        precedes & (landmark < forest.end),
        precedes,
        nodes < forest.end[landmark],
    )
    return np.select(conditions, (_ABSENT, _IS, _HOLDS, _BEFORE, _INSIDE), _AFTER)
