"""Extract the main text of a web page as its maximum-scoring token subsequence.

Words have positive scores and tags negative ones, and one linear scan finds the best contiguous
region (Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation", 2009). The scores come from two logistic regressions on the `page_features` of each
element, fitted on labelled pages. One predicts whether an element contains content, given that its
parent does. The other predicts whether an element without content still lies inside the content
region, such as an ad between two paragraphs.

A word's score is the negative log probability that it is not content, and a tag's score is the log
probability that it is inside the region. The scan determines the article's boundaries. Within them,
*embedded boilerplate* is dropped: elements more likely to be non-content inside the region than to
contain content. Extraction requires no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.llm.html_tokens import BLOCK_TAGS, TEXT_NODE, Element, Page, Token
from tickmark.llm.logistic import LogisticModel, fit_logistic_regression
from tickmark.llm.page_features import PageFeatures
from tickmark.llm.rows import text_or_empty
from tickmark.llm.tasks import map_partitions, apply_scalar_udf

MAX_EXAMPLES = 200_000

# Default word and tag scores for an untrained model, taken from the paper.
_PLAIN_WORD, _PLAIN_TAG = 1.0, -3.25
# Probabilities are clipped to at least this distance from 0 and 1.
_MIN_PROBABILITY = 1e-6
# Below this content probability, an element's descendants inherit it instead of being classified.
_MIN_CLASSIFIED_PROBABILITY = 0.01
# A region must score at least as much as one word with a content probability of 0.5.
_MIN_REGION_SCORE = math.log(2)
# Weight retained by the outcome that no child has content although the parent is expected to.
_NO_CONTENT_PROBABILITY = 0.1


class ContentModel(NamedTuple):
    """Classifiers for whether an element has content (`holds`) or, if not, lies within it (`amid`)."""

    holds: LogisticModel = LogisticModel()
    amid: LogisticModel = LogisticModel()


def fit_content_model(
    pages: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ContentModel:
    """Fit the model on pages whose `content` column lists the article's spans in `html`.

    Spans are structs of `start` and `stop`, in code points. Pages with null `content` are treated
    as unlabelled. `page_layouts.generate_labelled_pages` generates pages in many common layouts,
    which can be combined with labelled pages from a crawl. Spark extracts and counts the element
    features of all pages; the regressions are fitted on at most `max_examples` distinct feature
    lists, sampled by hash.
    """
    labelled_pages = pages.select(
        F.make_valid_utf8(text_or_empty("html")), "content"
    ).dropna()
    examples = (
        map_partitions(
            labelled_pages,
            _generate_training_examples,
            "features array<string>, holds boolean, amid boolean",
        )
        .groupBy("features")
        .agg(F.count_if("holds"), F.count_if("amid"), F.count("*"))
        .orderBy(F.xxhash64("features"))
        .limit(max_examples)
        .toArrow()
    )
    features = examples["features"].combine_chunks()
    content_counts, embedded_counts, total_counts = map(np.array, examples.columns[1:])
    has_negatives = content_counts < total_counts
    return ContentModel(
        fit_logistic_regression(features, content_counts, total_counts),
        fit_logistic_regression(
            features.filter(has_negatives),
            embedded_counts[has_negatives],
            (total_counts - content_counts)[has_negatives],
        ),
    )


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add a `text` column with the blocks of the best region of `html`, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Ties go to the first region. A null page, or one without content, gives an empty string.
    Malformed markup is parsed on a best-effort basis, and long or deeply nested pages are not
    truncated. Duplicate rows get the same text, empty input gives empty output, and an existing
    `text` column is overwritten.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    html = F.make_valid_utf8(text_or_empty("html"))
    return pages.withColumn(
        "text",
        apply_scalar_udf(
            lambda p: extract_page_text(p, broadcast_model.value), "string", html
        ),
    )


def extract_page_text(html: str, model: ContentModel) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    scores, boilerplate = score_tokens(page, model)
    tokens = [token for token in page.tokens if token.element in scores]
    region = tokens[find_best_region([scores[token.element] for token in tokens])]
    if sum(scores[token.element] for token in region) < _MIN_REGION_SCORE:
        return ""
    blocks = [[]]
    for _, element in region:
        if element.name in BLOCK_TAGS:
            blocks.append([])
        elif element not in boilerplate:
            blocks[-1].append(element.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the slice of the first maximum-sum subarray, which is empty if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, region = running_sum, slice(start, stop)
        elif running_sum <= 0:
            running_sum, start = 0.0, stop
    return region


def score_tokens(
    page: Page, model: ContentModel
) -> tuple[dict[Element, float], set[Element]]:
    """Return each element's token score and the set of embedded boilerplate elements.

    Descendants of boilerplate are not scored, so a complex ad is penalized like a simple one.
    """
    page_features, (root, *elements) = PageFeatures(page), page.elements
    if not model.holds:
        default_scores = (
            _PLAIN_WORD * page_features.words(e) if e.name == TEXT_NODE else _PLAIN_TAG
            for e in elements
        )
        return dict(zip(elements, default_scores)), set()
    content_probs = {root: 1 - _MIN_PROBABILITY}
    scores = {}
    boilerplate = set()
    predictions = _classify_children(page_features, root, model)
    for element in elements:
        if element.parent not in content_probs:
            continue
        conditional_prob, embedded_prob = predictions.get(element, (1, 0))
        content_prob = content_probs[element.parent] * conditional_prob
        if element.name == TEXT_NODE:
            scores[element] = -math.log1p(-content_prob) * page_features.words(element)
        else:
            region_prob = (
                content_prob
                + content_probs[element.parent] * (1 - conditional_prob) * embedded_prob
            )
            scores[element] = math.log(max(region_prob, _MIN_PROBABILITY))
        if conditional_prob < (1 - conditional_prob) * embedded_prob:
            boilerplate.add(element)
        elif element.name != TEXT_NODE:
            content_probs[element] = max(content_prob, _MIN_PROBABILITY)
            if content_prob > _MIN_CLASSIFIED_PROBABILITY:
                predictions |= _classify_children(page_features, element, model)
    return scores, boilerplate


def _classify_children(
    page_features: PageFeatures, parent: Element, model: ContentModel
) -> dict[Element, tuple[float, float]]:
    """Predict whether each candidate child has content and, if not, lies inside the content region.

    If the candidates cover all of the parent's words, at least one of them likely has its content,
    so the content probabilities are renormalized accordingly.
    """
    child_features = {
        child: page_features.features(child) for child in page_features.choices(parent)
    }
    content_probs = [
        _sigmoid(model.holds.log_odds(features)) for features in child_features.values()
    ]
    excluded_mass = 0.0
    if sum(map(page_features.words, child_features)) == page_features.words(parent):
        excluded_mass = math.prod(1 - prob for prob in content_probs) * (
            1 - _NO_CONTENT_PROBABILITY
        )
    return {
        child: (
            min(prob / (1 - excluded_mass), 1),
            _sigmoid(model.amid.log_odds(features)),
        )
        for (child, features), prob in zip(child_features.items(), content_probs)
    }


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _generate_training_examples(
    pages: Iterator[tuple],
) -> Iterator[tuple[list[str], bool, bool]]:
    """Yield features and `holds` and `amid` labels for each candidate whose parent has content."""
    for html, spans in pages:
        page = Page(html)
        page_features = PageFeatures(page)
        start_offsets = {element: offset for offset, element in reversed(page.tokens)}
        content_tokens = _select_content_tokens(page.tokens, spans, len(html))
        content_elements = {page.elements[0]}
        for _, element in content_tokens:
            while element not in content_elements:
                content_elements.add(element)
                element = element.parent
        region = (
            range(content_tokens[0].start, content_tokens[-1].start)
            if content_tokens
            else ()
        )
        for element in chain.from_iterable(
            map(page_features.choices, content_elements)
        ):
            has_content = element in content_elements
            yield page_features.features(
                element
            ), has_content, not has_content and start_offsets[element] in region


def _select_content_tokens(
    tokens: list[Token], spans: list[dict], html_length: int
) -> list[Token]:
    """Return the text tokens whose first word starts inside a content span."""
    is_content = np.zeros(html_length, bool)
    for span in filter(None, spans):
        is_content[span["start"] : span["stop"]] = True
    token_matches = ((token, re.search(r"\S", token.element.text)) for token in tokens)
    return [
        token
        for token, match in token_matches
        if match and is_content[token.start + match.start()]
    ]
