"""Extract features for each page element from its tag, attributes, text and position.

Features are `family=value` strings. Whether a feature indicates content or boilerplate is learned
by the model, not hard-coded here.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from tickmark.llm.html_tokens import BLOCK_TAGS, TEXT_NODE, Element, Page

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags for standalone text, and block tags for page layout.
_PARAGRAPHS = frozenset("blockquote p pre".split())
_CONTAINERS = frozenset(
    "article aside body dialog div footer form header html main nav section td".split()
)
_TAG_KINDS = {
    **dict.fromkeys(BLOCK_TAGS, "block"),
    **dict.fromkeys(_HEADINGS, "heading"),
    **dict.fromkeys(_CONTAINERS, "box"),
    TEXT_NODE: "text",
}
# Tags that produce a feature when they appear among an element's descendants or ancestors.
_DESCENDANT_FEATURE_TAGS = frozenset("article h1 img input label main time".split())
_ANCESTOR_FEATURE_TAGS = frozenset("a article code main pre".split())

# Fraction of a container's text density that propagates to its parent.
_PROPAGATION_FACTOR = 0.4
# Repeating a feature reduces the effect of L2 regularization on it.
_TAG_EMPHASIS, _NAME_EMPHASIS = 3, 2
_LEADING_WORDS = 4
_MAX_NAMES = 8
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = "\"'()[]:,.!?"


@dataclass(slots=True)
class _ElementStats:
    words: int = 0
    prose: int = 0
    """Number of words outside links."""
    density: float = 0.0
    """Number of words outside links, discounted for each container between them and this element."""
    opening: list[str] = field(default_factory=list)
    ending: str = ""
    inside: frozenset[str] = frozenset()
    around: frozenset[str] = frozenset()
    children: list[Element] = field(default_factory=list)
    """Child elements that contain words."""
    place: str = "beside"
    """`above`, `in` or `beside` the main container, the one with the highest text density."""
    order: str = "before"
    """Whether the element starts `before` or `after` the start of the main container."""
    flow: str = ""
    """Whether sibling paragraphs or headings precede (`<`) and follow (`>`) the element."""
    twins: int = 0
    """Number of siblings with the same tag and class, including the element itself."""
    has_blocks: bool = False


class PageFeatures:
    """Feature extractor for the elements of a single page."""

    def __init__(self, page: Page):
        self._facts = {element: _ElementStats() for element in page.elements}
        self._whole = self._facts[page.elements[0]]
        self._count(page.elements[1:])
        self._locate(page.elements)

    def words(self, element: Element) -> int:
        """Count the words in an element."""
        return self._facts[element].words

    def choices(self, parent: Element) -> list[Element]:
        """Return the children to classify separately from their parent, excluding paragraph text."""
        stats = self._facts[parent]
        excluded_tags = (
            ("html", "body") if stats.has_blocks else ("html", "body", TEXT_NODE)
        )
        return [child for child in stats.children if child.name not in excluded_tags]

    def features(self, element: Element) -> list[str]:
        """Extract the features of an element returned by `choices`."""
        stats = self._facts[element]
        parent_stats = self._facts[element.parent]
        tag = element.name
        kind = _TAG_KINDS.get(tag, "inline")
        if kind == "inline":
            context = "code" if stats.around & {"code", "pre"} else "inline"
            return [f"{context}=", f"tag={tag}", *self._names(element, context)]
        context = f"{kind} {stats.place}"
        base_features = [
            f"tag={tag}",
            f"parent={element.parent.name}",
            f"size={min(stats.words.bit_length(), 8)}",
            f"links={4 * (stats.words - stats.prose) // stats.words}",
            f"of page={5 * stats.prose // (self._whole.prose or 1)}",
            f"of parent={5 * stats.words // parent_stats.words}",
            f"flow={stats.order}{stats.flow}",
            f"twins={min(stats.twins, 3)}",
            f"sentence={stats.ending in '.!?'}",
            *(f"holds={descendant}" for descendant in sorted(stats.inside)),
            *(f"within={ancestor}" for ancestor in sorted(stats.around)),
            *(f"misses={landmark}" for landmark in sorted(self._missed(stats))),
        ]
        if stats.has_blocks:
            base_features.append(
                f"first={_TAG_KINDS.get(stats.children[0].name, 'inline')}"
            )
            base_features += sorted({self._as_child(child) for child in stats.children})
        leading_words = [word.strip(_PUNCTUATION).lower() for word in stats.opening]
        attribute_features = list(
            self._names(element, "heading" if kind == "heading" else stats.place)
        )
        return [
            f"{context}=",
            *[f"tag={tag}"] * _TAG_EMPHASIS,
            *(f"{context} {feature}" for feature in base_features),
            *(
                f"says={word}"
                for word in (
                    leading_words if kind == "box" and stats.place != "above" else ()
                )
            ),
            *attribute_features * _NAME_EMPHASIS,
        ]

    def _missed(self, stats: _ElementStats) -> frozenset[str]:
        """Return the page's landmark tags that are absent from an element's subtree and ancestors."""
        return self._whole.inside - stats.inside - stats.around & {
            "article",
            "h1",
            "main",
        }

    def _as_child(self, child: Element) -> str:
        kind = (
            "p" if child.name in _PARAGRAPHS else _TAG_KINDS.get(child.name, "inline")
        )
        return f"child={kind} {min(self._facts[child].twins, 2)}"

    def _names(self, element: Element, context: str) -> Iterator[str]:
        """Yield features from the words in class, id and role names. A name's last word is its kind."""
        pooled_context = "part" if context in ("in", "beside") else context
        for attribute in ("class", "id", "role"):
            for name in element.attributes.get(attribute, "").split()[:_MAX_NAMES]:
                parts = [part.lower() for part in _NAME_PART.findall(name)][
                    -_MAX_NAMES:
                ]
                yield from (
                    f"{pooled_context} {attribute} of={part}" for part in parts[:-1]
                )
                yield from (f"{pooled_context} kind={part}" for part in parts[-1:])
                yield f"{context} {attribute} parts={min(len(parts), 2)}"

    def _count(self, elements: list[Element]) -> None:
        stats_by_element = self._facts
        for element in elements:
            stats = stats_by_element[element]
            parent_tag = element.parent.name
            stats.around = stats_by_element[element.parent].around
            if parent_tag in _ANCESTOR_FEATURE_TAGS:
                stats.around |= {parent_tag}
        for element in reversed(elements):
            stats = stats_by_element[element]
            parent_stats = stats_by_element[element.parent]
            if words := element.text.split():
                stats.words = len(words)
                stats.opening, stats.ending = words[:_LEADING_WORDS], words[-1][-1]
                stats.density = stats.prose = 0 if "a" in stats.around else stats.words
            if element.name in _DESCENDANT_FEATURE_TAGS:
                stats.inside |= {element.name}
            if stats.inside:
                parent_stats.inside |= stats.inside
            if stats.words:
                parent_stats.children.append(element)
                parent_stats.words += stats.words
                parent_stats.prose += stats.prose
                parent_stats.density += stats.density * self._share_passed_up(element)
                parent_stats.opening, parent_stats.ending = (
                    stats.opening,
                    parent_stats.ending or stats.ending,
                )
                parent_stats.has_blocks |= (
                    stats.has_blocks or element.name in BLOCK_TAGS
                )

    def _share_passed_up(self, element: Element) -> float:
        """Return the density propagation factor. A container without blocks counts as a paragraph."""
        return (
            _PROPAGATION_FACTOR
            if element.name in _CONTAINERS and self._facts[element].has_blocks
            else 1
        )

    def _locate(self, elements: list[Element]) -> None:
        stats_by_element = self._facts
        containers = [
            e
            for e in elements
            if e.name in _CONTAINERS and stats_by_element[e].has_blocks
        ]
        main_container = ancestor = max(
            [*containers[::-1], elements[0]], key=self._appeal
        )
        while ancestor:
            stats_by_element[ancestor].place, ancestor = "above", ancestor.parent
        order = "before"
        for element in elements:
            stats = stats_by_element[element]
            stats.order = order = "after" if element is main_container else order
            if (
                element.parent is main_container
                or element.parent
                and stats_by_element[element.parent].place == "in"
            ):
                stats.place = "in"
            stats.children.reverse()
            if stats.has_blocks:
                self._compare_siblings(stats.children)

    def _appeal(self, container: Element) -> float:
        """Score a container by text density, boosted per landmark tag in its subtree or ancestors."""
        stats = self._facts[container]
        return stats.density * 3 ** len(
            (stats.inside | stats.around) & {"article", "h1", "main"}
        )

    def _compare_siblings(self, siblings: list[Element]) -> None:
        tag_class_pairs = [
            (sibling.name, sibling.attributes.get("class")) for sibling in siblings
        ]
        pair_counts = Counter(tag_class_pairs)
        text_block_indices = [
            i
            for i, (tag, _) in enumerate(tag_class_pairs)
            if tag in _PARAGRAPHS | _HEADINGS
        ]
        for i, sibling in enumerate(siblings):
            stats = self._facts[sibling]
            stats.twins = pair_counts[tag_class_pairs[i]]
            stats.flow = (
                "<" * (text_block_indices[0] < i) + ">" * (i < text_block_indices[-1])
                if text_block_indices
                else ""
            )
