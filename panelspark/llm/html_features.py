"""Extract features for each leaf block from its ancestors, its text and its position relative to the page's prose."""

import re
import zlib
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, islice
from typing import NamedTuple

from panelspark.llm.crf import FeatureSequence
from panelspark.llm.html_blocks import Block, Element

N_FEATURES = 1 << 16
# Cap on the number of DOM levels counted in each direction (up and down) between consecutive blocks.
MAX_LEVELS = 3
N_EDGE_TYPES = 2 * (MAX_LEVELS + 1) ** 2

TEXT_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption tr tbody thead".split()
)
LANDMARK_TAGS = set("article main nav aside header footer form dialog menu".split())

# Patterns that classify an element by the words in its class, id or role. The first match takes precedence.
HINTS = {
    "comments": r"comment(?!ary)|kommentar|discussion|disqus|repl(?:y|ies)|respon(?:d|ses?)\b|reviews|feedback|thread",
    "advert": r"\bads?\b|\bad(?:v|s?box|sense|slot|unit)|sponsor|promo|banner|werbung",
    "notice": r"cookie|consent|gdpr|notice|alert|modal|popup|dialog|overlay|newsletter|subscri|sign ?up|login|paywall",
    "layout": r"\b(?:has|with|no|and) (?:sidebar|side|nav|header)",
    "aside": r"side|widget|related|recommend|popular|trending|share|sharing|social|\brail\b|complementary|\btags\b",
    "menu": r"nav|menu|breadcrumb|pagination|pager|toolbar|search|skip",
    "title": r"(?:article|post|entry|story) (?:head|title)|headline",
    "frame": r"foot|head|masthead|top ?bar|\btop\b|bottom|copyright|legal|colophon|contentinfo|brand|logo",
    "article": r"article|content|\bpost|entry|story|main|\btext\b|prose|\bbody\b|\bblog\b",
}
_HINT_PATTERNS = [(kind, re.compile(pattern)) for kind, pattern in HINTS.items()]
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Phrases typical of short boilerplate blocks.
_BOILERPLATE_PATTERN = re.compile(
    r"©|copyright|cookie|privacy|newsletter|subscribe|sign (?:up|in)|log ?in|advertisement|sponsored|read more"
    r"|related|share (?:this|on)|follow us|comments?\b|\breply\b|(?:says|wrote):"
)
_SHORT_BLOCK_CHARS = 300
_RATIO_BIN_EDGES = (0.02, 0.1, 0.3, 0.6, 0.9)


class _AncestorFeatures(NamedTuple):
    """Tag and hint features accumulated over an element and its ancestors.

    ``nearest`` is the innermost hint or landmark tag, and ``is_furniture`` marks boilerplate.
    """

    features: frozenset[str] = frozenset()
    nearest: str = ""
    is_furniture: bool = False


def describe(blocks: Sequence[Block]) -> FeatureSequence:
    """Return each block's hashed features and its edge type (the DOM transition from the previous block)."""
    if not blocks:
        return FeatureSequence([], [], [])
    extractor = _PageFeatureExtractor(blocks)
    features = []
    counts = []
    edges = []
    for index in range(len(blocks)):
        names = extractor.features(index)
        features += [zlib.crc32(name.encode()) % N_FEATURES for name in names]
        counts.append(len(names))
        edges.append(extractor.edge(index))
    return FeatureSequence(features, counts, edges)


class _PageFeatureExtractor:
    def __init__(self, blocks: Sequence[Block]):
        self._blocks = blocks
        self._known = {None: _AncestorFeatures()}
        self._ancestries = [self._ancestry(block.element) for block in blocks]
        self._boxes = [_find_layout_container(block.element) for block in blocks]
        prose_lengths = [
            len(block.text) * max(0.0, 1 - block.link_share) for block in blocks
        ]
        self._prose_before = list(accumulate(prose_lengths, initial=0.0))
        self._text_before = list(
            accumulate((len(block.text) for block in blocks), initial=0)
        )

        prose_by_container = Counter()
        for container, prose_length, ancestry in zip(
            self._boxes, prose_lengths, self._ancestries
        ):
            prose_by_container[container] += prose_length * (
                0.001 if ancestry.is_furniture else 1
            )
        self._richest = max(prose_by_container, key=prose_by_container.get)
        headline_indices = [
            index for index, block in enumerate(blocks) if block.element.tag == "h1"
        ]
        self._headline = min(
            headline_indices,
            key=lambda i: (self._ancestries[i].is_furniture, not prose_lengths[i]),
            default=None,
        )
        self._has_article = any(
            "in:article" in ancestry.features and not ancestry.is_furniture
            for ancestry in self._ancestries
        )

    def features(self, index: int) -> list[str]:
        block = self._blocks[index]
        ancestry = self._ancestries[index]
        container = self._boxes[index]
        container_prose_length = (
            self._prose_before[container.end_block]
            - self._prose_before[container.first_block]
        )
        container_text_length = (
            self._text_before[container.end_block]
            - self._text_before[container.first_block]
        )
        main_relation = self._relation(index, self._richest)
        headline_relation = "none"
        if self._headline is not None:
            headline_relation = f"{self._relation(index, self._boxes[self._headline])},{index >= self._headline}"
        return [
            *ancestry.features,
            f"tag:{block.element.tag}",
            f"nearest:{ancestry.nearest}",
            f"furniture:{ancestry.is_furniture}",
            f"beside_article:{self._has_article and 'in:article' not in ancestry.features}",
            f"length:{min(len(block.text).bit_length(), 9)}",
            f"links:{bisect(_RATIO_BIN_EDGES, block.link_share)}",
            f"sentence:{block.text[-1] in '.!?'}",
            f"phrase:{len(block.text) < _SHORT_BLOCK_CHARS and bool(_BOILERPLATE_PATTERN.search(block.text.lower()))}",
            f"box:{container.tag}",
            f"box_links:{bisect(_RATIO_BIN_EDGES, 1 - container_prose_length / container_text_length)}",
            f"box_prose:{bisect(_RATIO_BIN_EDGES, container_prose_length / (self._prose_before[-1] or 1))}",
            f"richest:{main_relation}",
            f"headline:{headline_relation}",
            f"both:{main_relation},{headline_relation}",
        ]

    def edge(self, index: int) -> int:
        if not index:
            return 0
        shared_depth = self._blocks[index].shared_depth
        depths = (self._blocks[index - offset].element.depth for offset in (1, 0))
        levels_up, levels_down = (
            min(max(depth - shared_depth, 0), MAX_LEVELS) for depth in depths
        )
        return 2 * (levels_up * (MAX_LEVELS + 1) + levels_down) + (
            self._boxes[index] is self._boxes[index - 1]
        )

    def _relation(self, index: int, container: Element) -> str:
        if self._boxes[index] is container:
            return "own"
        return (
            "before"
            if index < container.first_block
            else "within" if index < container.end_block else "after"
        )

    def _ancestry(self, element: Element) -> _AncestorFeatures:
        uncached = []
        while element not in self._known:
            uncached.append(element)
            element = element.parent
        ancestry = self._known[element]
        for element in reversed(uncached):
            ancestry = self._known[element] = _extend_ancestor_features(
                ancestry, element
            )
        return ancestry


def _find_layout_container(element: Element) -> Element:
    """Return the nearest enclosing layout element, skipping text markup and single-block wrappers."""
    for element in islice(element.lineage(), 8):
        is_wrapper = (
            element.end_block - element.first_block < 2
            and element.tag not in LANDMARK_TAGS
        )
        if element.tag not in TEXT_TAGS and not is_wrapper:
            break
    return element


def _extend_ancestor_features(
    inherited: _AncestorFeatures, element: Element
) -> _AncestorFeatures:
    hint = (
        _match_attribute_hint(element.attributes)
        if element.attributes and element.tag not in ("html", "body")
        else ""
    )
    is_known_tag = element.tag in TEXT_TAGS or element.tag in LANDMARK_TAGS
    if not (hint or is_known_tag):
        return inherited
    category = hint or (element.tag if element.tag in LANDMARK_TAGS else "")
    if category == "header" and not inherited.features.isdisjoint(
        ("in:article", "in:main")
    ):
        category = "title"
    tag_features = {f"in:{element.tag}"} if is_known_tag else set()
    is_boilerplate = category not in ("", "article", "main", "title", "layout", "form")
    features = (
        inherited.features
        | tag_features
        | ({f"hint:{category}"} if category else set())
    )
    return _AncestorFeatures(
        features,
        category or inherited.nearest,
        inherited.is_furniture or is_boilerplate,
    )


def _match_attribute_hint(attributes: dict[str, str | None]) -> str:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDING_STYLE.search(attributes.get("style") or ""):
        return "hidden"
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = " ".join(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", attribute_text)).lower()
    return next((kind for kind, pattern in _HINT_PATTERNS if pattern.search(words)), "")
