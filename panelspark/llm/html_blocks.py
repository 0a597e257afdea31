"""Split an HTML page into leaf blocks: the runs of text between block-level tags, each with its ancestors."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their effect on block boundaries. Any other element starts and ends a block.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small
    source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = set("area base col embed hr input link meta param track".split())
SKIPPED_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "head": {"body"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that contains the blocks from ``first_block`` to ``end_block`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    depth: int
    first_block: int
    end_block: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A leaf text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_share: float
    element: Element
    shared_depth: int


def leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but some versions of HTMLParser reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._current = Element("", {}, None, 0, 0)
        self._open_tags = Counter()
        self._parts, self._link_length = [], 0
        self._link_parent = None
        self._n_unread = 0
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE_TAGS:
            if tag == "a" and "href" in dict(attrs):
                self._link_parent = self._current
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag not in VOID_TAGS:
            if tag not in SKIPPED_TAGS:
                self._end_block()
                while self._current.tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(
                    self._current.tag, ()
                ):
                    self._leave()
            self._current = Element(
                tag,
                dict(attrs),
                self._current,
                self._current.depth + 1,
                len(self.blocks),
            )
            self._open_tags[tag] += 1
            self._n_unread += tag in SKIPPED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        elif self._open_tags[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._n_unread:
            self._parts.append(data)
            if self._link_parent:
                self._link_length += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._leave()
        self._end_block()
        self._current.end_block = len(self.blocks)

    def _leave(self) -> str:
        self._end_block()
        closed, self._current = self._current, self._current.parent
        closed.end_block = len(self.blocks)
        if closed is self._link_parent:
            self._link_parent = None
        self._open_tags[closed.tag] -= 1
        self._n_unread -= closed.tag in SKIPPED_TAGS
        self._shared_depth = min(self._shared_depth, self._current.depth)
        return closed.tag

    def _end_block(self) -> None:
        if self._parts and not self._n_unread:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._link_length / len(text),
                        self._current,
                        self._shared_depth,
                    )
                )
                self._shared_depth = self._current.depth
            self._parts, self._link_length = [], 0
