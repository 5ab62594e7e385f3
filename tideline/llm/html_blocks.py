"""Parse HTML into visible text blocks, with their enclosing elements and markup-based boilerplate hints."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by structural role. All other tags are treated as inline.
CONTAINERS = frozenset(
    "article aside body center dialog div fieldset footer form html main menu nav td".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt figcaption figure header hgroup hr li ol p pre section summary table
    tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = HEADINGS | CONTAINERS | _TEXT_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure pre".split())

# Likelihood that text is content when flagged as boilerplate by its tag, a whole class/id/role name, or part of one.
_BY_TAG, _BY_NAME, DOUBTFUL = 0.001, 0.01, 0.5

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that usually indicate boilerplate, followed by words that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disclaimer footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form global icons inline inner item
    items js left links list main page panel post posts primary reader right secondary section site slot stories text
    thread top unit user wrap wrapper""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Browsers treat `<![` as the start of a comment, but Python's parser rejects most such sections.
_MARKED_SECTION = re.compile(r"<!\[")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the block indices [`first`, `end`). `box` is the nearest block-level element.

    `label` distinguishes containers with different classes. `hint` is 1 unless the element or one of its ancestors
    looks like boilerplate.
    """

    tag: str
    parent: "Element | None"
    first: int
    end: int = 2**62
    label: str = ""
    hint: float = 1.0
    unseen: bool = False
    has_headline: bool = False
    has_boxes: bool = False
    box: "Element" = field(init=False, repr=False)

    def holds(self, block: "Block") -> bool:
        return self.first <= block.number < self.end


@dataclass(frozen=True)
class Block:
    """A block of visible text. `is_exhibit` is true inside a `blockquote`, `figure` or `pre` element."""

    number: int
    element: Element
    text: str
    link_chars: int
    is_exhibit: bool


class PageParser(HTMLParser):
    """A single-pass HTML parser that applies implied end tags and skips hidden content, as a browser would.

    `boxes` lists the block-level elements under `root`, parents first. `blocks` lists their text in document order.
    """

    def __init__(self, html: str):
        super().__init__()
        self.root = self._top = Element("", None, 0)
        self.root.box = self.root
        self.boxes: list[Element] = []
        self.blocks: list[Block] = []
        self._chars_before = [0]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        self.feed(_MARKED_SECTION.sub("<! [", html))
        self.close()
        self._end_block()
        for box in self.boxes:
            # An element wrapping the headline and most of the text is not boilerplate, regardless of its name.
            wraps_page = (
                box.has_headline
                and box.tag != "header"
                and 2 * self._chars(box) > self._chars_before[-1]
            )
            box.hint = min(1.0 if wraps_page else box.hint, box.parent.box.hint)

    def article(self) -> tuple[Element, bool]:
        """Return the most likely article container and whether the markup clearly identifies it."""
        blocks = [block for block in self.blocks if block.element.hint >= DOUBTFUL]
        h1_idx = next(
            (
                i
                for i, block in enumerate(blocks)
                if block.element.tag == "h1" and not block.link_chars
            ),
            None,
        )
        boxes = [
            box
            for box in self.boxes
            if box.tag in CONTAINERS and box.hint >= DOUBTFUL and self._chars(box)
        ]
        ancestors = (
            []
            if h1_idx is None
            else [box for box in reversed(boxes) if box.holds(blocks[h1_idx])]
        )
        if headline_article := next(
            (box for box in ancestors if box.tag == "article"), None
        ):
            return headline_article, True
        for tag in ("article", "main"):
            if largest := max(
                (box for box in boxes if box.tag == tag), key=self._chars, default=None
            ):
                return largest, largest in ancestors
        return (
            next(
                (
                    box
                    for box in ancestors
                    if box.holds(blocks[min(h1_idx + 1, len(blocks) - 1)])
                ),
                self.root,
            ),
            False,
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in _BLOCK_TAGS:
            if not self._top.unseen or self._top.box.unseen:
                self._end_block()
                while (
                    (open_tag := self._top.box.tag) == "p"
                    or open_tag in HEADINGS
                    or open_tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self.handle_endtag(open_tag)
        elif tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return

        attr_map = {name: value or "" for name, value in attrs}
        hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        )
        parent = self._top
        self._top = element = Element(
            tag, parent, len(self.blocks), unseen=parent.unseen or hidden
        )
        element.box = element if is_block else parent.box
        if is_block:
            names = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
            element.label, element.hint = _classify_element(
                tag, names, bool(self._open["article"] or self._open["main"])
            )
            parent.box.has_boxes = True
            self.boxes.append(element)
        self._open[tag] += 1
        if tag in ("h1", "main"):
            while element and not element.has_headline:
                element.has_headline, element = True, element.parent

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            element = self._top
            if element.box is element and not element.unseen:
                self._end_block()
            element.end, self._top = len(self.blocks), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._top.unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def _chars(self, box: Element) -> int:
        return (
            self._chars_before[min(box.end, len(self.blocks))]
            - self._chars_before[box.first]
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_embedded = any(map(self._open.get, _EMBEDDED_CONTENT_TAGS))
            self.blocks.append(
                Block(
                    len(self.blocks), self._top.box, text, self._link_chars, is_embedded
                )
            )
            self._chars_before.append(self._chars_before[-1] + len(text))
        self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, names: str, in_article: bool) -> tuple[str, float]:
    """Return a block-level element's label and content hint, given its tag and its class, id and role names.

    A header inside an article is not treated as boilerplate.
    """
    tokenized = [
        [word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)]
        for name in names.split()
    ]
    label = (
        " ".join([word for words in tokenized for word in words][:2])
        if tag in CONTAINERS
        else ""
    )
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return label, _BY_TAG
    keywords = _BOILERPLATE_WORDS if in_article else _BOILERPLATE_WORDS | {"header"}
    unmatched = [
        set(words) - keywords - _LAYOUT_WORDS - {""}
        for words in tokenized
        if not keywords.isdisjoint(words)
    ]
    if not unmatched or tag in ("html", "body", "main"):
        return label, 1.0
    return label, DOUBTFUL if all(unmatched) else _BY_NAME
