"""Parse possibly malformed HTML into text blocks linked to their position in the element tree."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new line of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that contain text directly, as opposed to layout containers.
PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt figcaption li p pre td th".split())
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# ARIA roles, and words in class names and ids, that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

# Neutral words that describe an element's position or layout rather than its content.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container item left links list main media page
    posts primary reader right section site slot stories top unit user wrap wrapper""".split()
)
# Score weights for a name that is entirely boilerplate, such as ad-slot, and for one that merely
# contains a boilerplate word, such as side-effects.
BOILERPLATE_NAME_WEIGHT = 0.004
PARTIAL_MATCH_WEIGHT = 0.8

# Any block tag implicitly closes an open paragraph. These tags also close the listed elements.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element spanning the text blocks in [`first`, `end`). `path` is its tag path id.

    `names` holds the word tokens of each of its classes and roles, and of its id.
    """

    tag: str
    parent: "Element | None"
    path: int
    names: frozenset[tuple[str, ...]]
    first: int
    end: int = 0


@dataclass(frozen=True)
class Block:
    """The text between two block boundaries, with whitespace collapsed.

    `link_share` is the fraction of the text inside links or inline elements with boilerplate names.
    """

    text: str
    link_share: float
    element: Element


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse `html` into its visible text blocks and block elements, both in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.page


def compute_name_weight(names: Iterable[tuple[str, ...]]) -> float:
    """Return an element's score multiplier based on its class, id and role names."""
    matched_names = [
        set(words) for words in names if not BOILERPLATE_WORDS.isdisjoint(words)
    ]
    if any(words - BOILERPLATE_WORDS <= LAYOUT_WORDS for words in matched_names):
        return BOILERPLATE_NAME_WEIGHT
    return PARTIAL_MATCH_WEIGHT if matched_names else 1.0


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._element = Element("", None, 0, frozenset(), 0)
        self.page = Page(elements=[self._element])
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._hiding = self._linking = 0
        self._text: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._element.tag)
        if tag in BLOCK_TAGS and not self._hiding:
            self._end_block()
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        attributes = {name: value or "" for name, value in attrs}
        # Ignore the id of a heading or paragraph, as it is an anchor generated from its text.
        name_attrs = ("class", "role") if tag in PROSE_TAGS else ("class", "id", "role")
        labels = [
            label for name in name_attrs for label in attributes.get(name, "").split()
        ]
        names = frozenset(
            tuple(map(str.lower, _NAME_TOKEN_PATTERN.findall(label)))
            for label in labels
        )
        is_hidden = tag in NON_CONTENT_TAGS or (
            tag not in ("html", "body") and _is_hidden(attributes)
        )
        is_link = tag == "a" or (
            tag not in BLOCK_TAGS
            and compute_name_weight(names) == BOILERPLATE_NAME_WEIGHT
        )
        self._open.append((tag, is_hidden, is_link))
        self._open_tags[tag] += 1
        self._hiding += is_hidden
        self._linking += is_link
        if tag in BLOCK_TAGS:
            parent = self._element
            path_id = self._paths.setdefault(
                (parent.path, tag, names), len(self._paths) + 1
            )
            first_block = len(self.page.blocks)
            self._element = Element(tag, parent, path_id, names, first_block)
            self.page.elements.append(self._element)

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if (
                tag not in BLOCK_TAGS
                and self._open[-1][0] in BLOCK_TAGS
                and not self._hiding
            ):
                self._forget_inline(tag)
            else:
                self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._text.append(data)
            self._link_length += len(data.strip()) if self._linking else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if self.rawdata.startswith("<") and not self.rawdata[1:2].isspace():
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()
        self._end_block()
        self._element.end = len(self.page.blocks)

    def _forget_inline(self, tag: str) -> None:
        """Close an inline element that wraps an open block, without closing the block."""
        index = next(
            i for i in reversed(range(len(self._open))) if self._open[i][0] == tag
        )
        self._linking -= self._open.pop(index)[2]
        self._open_tags[tag] -= 1

    def _close_innermost(self) -> None:
        tag, is_hidden, is_link = self._open.pop()
        self._open_tags[tag] -= 1
        if tag in BLOCK_TAGS:
            if not self._hiding:
                self._end_block()
            self._element.end = len(self.page.blocks)
            self._element = self._element.parent
        self._hiding -= is_hidden
        self._linking -= is_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            link_share = min(1.0, self._link_length / len(text))
            self.page.blocks.append(Block(text, link_share, self._element))
        self._text, self._link_length = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or style_match is not None
    )
