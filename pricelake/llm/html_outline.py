"""Structural context for each text block: its enclosing containers and its boilerplate weight.

Boilerplate is the content around an article. Tags and names only weight a block's score; they
never classify it on their own.
"""

from itertools import accumulate
from typing import NamedTuple

from pricelake.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    Element,
    Page,
    compute_name_weight,
)

BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WEIGHT = 0.002

# Prevents the weights of deeply nested boilerplate from underflowing to zero.
_MIN_WEIGHT = 1e-30
# Elements that structure text within a container without starting a new container.
_FLOW_TAGS = PROSE_TAGS | frozenset(
    """address caption center details dl figure hgroup ol summary table tbody tfoot thead tr
    ul""".split()
)
_WRAPPED_TAGS = frozenset("blockquote figure pre table".split())


class ElementContext(NamedTuple):
    """An element's structural context in the DOM.

    `box` is the nearest container, skipping paragraphs, lists and tables, and `family` is the
    nearest container that is not a section or header. `landmark` is the outermost article or main
    element. `tags` is the ID of the tag-only path, and `weight` is derived from the markup.
    """

    box: Element
    family: Element
    landmark: Element | None
    tags: int
    weight: float

    @property
    def in_section(self) -> bool:
        return self.box is not self.family


def build_outline(page: Page) -> list[ElementContext]:
    """Return the context of each block's element."""
    root, blocks = page.elements[0], page.blocks
    cum_lengths = [0, *accumulate(len(block.text) for block in blocks)]
    cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    contexts = {root: ElementContext(root, root, None, 0, 1.0)}
    tag_path_ids = {}
    wrappers = _find_wrapper_divs(page)
    for element in page.elements[1:]:
        tag = element.tag
        first = element.first
        end = element.end
        parent_ctx = contexts[element.parent]
        has_headline = tag != "h1" and cum_headlines[first] < cum_headlines[end]
        is_layout = has_headline or (tag == "td" and end - first > 1)
        is_flow = element in wrappers or (tag in _FLOW_TAGS and not is_layout)
        # An element with the headline and much of the text is a page wrapper, regardless of name.
        is_large = (
            end - first > 1
            and 3 * (cum_lengths[end] - cum_lengths[first]) > cum_lengths[-1]
        )
        weight = (
            1.0
            if has_headline and is_large
            else _compute_element_weight(page, element, parent_ctx)
        )
        contexts[element] = ElementContext(
            parent_ctx.box if is_flow else element,
            parent_ctx.family if is_flow or tag in ("header", "section") else element,
            parent_ctx.landmark or (element if tag in ("article", "main") else None),
            tag_path_ids.setdefault((parent_ctx.tags, tag), len(tag_path_ids) + 1),
            max(parent_ctx.weight * weight, _MIN_WEIGHT),
        )
    return [contexts[block.element] for block in blocks]


def _find_wrapper_divs(page: Page) -> set[Element]:
    """Return the divs that only wrap a single table, figure or similar element."""
    wrappers = set()
    for element in reversed(page.elements[1:]):
        parent = element.parent
        spans_div = parent.tag == "div" and (parent.first, parent.end) == (
            element.first,
            element.end,
        )
        if spans_div and (element.tag in _WRAPPED_TAGS or element in wrappers):
            wrappers.add(parent)
    return wrappers


def _compute_element_weight(
    page: Page, element: Element, parent_ctx: ElementContext
) -> float:
    """Weight an element by its tag and names. A leading heading also counts as a name."""
    if element.tag in ("html", "body", "main") or element.first == element.end:
        return 1.0
    if element.tag == "header" or element.names == {("header",)}:
        header_blocks = page.blocks[element.first : element.end]
        is_site_header = element.parent.tag in ("", "body") or any(
            b.link_share for b in header_blocks
        )
        return BOILERPLATE_WEIGHT if is_site_header and not parent_ctx.landmark else 1.0
    if element.tag in BOILERPLATE_TAGS:
        return BOILERPLATE_WEIGHT
    names = element.names
    first_block = page.blocks[element.first]
    if (
        first_block.element.parent is element
        and first_block.element.tag in HEADINGS - {"h1"}
    ):
        names = names | {
            tuple(word for word in first_block.text.lower().split() if word.isalpha())
        }
    return compute_name_weight(names)
