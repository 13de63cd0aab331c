"""Main content extraction from web pages using tag-path ratios.

The blocks of an article share a few root-to-leaf tag paths, and those paths contain long, heavily
punctuated text. Text length and punctuation are therefore aggregated per path and fused into one
ratio. The ratio is smoothed towards neighbouring paths, since a heading or list belongs with the
surrounding text, and then weighted by markup hints. A block is classified as content if and only
if its path's score meets the threshold.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from pricelake.llm.batches import decoded, map_slices
from pricelake.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Element, parse_page
from pricelake.llm.html_outline import ElementContext, build_outline

DEFAULT_SCORE_THRESHOLD = 1 / 3

_BLOCKS_SCHEMA = (
    "blocks array<struct<text: string, tag: string, score: double, content: boolean>>"
)
_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？।؟،]")
_SUBSTANTIAL_SHARE = 0.15
_HEADLINE_BOOST = 4
_OUTSIDE_WEIGHT = 0.4
_HEADING_LOOKAHEAD = 3
# Log-scale interpolation weights for smoothing a ratio towards a higher one.
_SMOOTHING_WEIGHTS = {
    "same box": 0.9,
    "heading": 0.9,
    "amid the body": 0.8,
    "lead": 0.65,
    "closing section": 0.55,
    "boxed paragraph": 0.2,
}


def score_blocks(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each page's `page_id`, `url` and visible text `blocks` in document order.

    Each block has its `text`, its `tag`, the `score` of its tag path relative to the page's best
    path, and a `content` flag that is true when the score is at least `threshold`.
    """

    def make_scorer():
        def score_batch(htmls: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    [classify_page_blocks(html, threshold) for html in decoded(htmls)],
                    blocks_type,
                )
            ]

        fields = {"text": pa.string(), "tag": pa.string(), "score": pa.float64()}
        blocks_type = pa.list_(pa.struct(fields | {"content": pa.bool_()}))
        return score_batch

    return map_slices(
        pages.select("page_id", "url", "html"), "html", make_scorer, _BLOCKS_SCHEMA
    )


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, with one block per line.

    Character references are decoded and whitespace is collapsed. Null or empty `html`, or a page
    with only boilerplate, produces empty text. Pages may have any length and nesting depth, and
    malformed markup is parsed on a best-effort basis. Paths with equal scores are classified the
    same way. Each input row produces one output row regardless of its ID and URL, so empty input
    produces empty output. Other columns are ignored.
    """
    content_blocks = F.filter("blocks", lambda block: block["content"])
    text = array_join(content_blocks["text"], "\n").alias("text")
    return score_blocks(pages, threshold).select("page_id", "url", text)


def classify_page_blocks(
    html: str, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> list[tuple[str, str, float, bool]]:
    """Return the text, tag, path score and content flag of each block."""
    page = parse_page(html)
    scores = path_scores(page.blocks, build_outline(page)) if page.blocks else []
    scored_blocks = zip(page.blocks, scores)
    return [
        (block.text, block.element.tag, score, score >= threshold)
        for block, score in scored_blocks
    ]


def path_scores(
    blocks: Sequence[Block], contexts: Sequence[ElementContext]
) -> list[float]:
    """Return each block's path score, normalized so the best is 1 unless all are very low."""
    ratios = compute_fused_ratios(blocks, contexts)
    weights = [
        ctx.weight * text_weight
        for ctx, text_weight in zip(contexts, _compute_text_weights(blocks, contexts))
    ]
    ratios = _apply_landmark_weights(blocks, contexts, ratios, weights)
    weighted_ratios = [ratio * weight for ratio, weight in zip(ratios, weights)]
    # Treat any markup penalty on the best path as page-wide, and factor it out for smoothing.
    page_weight = weights[weighted_ratios.index(max(weighted_ratios))]
    smoothed = _smooth_ratios(
        blocks, contexts, ratios, [score / page_weight for score in weighted_ratios]
    )
    scores = _mean_by_path(
        blocks, [ratio * weight for ratio, weight in zip(smoothed, weights)]
    )
    max_score = max(*scores, 1.0)
    return [score / max_score for score in scores]


def compute_fused_ratios(
    blocks: Sequence[Block], contexts: Sequence[ElementContext]
) -> list[float]:
    """Return the fused ratio of each block's path.

    This is the geometric mean of the path's text length and punctuation count, per block and per
    container. Article paragraphs share a container and add up, whereas each comment or teaser in a
    list has its own container.
    """
    lengths = _mean_by_path(blocks, [len(block.text) for block in blocks])
    punctuation_counts = _mean_by_path(
        blocks, [len(_PUNCTUATION.findall(block.text)) for block in blocks]
    )
    paths = [block.element.path for block in blocks]
    n_blocks = Counter(paths)
    n_containers = Counter(
        path for path, _ in {(path, ctx.box) for path, ctx in zip(paths, contexts)}
    )
    return [
        math.sqrt(length * (punctuation + 0.25))
        * (n_blocks[path] / n_containers[path]) ** 0.25
        for path, length, punctuation in zip(paths, lengths, punctuation_counts)
    ]


def _mean_by_path(blocks: Sequence[Block], values: Sequence[float]) -> list[float]:
    values_by_path = defaultdict(list)
    for block, value in zip(blocks, values):
        values_by_path[block.element.path].append(value)
    means = {path: fmean(path_values) for path, path_values in values_by_path.items()}
    return [means[block.element.path] for block in blocks]


def _compute_text_weights(
    blocks: Sequence[Block], contexts: Sequence[ElementContext]
) -> list[float]:
    """Down-weight link-heavy paths and repeated containers that all have a label, e.g. a byline."""
    lengths = _mean_by_path(blocks, [len(block.text) for block in blocks])
    link_lengths = _mean_by_path(
        blocks, [len(block.text) * block.link_share for block in blocks]
    )
    containers_by_path = defaultdict(set)
    labelled_by_path = defaultdict(set)
    for block, ctx in zip(blocks, contexts):
        containers_by_path[ctx.box.path].add(ctx.box)
        is_label = block.link_share > 0.5 or not _PUNCTUATION.search(block.text)
        if is_label and block.element.tag in (
            "div",
            "footer",
            "header",
            "li",
            "article",
        ):
            labelled_by_path[ctx.box.path].add(ctx.box)
    weights = []
    for block, ctx, length, link_length in zip(blocks, contexts, lengths, link_lengths):
        containers = containers_by_path[ctx.box.path]
        n_records = (
            len(containers)
            if containers == labelled_by_path[ctx.box.path] and not ctx.in_section
            else 1
        )
        non_link_share = (
            1.0 if block.element.tag in HEADINGS else 1.01 - link_length / length
        )
        weights.append(min(2 * non_link_share**2, 1) / n_records)
    return weights


def _apply_landmark_weights(
    blocks: Sequence[Block],
    contexts: Sequence[ElementContext],
    ratios: list[float],
    weights: list[float],
) -> list[float]:
    """Boost ratios in landmarks and in the smallest element with the headline and substantial text."""
    ratios = [
        ratio * (1 + (ctx.landmark is not None)) for ratio, ctx in zip(ratios, contexts)
    ]
    headline_indices = [
        i for i, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    if not headline_indices:
        return ratios
    weighted_ratios = [ratio * weight for ratio, weight in zip(ratios, weights)]
    headline_idx = max(headline_indices, key=weights.__getitem__)
    min_score = _SUBSTANTIAL_SHARE * max(weighted_ratios)
    substantial_indices = (
        i
        for i in range(headline_idx + 1, len(blocks))
        if weighted_ratios[i] >= min_score
    )
    container = _find_common_ancestor(
        blocks, headline_idx, next(substantial_indices, headline_idx)
    )
    # A headline with a single paragraph is an article header; the body continues in its siblings.
    is_header = (
        next(substantial_indices, container.end) >= container.end
        and container.tag != "article"
    )
    if (
        is_header
        and container.parent
        and container.parent.tag not in ("", "html", "body")
    ):
        container = container.parent
    for i in range(container.first, container.end):
        ratios[i] *= _HEADLINE_BOOST
    return ratios


def _smooth_ratios(
    blocks: Sequence[Block],
    contexts: Sequence[ElementContext],
    ratios: list[float],
    weighted_ratios: list[float],
) -> list[float]:
    """Smooth each ratio towards its container's maximum and, where related, the page's maximum.

    The article body consists of the blocks on the best path and on similar paths. Blocks that are
    neither among them nor in their containers are down-weighted, and each heading is boosted
    towards the text that follows it.
    """
    max_score = max(weighted_ratios)
    best_idx = weighted_ratios.index(max_score)
    body_indices = [
        i
        for i, ctx in enumerate(contexts)
        if weighted_ratios[i] >= max_score / 2 and ctx.tags == contexts[best_idx].tags
    ]
    start = _find_article_start(blocks, contexts, body_indices[0])
    body_containers = {contexts[i].family for i in body_indices}
    max_by_container = defaultdict(float)
    for ctx, score in zip(contexts, weighted_ratios):
        max_by_container[ctx.box] = max(max_by_container[ctx.box], score)

    smoothed = []
    for i, (block, ctx, ratio) in enumerate(zip(blocks, contexts, ratios)):
        tag = block.element.tag
        in_article = start <= i <= body_indices[-1]
        in_body_container = ctx.family in body_containers
        same_tags = ctx.tags == contexts[best_idx].tags
        ratio = _boost_toward_context(
            ratio, max_by_container[ctx.box], _SMOOTHING_WEIGHTS["same box"]
        )
        if tag in PROSE_TAGS and (in_article or in_body_container):
            if tag == "p" and i < body_indices[0]:
                relation = "lead"
            elif in_article or same_tags:
                relation = (
                    "amid the body"
                    if in_body_container or tag != "p"
                    else "boxed paragraph"
                )
            else:
                relation = "closing section"
            ratio = _boost_toward_context(
                ratio, max_score, _SMOOTHING_WEIGHTS[relation]
            )
        is_body_like = tag in PROSE_TAGS and (in_article or same_tags)
        smoothed.append(
            ratio if in_body_container or is_body_like else ratio * _OUTSIDE_WEIGHT
        )

    for i in reversed(range(start, len(blocks))):
        if blocks[i].element.tag in HEADINGS:
            next_scores = [
                smoothed[j] * weighted_ratios[j] / ratios[j]
                for j in _get_lookahead_range(i, len(blocks))
            ]
            smoothed[i] = _boost_toward_context(
                smoothed[i],
                max(next_scores, default=0.0),
                _SMOOTHING_WEIGHTS["heading"],
            )
    return smoothed


def _find_article_start(
    blocks: Sequence[Block], contexts: Sequence[ElementContext], body: int
) -> int:
    """Return the index of the article's first block, given the index of the first `body` block.

    This is the earliest of the last headline before the body, the start of its landmark, and the
    headings directly above it.
    """
    start = body
    while start and blocks[start - 1].element.tag in HEADINGS:
        start -= 1
    preceding_indices = reversed(range(body))
    headline_indices = (i for i in preceding_indices if blocks[i].element.tag == "h1")
    headline_idx = next(
        (
            i
            for i in headline_indices
            if contexts[i].weight >= contexts[body].weight / 4
        ),
        body,
    )
    return min(
        start, headline_idx, (contexts[body].landmark or blocks[body].element).first
    )


def _get_lookahead_range(at: int, end: int) -> range:
    return range(at + 1, min(at + 1 + _HEADING_LOOKAHEAD, end))


def _boost_toward_context(
    ratio: float, context: float, smoothing_weight: float
) -> float:
    return ratio * max(context / ratio, 1) ** smoothing_weight


def _find_common_ancestor(blocks: Sequence[Block], first: int, last: int) -> Element:
    element = blocks[first].element
    while element.end <= last:
        element = element.parent
    return element
