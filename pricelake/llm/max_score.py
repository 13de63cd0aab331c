"""MaxScore over the posting lists of one shard, with upper bounds from term pairs.

Query terms are sorted by ascending weight. Once k scores are known, the low-weight terms whose
combined upper bound is below the k-th score are *non-essential*: their long posting lists are only
probed for candidates from other lists, and only while a candidate can still reach that score.

Standard MaxScore bounds the low-weight terms by the sum of their maximum impacts, although few
documents contain them all. A pair's intersection list stores the maximum combined impact of its two
terms. The bound used here is the minimum-cost cover of the terms by such pairs and single terms.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_SEEDS_PER_HIT = 3
_SEED_SHARE = 1 / 25
_PROBES_PER_PAIR = 2


class Postings(NamedTuple):
    """A term's posting list: ascending document numbers, their impacts, and the maximum impact."""

    docs: np.ndarray
    impacts: np.ndarray
    maximum: int

    def impacts_at(self, docs: np.ndarray) -> np.ndarray:
        """Return the term's impact for each of `docs`, or 0 where the term is absent."""
        positions = np.minimum(self.docs.searchsorted(docs), len(self.docs) - 1)
        return self.impacts[positions] * (self.docs[positions] == docs)


class PairList(NamedTuple):
    """The intersection of two posting lists, with the maximum combined impact of the two terms."""

    docs: np.ndarray
    maximum: int

    @classmethod
    def of(cls, first: Postings, second: Postings) -> "PairList":
        docs, first_idx, second_idx = np.intersect1d(
            first.docs, second.docs, True, return_indices=True
        )
        return cls(
            docs,
            int((first.impacts[first_idx] + second.impacts[second_idx]).max(initial=0)),
        )


class Hits(NamedTuple):
    """Documents with their accumulated scores, and the number of postings read or probed."""

    docs: np.ndarray
    scores: np.ndarray
    visited: int


_NO_HITS = Hits(np.zeros(0, np.uint16), np.zeros(0, np.int64), 0)


def compute_prefix_bounds(
    lists: Sequence[Postings], pairs: Sequence[PairList | None]
) -> list[int]:
    """Return, for each n, an upper bound on any document's score from the first n `lists`.

    `pairs[i]` is the intersection of lists i and i + 1, or None if it was not precomputed.
    """
    bounds = [0]
    for i, postings in enumerate(lists):
        bound = bounds[i] + postings.maximum
        if i and pairs[i - 1] is not None:
            pair_bound = max(
                lists[i - 1].maximum, postings.maximum, pairs[i - 1].maximum
            )
            bound = min(bound, bounds[i - 1] + pair_bound)
        bounds.append(bound)
    return bounds


def find_top_k_documents(
    lists: Sequence[Postings], pairs: Sequence[PairList | None], k: int
) -> Hits:
    """Return a superset of the documents whose score is positive and at least the k-th best."""
    bounds = compute_prefix_bounds(lists, pairs)
    # The highest-weight lists are short, so use their top documents to seed the threshold.
    cum_postings = np.cumsum([0, *(len(postings.docs) for postings in reversed(lists))])
    min_seed_postings = max(_SEEDS_PER_HIT * k, cum_postings[-1] * _SEED_SHARE)
    n_unread = max(
        len(lists) - int(np.searchsorted(cum_postings, min_seed_postings)), 0
    )
    candidates = _merge_postings(_NO_HITS, lists[n_unread:], [])
    seed_indices = np.argsort(-candidates.scores)[: _SEEDS_PER_HIT * k]
    seeds = Hits(candidates.docs[seed_indices], candidates.scores[seed_indices], 0)
    seeds = _probe_non_essential_lists(seeds, lists[:n_unread], bounds, 1)
    threshold = int(np.sort(seeds.scores)[-k]) if len(seeds.docs) >= k else 1

    max_prefix = min(int(np.searchsorted(bounds, threshold)) - 1, n_unread)

    def estimate_cost(plan: tuple[int, list[np.ndarray]]) -> int:
        """Estimate the postings read, plus one probe each per list made non-essential by pairs."""
        n_non_essential, intersections = plan
        n_postings = cum_postings[
            len(lists) - n_non_essential
        ] + _PROBES_PER_PAIR * sum(map(len, intersections))
        return n_postings * (1 + max(n_non_essential - max_prefix, 0))

    prefix_lengths = range(max_prefix + 1)
    plans = (
        _extend_non_essential_lists(lists[:n_unread], pairs, n, threshold - bounds[n])
        for n in prefix_lengths
    )
    n_non_essential, intersections = min([(max_prefix, []), *plans], key=estimate_cost)
    candidates = _merge_postings(
        candidates, lists[n_non_essential:n_unread], intersections
    )
    hits = _probe_non_essential_lists(
        candidates, lists[:n_non_essential], bounds, threshold
    )
    return hits._replace(visited=hits.visited + seeds.visited)


def _extend_non_essential_lists(
    lists: Sequence[Postings],
    pairs: Sequence[PairList | None],
    n_non_essential: int,
    slack: int,
) -> tuple[int, list[np.ndarray]]:
    """Extend the non-essential prefix with pairs of lists, whose intersections are read instead.

    A document outside the intersection contains at most one term of the pair, so only the larger
    maximum consumes `slack`. Returns the new number of non-essential lists and the intersections.
    """
    intersections = []
    while n_non_essential + 1 < len(lists) and pairs[n_non_essential] is not None:
        slack -= max(lists[n_non_essential].maximum, lists[n_non_essential + 1].maximum)
        if slack <= 0:
            break
        intersections.append(pairs[n_non_essential].docs)
        n_non_essential += 2
    return n_non_essential, intersections


def _merge_postings(
    hits: Hits, lists: Sequence[Postings], extra_docs: Sequence[np.ndarray]
) -> Hits:
    """Merge the documents and impacts of `lists` into `hits`, and add `extra_docs` with no impact."""
    all_docs = np.concatenate(
        [hits.docs, *(postings.docs for postings in lists), *extra_docs]
    )
    impacts = np.concatenate([hits.scores, *(postings.impacts for postings in lists)])
    docs, inverse_indices = np.unique(all_docs, return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, inverse_indices[: len(impacts)], impacts)
    return Hits(docs, scores, hits.visited + len(all_docs) - len(hits.docs))


def _probe_non_essential_lists(
    candidates: Hits, lists: Sequence[Postings], bounds: Sequence[int], threshold: int
) -> Hits:
    """Probe `lists` by descending weight, pruning candidates that cannot reach `threshold`."""
    docs, scores, visited = candidates
    for n_remaining in range(len(lists), -1, -1):
        is_competitive = scores + bounds[n_remaining] >= threshold
        docs = docs[is_competitive]
        scores = scores[is_competitive]
        if n_remaining:
            scores = scores + lists[n_remaining - 1].impacts_at(docs)
            visited = visited + len(docs)
    return Hits(docs, scores, visited)
