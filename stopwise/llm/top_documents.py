"""Top-k retrieval for one query on one shard, using hybrid posting list traversal.

Short lists are summed term-at-a-time into accumulators. These form one more posting list, with the maximum sum as
its upper bound, in a document-at-a-time MaxScore traversal that skips through the long lists (Turtle and Flood,
1995; Fontoura et al., 2011). The result is identical to exhaustive scoring.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappush, heappushpop
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A query's shortest lists are scored term-at-a-time, up to a combined total of this many postings per document.
SHORT_POSTINGS_FACTOR = 2.0
_END_SENTINEL = np.iinfo(np.int64).max


class PostingList(NamedTuple):
    """Ascending document indices and their scores, terminated by a sentinel. ``bound`` is the maximum score."""

    documents: np.ndarray
    scores: np.ndarray
    bound: int


def postings(documents: np.ndarray, scores: np.ndarray) -> PostingList:
    """Build a posting list from ``documents`` and their ``scores``."""
    return PostingList(
        np.append(documents.astype(np.int64), _END_SENTINEL),
        np.append(scores, 0),
        int(scores.max(initial=0)),
    )


def find_top_k_documents(
    posting_lists: Sequence[PostingList],
    ids: Sequence[int],
    k: int,
    short_postings: float = SHORT_POSTINGS_FACTOR,
) -> list[tuple[int, int]]:
    """Return (score, id) for the top ``k`` documents with a positive score, breaking ties by smallest id."""
    by_length = sorted(posting_lists, key=lambda plist: len(plist.documents))
    cumulative_lengths = accumulate(len(plist.documents) - 1 for plist in by_length)
    num_short = sum(total <= short_postings * len(ids) for total in cumulative_lengths)
    long_lists = by_length[num_short:]

    partial_scores = np.zeros(len(ids), np.int64)
    for plist in by_length[:num_short]:
        partial_scores[plist.documents[:-1]] += plist.scores[:-1]
    threshold = _initial_threshold(partial_scores, long_lists, k)
    # Prune accumulators that cannot reach the threshold even with the maximum score from every long list.
    candidates = np.flatnonzero(
        partial_scores >= max(1, threshold - sum(plist.bound for plist in long_lists))
    )
    return _traverse_max_score(
        [postings(candidates, partial_scores[candidates]), *long_lists],
        ids,
        k,
        threshold,
    )


def _initial_threshold(
    partial_scores: np.ndarray, long_lists: Sequence[PostingList], k: int
) -> int:
    """Return a safe pruning threshold (at least 1): the lowest full score among the top ``k`` by partial score."""
    if len(partial_scores) < k:
        return 1
    top_docs = np.argpartition(partial_scores, -k)[-k:]
    scores = partial_scores[top_docs]
    for plist in long_lists:
        positions = plist.documents.searchsorted(top_docs)
        scores += plist.scores[positions] * (plist.documents[positions] == top_docs)
    return max(1, int(scores.min()))


def _traverse_max_score(
    posting_lists: Sequence[PostingList], ids: Sequence[int], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Run MaxScore: non-essential lists, whose bounds sum below the threshold, only score other lists' candidates."""
    posting_lists = sorted(posting_lists, key=lambda plist: plist.bound)
    cumulative_bounds = list(accumulate(plist.bound for plist in posting_lists))
    documents = [plist.documents.data for plist in posting_lists]
    scores = [plist.scores.data for plist in posting_lists]
    cursors = [0] * len(posting_lists)
    current_docs = [docs[0] for docs in documents]
    first_essential = bisect_left(cumulative_bounds, threshold)
    heap = []

    while (
        document := min(current_docs[first_essential:], default=_END_SENTINEL)
    ) < _END_SENTINEL:
        score = 0
        for i in range(first_essential, len(posting_lists)):
            if current_docs[i] == document:
                score += scores[i][cursors[i]]
                cursors[i] += 1
                current_docs[i] = documents[i][cursors[i]]
        for i in reversed(range(first_essential)):
            if score + cumulative_bounds[i] < threshold:
                break
            cursors[i] = position = bisect_left(documents[i], document, cursors[i])
            if documents[i][position] == document:
                score += scores[i][position]
        if score >= threshold:
            (heappush if len(heap) < k else heappushpop)(heap, (score, -ids[document]))
            if len(heap) == k:
                threshold = heap[0][0]
                first_essential = bisect_left(cumulative_bounds, threshold)
    return [(score, -negated_id) for score, negated_id in sorted(heap, reverse=True)]
