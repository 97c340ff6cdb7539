"""Adaptive prefix filtering: prefix length selection and the set similarity join within a tile.

With shingles globally ordered by ascending document frequency, two sufficiently similar sets must
share a shingle in their prefixes. Extending the prefixes by one shingle requires one more match,
which prunes more candidates but costs more to scan, so the length is chosen per set (Wang, Li and
Feng, "Can we beat the prefix filtering?", 2012).

Shingles that occur in only one set can never match. They sort first and are not stored: a set is
represented by its `size` and its `shared` shingles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.llm.batches import concat_index_ranges


class JaccardThreshold:
    """A minimum Jaccard similarity and its derived bounds, computed in exact integer arithmetic.

    Sizes may be integers, arrays or columns.
    """

    def __init__(self, similarity: float) -> None:
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def overlap(self, size, other_size):
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return _ceil_div(self._part * (size + other_size), self._part + self._whole)

    def spare(self, size):
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return size - _ceil_div(self._part * size, self._whole)

    def spare_as_smaller(self, size):
        """Return the tighter `spare` bound that applies when the other set is at least as large."""
        return size - self.overlap(size, size)

    def prefix(
        self, shared: np.ndarray, size: int, required_matches: int
    ) -> np.ndarray:
        """Return the prefix of `shared` in which any similar set has `required_matches` matches."""
        return shared[: self.spare(size) + required_matches - (size - len(shared))]


def _ceil_div(dividend, divisor: int):
    if isinstance(dividend, Column):
        return F.call_function("div", dividend + divisor - 1, F.lit(divisor))
    return (dividend + divisor - 1) // divisor


class RankedSet(NamedTuple):
    """A set with its shared shingles, rarest first, and its required number of prefix matches."""

    node: int
    size: int
    matches: int
    shared: np.ndarray


def rank_set(
    node: int,
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    threshold: JaccardThreshold,
    max_matches: int,
) -> RankedSet | None:
    """Sort a set's shingles by document frequency and choose the lowest-cost prefix.

    The scan cost of a prefix is the number of times its shingles occur in other sets. Each
    candidate accounts for one occurrence per required match, which bounds the candidate count, and
    has a verification cost equal to the set's size. Returns `None` if the set has too few shared
    shingles to meet the threshold.
    """
    size = len(shingles)
    num_singletons = int((doc_freqs == 1).sum())
    if num_singletons > threshold.spare(size):
        return None
    order = np.lexsort((shingles, doc_freqs))[num_singletons:]
    scan_costs = np.cumsum(doc_freqs[order] - 1)

    def estimate_cost(required_matches: int) -> float:
        base_cost, scan_cost = (
            int(threshold.prefix(scan_costs, size, m)[-1])
            for m in (1, required_matches)
        )
        return scan_cost + size * min(base_cost, scan_cost / required_matches)

    # The required match count cannot exceed the overlap with the smallest possible similar set.
    match_options = range(1, min(max_matches, size - threshold.spare(size)) + 1)
    return RankedSet(node, size, min(match_options, key=estimate_cost), shingles[order])


class TileJoin:
    """A similarity self-join over a bounded number of sets, which must be sorted by ascending size.

    Each set probes an inverted index of the prefixes of the sets before it.
    """

    def __init__(self, sets: Sequence[RankedSet], threshold: JaccardThreshold) -> None:
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([s.size for s in sets])
        self._lengths = np.array([len(s.shared) for s in sets])
        self._starts = np.cumsum(self._lengths) - self._lengths
        vocabulary, self._shingles = np.unique(
            np.concatenate([s.shared for s in sets]), return_inverse=True
        )
        self._marked = np.zeros(len(vocabulary), bool)

        # A posting's level is the smallest required match count whose prefix includes it.
        min_prefix_lengths = (
            threshold.spare_as_smaller(self._sizes) + 1 - (self._sizes - self._lengths)
        )
        indexed_lengths = np.clip(
            min_prefix_lengths + max(s.matches for s in sets) - 1, 0, self._lengths
        )
        set_ids = np.repeat(np.arange(len(sets)), indexed_lengths)
        positions = concat_index_ranges(np.zeros_like(indexed_lengths), indexed_lengths)
        keys = self._shingles[self._starts[set_ids] + positions] * len(sets) + set_ids
        order = keys.argsort()
        self._keys = keys[order]
        self._owners = set_ids[order]
        self._levels = (positions + 2 - min_prefix_lengths[set_ids])[order]
        self._following = (self._lengths[set_ids] - 1 - positions)[order]

    def all_links(self) -> Iterator[tuple[int, int, int]]:
        """Yield every pair of nodes that meets the threshold, with its shared shingle count."""
        for probe in range(1, len(self._sets)):
            for other, overlap in self._verified(probe, self._candidates(probe)):
                yield self._sets[other].node, self._sets[probe].node, overlap

    def spanning_links(self) -> Iterator[tuple[int, int, int]]:
        """Yield a spanning forest of the similarity graph, skipping already connected pairs."""
        component = np.arange(len(self._sets))
        for probe in range(1, len(self._sets)):
            pending, batch_size = self._candidates(probe), 1
            while len(pending):
                for other, overlap in self._verified(probe, pending[:batch_size]):
                    if component[other] != component[probe]:
                        component[component == component[probe]] = component[other]
                        yield self._sets[other].node, self._sets[probe].node, overlap
                pending = pending[batch_size:]
                pending = pending[component[pending] != component[probe]]
                batch_size = 8 * batch_size

    def _own(self, index: int) -> np.ndarray:
        return self._shingles[self._starts[index] :][: self._lengths[index]]

    def _candidates(self, probe: int) -> np.ndarray:
        """Return the indices of earlier sets that pass the prefix and positional filters."""
        probe_shingles, (_, size, required_matches, _) = (
            self._own(probe),
            self._sets[probe],
        )
        prefix_keys = self._threshold.prefix(
            probe_shingles, size, required_matches
        ) * len(self._sets)
        starts = self._keys.searchsorted(prefix_keys)
        lengths = self._keys.searchsorted(prefix_keys + probe) - starts
        postings = concat_index_ranges(starts, lengths)
        suffix_lengths = np.repeat(
            len(probe_shingles) - 1 - np.arange(len(prefix_keys)), lengths
        )
        in_prefix = self._levels[postings] <= required_matches
        postings = postings[in_prefix]
        suffix_lengths = suffix_lengths[in_prefix]

        set_ids = self._owners[postings]
        match_counts = np.bincount(set_ids, minlength=probe)
        # The overlap after the last prefix match is bounded by the shorter remaining suffix.
        max_suffix_overlap = np.full(probe, size)
        np.minimum.at(
            max_suffix_overlap,
            set_ids,
            np.minimum(suffix_lengths, self._following[postings]),
        )
        min_overlap = self._threshold.overlap(size, self._sizes[:probe])
        return np.flatnonzero(
            (match_counts >= required_matches)
            & (match_counts + max_suffix_overlap >= min_overlap)
        )

    def _verified(self, probe: int, candidates: np.ndarray) -> list[tuple[int, int]]:
        """Return the candidates that meet the threshold, with their exact overlap with `probe`."""
        if not len(candidates):
            return []
        lengths = self._lengths[candidates]
        self._marked[self._own(probe)] = True
        in_probe = self._marked[
            self._shingles[concat_index_ranges(self._starts[candidates], lengths)]
        ]
        self._marked[self._own(probe)] = False
        overlaps = np.add.reduceat(
            in_probe, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        is_similar = overlaps >= self._threshold.overlap(
            self._sizes[probe], self._sizes[candidates]
        )
        return list(
            zip(
                candidates[is_similar].tolist(),
                overlaps[is_similar].tolist(),
                strict=True,
            )
        )
