"""Seed-based prefilter that finds passages that could reach a segment's required score, without running alignment.

The first matching word in an alignment scores 2 points. Net of edit penalties, each later match adds 2 if it directly
follows the previous match in both texts, 1 if at most one word separates them in each text, and at most 0 otherwise.
Each segment word therefore contributes up to two points, each of which requires the passage to contain a specific word
pair (a seed). Counting the points whose seeds occur in a passage gives an upper bound on its alignment score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfworth.llm.alignment import MATCH
from shelfworth.llm.bloom import BloomFilter
from shelfworth.llm.texts import mix64, offsets, ragged_indices, run_starts

SEGMENT_WORDS = 64
_SEGMENT_POINTS = MATCH * SEGMENT_WORDS
# Seed patterns: (word distance in the segment, word distance in the passage, which point of the second word it scores).
_LINKS = ((1, 1, 0), (1, 1, 1), (1, 2, 0), (2, 1, 0), (2, 2, 0))
_POINTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SeedIndex:
    """Inverted index from sorted ``seeds`` to the ``points`` they can score.

    ``bounds`` holds each seed's offsets into ``points``, and ``lacking`` the number of points each segment still needs.
    """

    seeds: np.ndarray
    bounds: np.ndarray
    points: np.ndarray
    segments: np.ndarray
    lacking: np.ndarray

    @classmethod
    def of(cls, segments: pa.Table) -> SeedIndex:
        """Build the index from rows of ``segment``, ``words`` and ``needed``, which must exceed a single word's score.

        A third of the required points, those of the segment's most frequent words, are credited to every passage
        without a lookup. This avoids lookups for common phrases and cannot introduce false negatives.
        """
        words = segments["words"].combine_chunks()
        codes = words.flatten().to_numpy()
        segment_idx, positions = ragged_indices(words.value_lengths().to_numpy())
        _, word_idx, word_counts = np.unique(
            codes, return_inverse=True, return_counts=True
        )
        postings = []
        for distance, passage_distance, point in _LINKS:
            first = np.flatnonzero(segment_idx[:-distance] == segment_idx[distance:])
            seeds = _hash_seeds(codes[first], codes[first + distance], passage_distance)
            points = (
                segment_idx[first] * _SEGMENT_POINTS
                + MATCH * positions[first + distance]
                + point
            )
            postings.append(
                (
                    seeds,
                    points,
                    word_counts[word_idx[first]]
                    * word_counts[word_idx[first + distance]],
                )
            )
        seeds, points, frequencies = map(np.concatenate, zip(*postings))

        required = segments["needed"].to_numpy() - MATCH
        credited = required // 3
        point_frequencies = np.bincount(
            points, frequencies, len(words) * _SEGMENT_POINTS
        ).reshape(-1, _SEGMENT_POINTS)
        rank = (-point_frequencies).argsort(axis=1, kind="stable").argsort(axis=1)
        indexed = np.flatnonzero((rank >= credited[:, None]).ravel()[points])
        indexed = indexed[seeds[indexed].argsort()]
        starts = run_starts(seeds[indexed])
        bounds = np.append(starts, len(indexed))
        return cls(
            seeds[indexed[starts]],
            bounds,
            points[indexed],
            segments["segment"].to_numpy(),
            required - credited,
        )

    def hits(
        self, codes: np.ndarray, text_idx: np.ndarray, bloom_filter: BloomFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's position and the seed's index for each seed hit that lies within a single text."""
        matches = []
        for distance in (1, 2):
            hashes = _hash_seeds(codes[:-distance], codes[distance:], distance)
            positions = bloom_filter.passing(hashes)
            seed_idx = np.minimum(
                np.searchsorted(self.seeds, hashes[positions]), len(self.seeds) - 1
            )
            is_hit = (self.seeds[seed_idx] == hashes[positions]) & (
                text_idx[positions] == text_idx[positions + distance]
            )
            matches.append((positions[is_hit], seed_idx[is_hit]))
        return tuple(map(np.concatenate, zip(*matches)))

    def candidates(
        self, passages: np.ndarray, seed_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (passage, segment) pairs for the given seed hits, sorted by passage."""
        passages, seed_idx = np.divmod(
            _deduplicate_sorted(passages * len(self.seeds) + seed_idx), len(self.seeds)
        )
        starts = self.bounds[seed_idx]
        sizes = self.bounds[seed_idx + 1] - self.bounds[seed_idx]
        passage_starts = run_starts(passages)
        batch_splits = passage_starts[
            run_starts(offsets(sizes)[passage_starts] // _POINTS_PER_BATCH)
        ][1:]
        candidate_pairs = []
        for passage, start, size in zip(
            *(np.split(column, batch_splits) for column in (passages, starts, sizes))
        ):
            hit, offset = ragged_indices(size)
            points = _deduplicate_sorted(
                passage[hit] * (len(self.segments) * _SEGMENT_POINTS)
                + self.points[start[hit] + offset]
            )
            pairs = points // _SEGMENT_POINTS
            runs = run_starts(pairs)
            meets_threshold = (
                np.diff(runs, append=len(pairs))
                >= self.lacking[pairs[runs] % len(self.segments)]
            )
            candidate_pairs.append(pairs[runs[meets_threshold]])
        passages, segment_idx = np.divmod(
            np.concatenate(candidate_pairs), len(self.segments)
        )
        return passages, self.segments[segment_idx]


def _hash_seeds(first: np.ndarray, second: np.ndarray, distance: int) -> np.ndarray:
    return mix64(first.astype(np.int64) << 32 | second | (distance - 1) << 31)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]
