"""Bottom-k sketches of shingle sets, with vectorized predicates for pairwise comparison."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from farelake.llm.batches import (
    ColumnBatch,
    binaries,
    lengths_to_offsets,
    flatten_bytes,
    lists,
)
from farelake.llm.words import hash_windows, hash_words

SKETCH_SCHEMA = (
    "n_shingles long, digest binary, sketch array<long>, needed int, outline binary"
)

_BITMAP_BITS = 512
_PADDING = np.iinfo(np.uint64).max

_PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BottomK:
    """Near-duplicate detection using bottom-k sketches.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. A sketch holds the `k` smallest hashes of a set. The sketch
    filters have a false negative probability of at most `miss` for a pair exactly at the threshold,
    and a lower one for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    k: int = 64
    miss: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "Shingles need a word, and the similarity a percentage above 0"
            )
        if self._least_in_sample() == 0:
            raise ValueError(
                f"Sketches of {self.k} values are too small for {self.percent}%"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle hashes. A text with too few words is one shingle."""
        word_hashes, bounds = hash_words(pc.ascii_lower(texts))
        shingles = hash_windows(word_hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(bounds.tolist()):
            if stop - start >= self.shingle_words:
                hashes = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
            else:
                sets.append(hash_windows(word_hashes[start:stop], max(stop - start, 1)))
        return sets

    def shingles(self, texts: pa.Array) -> ColumnBatch:
        """Return the result of `shingle_sets` as a `shingles` column."""
        sets = self.shingle_sets(texts)
        bounds = lengths_to_offsets(list(map(len, sets)))
        return {"shingles": lists(np.concatenate(sets).view(np.int64), bounds)}

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a near duplicate, within their union's sketch."""
        min_set_overlap = -(-sizes * self.percent // 100)
        max_unshared = sizes * (100 - self.percent) // self.percent
        min_sample_overlap = np.maximum(self._least_in_sample(), self.k - max_unshared)
        return np.minimum(min_set_overlap, min_sample_overlap)

    def sketch(self, texts: pa.Array) -> ColumnBatch:
        """Compute the `SKETCH_SCHEMA` columns. Each sketch value sets one bit in `outline`."""
        sets = self.shingle_sets(texts)
        sizes = np.array(list(map(len, sets)))
        sketch_sizes = np.minimum(sizes, self.k)
        values = np.concatenate([shingles[: self.k] for shingles in sets])
        bitmaps = np.zeros((len(sets), _BITMAP_BITS), bool)
        bitmaps[
            np.repeat(np.arange(len(sets)), sketch_sizes), values % _BITMAP_BITS
        ] = True
        return {
            "n_shingles": sizes,
            "digest": list(map(xxh3_128_digest, sets)),
            "sketch": lists(values.view(np.int64), lengths_to_offsets(sketch_sizes)),
            "needed": self.needed(sizes),
            "outline": binaries(
                np.packbits(bitmaps), np.arange(len(sets) + 1) * _BITMAP_BITS // 8
            ),
        }

    def overlap_test(self, candidates: pa.Table) -> _PairPredicate:
        """Build a predicate that checks whether sketch pairs can reach the required overlap.

        Each bit that differs between two bitmaps implies at least one unshared value.
        """
        sizes = candidates["n_shingles"].to_numpy()
        sketch_sizes = np.minimum(sizes, self.k)
        min_overlap = self.needed(sizes)
        bitmaps = flatten_bytes(candidates["outline"].combine_chunks())[0].view(
            np.uint64
        )
        bitmaps = bitmaps.reshape(len(sizes), -1)

        def may_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_unshared = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
                1, dtype=np.int64
            )
            max_overlap = (sketch_sizes[left] + sketch_sizes[right] - min_unshared) // 2
            smaller_sizes = np.minimum(sizes[left], sizes[right])
            sizes_compatible = self._is_enough(
                smaller_sizes, sizes[left] + sizes[right]
            )
            return sizes_compatible & (
                max_overlap >= np.maximum(min_overlap[left], min_overlap[right])
            )

        return may_overlap

    def similarity_test(self, candidates: pa.Table) -> _PairPredicate:
        """Build a predicate that checks whether pairs of texts are near duplicates.

        Pairs are filtered by an upper bound, then a sketch estimate, then exact Jaccard similarity.
        """
        sets = self.shingle_sets(candidates["text"].combine_chunks())
        sizes = np.array(list(map(len, sets)))
        min_overlap = self.needed(sizes)
        max_shared = _count_shared_values(sets)
        sketches = np.full((len(sets), self.k), _PADDING)
        for sketch, shingles in zip(sketches, sets, strict=True):
            sketch[: len(shingles)] = shingles[: self.k]

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            size_sums = sizes[left] + sizes[right]
            is_similar = self._is_enough(
                np.minimum(max_shared[left], max_shared[right]), size_sums
            )
            filtered_left = left[is_similar]
            filtered_right = right[is_similar]
            sketch_overlap = _count_shared_in_union_sketch(
                sketches[filtered_left], sketches[filtered_right]
            )
            is_similar[is_similar] = sketch_overlap >= np.maximum(
                min_overlap[filtered_left], min_overlap[filtered_right]
            )
            pairs = zip(left[is_similar], right[is_similar], strict=True)
            overlap = [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in pairs
            ]
            is_similar[is_similar] = self._is_enough(
                np.array(overlap), size_sums[is_similar]
            )
            return is_similar

        return are_similar

    def _is_enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sums - overlap)

    def _least_in_sample(self) -> int:
        """Return the binomial `miss` quantile of the number of shared values in a sample of k.

        This also bounds the quantile for any finite set.
        """
        p, k = self.percent / 100, self.k
        pmf = (
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits) for hits in range(k)
        )
        return sum(cdf <= self.miss for cdf in accumulate(pmf))


def _count_shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """Count the values in each set that also occur in another set."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return np.diff(
        np.flatnonzero(counts[inverse] > 1).searchsorted(
            lengths_to_offsets([*map(len, sets)])
        )
    )


def _count_shared_in_union_sketch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of sketches, count the shared values among the k smallest of their union."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    in_both = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _PADDING)
    rank_in_union = np.cumsum(~in_both, axis=1, dtype=np.int32)
    return np.count_nonzero(in_both & (rank_in_union < left.shape[1]), axis=1)
