"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples shared by two documents
cancel out in the XOR of their sketches, so its population count depends only on the samples that
differ. At high similarities, the 128-byte sketch is nearly as accurate as the full 1 KB signature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from webindex.errors import OptionError
from webindex.llm.batches import (
    from_matrix,
    row_hashes,
    run_offsets,
    mix64,
    split_words,
    sliding_windows,
)

NUM_PERMUTATIONS = 256
SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
FALSE_NEGATIVE_RATE = 1e-5
# A pair is pruned if its sketch estimate is this many standard errors below the threshold.
MARGIN = 5.5

SHINGLES_PER_BATCH = 512
PERMUTATIONS = (mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)[:, None]


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise OptionError(
                "shingles need a word, and the similarity must be 50 to 100 percent"
            )

    @cached_property
    def samples_per_band(self) -> int:
        """The largest band size that stays within :data:`FALSE_NEGATIVE_RATE`."""
        return max(
            band_size
            for band_size in range(1, NUM_PERMUTATIONS + 1)
            if (1 - (self.percent / 100) ** band_size)
            ** (NUM_PERMUTATIONS // band_size)
            <= FALSE_NEGATIVE_RATE
        )

    @cached_property
    def max_sketch_distance(self) -> int:
        """The maximum Hamming distance between sketches for a pair to be verified exactly."""
        threshold = self.percent / 100
        lower_bound = threshold - MARGIN * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS
        )
        return max(
            bits
            for bits in range(SKETCH_BITS // 2)
            if estimated_similarity(bits) >= lower_bound
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two sorted, non-empty sets against the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def estimated_similarity(hamming_distance: int) -> float:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * math.log1p(
        -2 * hamming_distance / SKETCH_BITS
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    codes = words.codes()
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            row_hashes(sliding_windows(codes[start:end], min(width, end - start) or 1))
        )
        yield shingles[run_offsets(shingles)[:-1]]


def compute_signatures(texts: pa.Array, similarity: Similarity) -> dict[str, pa.Array]:
    """Compute the ``n_shingles``, ``digest`` (shingle set hash), ``bands`` and ``sketch`` columns."""
    signatures = np.full(
        (len(texts), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    shingle_counts, digests = [], []
    for signature, shingles in zip(
        signatures, shingle_sets(texts, similarity.shingle_words)
    ):
        shingle_counts.append(len(shingles))
        digests.append(xxh3_128_digest(shingles))
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = PERMUTATIONS * shingles[
                start : start + SHINGLES_PER_BATCH
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)

    sample_hashes = mix64(
        signatures | np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << 32
    )
    band_size = similarity.samples_per_band
    bands = (
        sample_hashes[:, : NUM_PERMUTATIONS // band_size * band_size]
        .reshape(len(texts), -1, band_size)
        .sum(axis=2)
    )
    sketches = np.zeros((len(texts), SKETCH_WORDS), np.uint64)
    word_index, bit_index = np.divmod(sample_hashes % SKETCH_BITS, 64)
    np.bitwise_xor.at(
        sketches,
        (np.arange(len(texts))[:, None], word_index),
        np.uint64(1) << bit_index,
    )
    return {
        "n_shingles": pa.array(shingle_counts, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "bands": from_matrix(bands.view(np.int64)),
        "sketch": from_matrix(sketches.view(np.int64)),
    }
