"""DartMinHash signatures of weighted sets (Christiani, 2020).

Darts are hashed points drawn from a Poisson process on a (weight, rank) plane, one plane per
element. A dart hits a set if it lies within the weight of its element. Each dart maps to one
signature coordinate, which stores the minimum-rank hit. The probability that two sets agree in a
coordinate equals their weighted Jaccard similarity. A signature of k coordinates needs about
k log k darts plus one per unit of weight, whereas classic MinHash needs k hashes per element.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from rackpulse.llm.arrays import mix64_with_seed, concat_ranges

# CDF of the Poisson distribution with mean 1, scaled to the range of a 64-bit hash.
_POISSON_CDF = np.array(
    [
        int(p * 2**64)
        for p in accumulate(1 / (math.e * math.factorial(k)) for k in range(16))
    ],
    np.uint64,
)

_FRACTION_BITS = np.uint64(44)
_EMPTY_RANK = np.uint64(2**64 - 1)


def expand_unit_regions(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expand each element into one hash per unit of its integer weight.

    The Jaccard similarity of two expanded sets equals the weighted similarity of the originals.
    """
    return mix64_with_seed(np.repeat(elements, weights), concat_ranges(0, weights))


def compute_dart_minhash(regions: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute the minimum dart rank per coordinate for the output of :func:`expand_unit_regions`.

    Regions are scanned in unit-rank cells, averaging one dart each, until every coordinate is
    filled. A rank has enough random bits to identify its dart.
    """
    min_ranks = np.full(num_hashes, _EMPTY_RANK)
    if not len(regions):
        return min_ranks
    depth = math.ceil(num_hashes * (math.log(num_hashes) + 2) / len(regions))
    ranks = np.arange(depth, dtype=np.uint64)
    while min_ranks.max() == _EMPTY_RANK:
        cells = mix64_with_seed(regions[None, :], ranks[:, None]).ravel()
        dart_counts = np.searchsorted(_POISSON_CDF, cells)
        darts = mix64_with_seed(
            np.repeat(cells, dart_counts), concat_ranges(0, dart_counts)
        )
        int_part = np.repeat(
            ranks << _FRACTION_BITS, dart_counts.reshape(depth, -1).sum(axis=1)
        )
        frac_part = darts >> (np.uint64(64) - _FRACTION_BITS)
        np.minimum.at(
            min_ranks,
            (darts % np.uint64(num_hashes)).view(np.int64),
            int_part | frac_part,
        )
        ranks += np.uint64(depth)
    return min_ranks
