"""Keys that similar sets share, made from whole sets.

Two sets that are similar enough differ in at most ``d`` members.  Each set is
dealt by hash into more than ``d`` groups, so similar sets agree on at least
one whole group.  The combination of members in a group is an index key: it
tells sets apart that share a few frequent members, which single members would
not.  A set indexes its ``d + 1`` fullest groups only.
"""

from __future__ import annotations

import numpy as np

# Groups dealt for each group that has to agree, and the ratio of the sizes
# that share one dealing, as a power of the similarity.
SPARE = 1.5
SIZE_STEP = 2
COUNT_BITS = 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def content_hashes(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its members."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)]
    return mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64))


def size_steps(similarity: tuple[int, int]) -> np.ndarray:
    """Bounds of the size ranges whose sets are dealt into equally many groups."""
    numerator, denominator = similarity
    ratio = min((denominator / numerator) ** SIZE_STEP, 1.6)
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio)))
    return np.array(bounds, np.int64)


def index_keys(hashes: np.ndarray, edges: np.ndarray, similarity: tuple[int, int],
               agree: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` of the member combinations by which each set is indexed.

    A set is dealt by its own size range, and by the next one where a similar
    larger set can lie in that.

    With ``agree`` a set indexes that share of groups more, so similar sets have
    more keys in common.  The low ``COUNT_BITS`` bits of each key then say how many
    keys with these bits they have in common at least.
    """
    numerator, denominator = similarity
    bounds = size_steps(similarity)
    sizes = np.diff(edges)
    step = np.searchsorted(bounds, sizes, "right") - 1
    reaches_next = sizes * denominator // numerator >= bounds[np.minimum(step + 1, len(bounds) - 1)]
    rows_out, keys_out = [], []
    for further in (0, 1):
        taken = np.flatnonzero((sizes > 0) & (reaches_next if further else True))
        tag = step[taken] + further
        differ = 2 * (bounds[tag + 1] - 1) * (denominator - numerator) // (denominator + numerator)
        taken, tag, differ = taken[differ > 0], tag[differ > 0], differ[differ > 0]
        if not len(taken):
            continue
        groups = np.ceil((differ + 1) * SPARE).astype(np.int64)
        offsets = np.r_[0, np.cumsum(groups)]
        size = sizes[taken]
        place = np.repeat(np.arange(len(taken)), size)
        member = np.arange(len(place)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(edges[taken], size)
        dealt = hashes[member]
        slot = offsets[place] + ((dealt >> np.uint64(32)) * groups[place].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(slot, minlength=offsets[-1])
        sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(sums, slot, mix(dealt ^ np.uint64(0x5851F42D4C957F2D)))
        owner = np.repeat(np.arange(len(taken)), groups)
        fullest = np.lexsort((-counts, owner))
        more = (agree * (differ + 1)).astype(np.int64)
        floor = counts[fullest[offsets[:-1] + differ + more]]
        used = np.flatnonzero(counts >= floor[owner])
        number = (used - offsets[owner[used]]).astype(np.uint64)
        rows_out.append(taken[owner[used]])
        keys = mix(sums[used] + mix(number << np.uint64(16) | tag[owner[used]].astype(np.uint64)))
        if agree:
            least = np.minimum(more + 1, (1 << COUNT_BITS) - 1).astype(np.uint64)
            keys = keys >> np.uint64(COUNT_BITS) << np.uint64(COUNT_BITS) | least[owner[used]]
        keys_out.append(keys)
    if not rows_out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows_out), np.concatenate(keys_out)
