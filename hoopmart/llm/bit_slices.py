"""A bit-sliced index of integer vectors (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A bit-sliced number is a list of bitmaps, least significant first, each with one bit per row.
This lets operations on a single machine word add or compare 64 rows at a time.
"""

import numpy as np

BitSlices = list[np.ndarray]


def to_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    packed = np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


class BitSlicedIndex:
    """Bit slices for each attribute of a set of rows, offset by the attribute's minimum value.

    Negative weights use the complemented slices. Offsetting and complementing both shift all
    scores by a constant, so rows are still ranked by inner product.
    """

    def __init__(self, vectors: np.ndarray):
        self._attributes = vectors.shape[1]
        values = (vectors - vectors.min(axis=0)).view(np.uint64).T
        self._slices = []
        for bit in range(int(values.max(initial=1)).bit_length()):
            bitmaps = to_bitmaps((values >> bit & 1).astype(bool))
            self._slices.append(
                np.concatenate([bitmaps, ~bitmaps, np.zeros_like(bitmaps[:1])])
            )

    def top_rows(
        self, weights: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and row indices of the top ``k`` rows for each query in ``weights``.

        Only rows in the ``allowed`` bitmaps are candidates. They are selected or pruned from the
        most significant slice down. Any left over are tied and fill the open slots in row order.
        """
        selected = np.zeros_like(allowed)
        candidates = allowed
        for bitmap in reversed(self._weighted_sums(weights)):
            tentative = selected | candidates & bitmap
            within_k = (_popcount(tentative) <= k)[:, None]
            selected = np.where(within_k, tentative, selected)
            candidates = candidates & np.where(within_k, ~bitmap, bitmap)

        tied_queries, tied_rows = np.nonzero(_unpack_bitmaps(candidates))
        tie_rank = np.arange(len(tied_queries)) - np.searchsorted(
            tied_queries, tied_queries
        )
        in_top_k = tie_rank < (k - _popcount(selected))[tied_queries]
        selected_queries, selected_rows = np.nonzero(_unpack_bitmaps(selected))
        return np.append(selected_queries, tied_queries[in_top_k]), np.append(
            selected_rows, tied_rows[in_top_k]
        )

    def _weighted_sums(self, weights: np.ndarray) -> BitSlices:
        """Compute weighted sums of the attributes by shift-and-add over the bits of the weights."""
        magnitudes = np.abs(weights).view(np.uint64)
        operand_indices = np.arange(self._attributes) + self._attributes * (weights < 0)
        zero_bitmap_index = 2 * self._attributes
        total: BitSlices = []
        for bit in range(int(magnitudes.max(initial=0)).bit_length()):
            has_bit = (magnitudes >> bit & 1).astype(bool)
            indices = np.sort(
                np.where(has_bit, operand_indices, zero_bitmap_index), axis=1
            )
            indices = indices[:, : has_bit.sum(axis=1).max(initial=1)].T
            total[bit:] = _ripple_carry_add(
                total[bit:],
                _sum_bit_slices([bitmaps[indices] for bitmaps in self._slices]),
            )
        return total


def _sum_bit_slices(operands: BitSlices) -> BitSlices:
    """Sum bit-sliced numbers along their first axis using pairwise reduction."""
    unpaired_sum: BitSlices = []
    while (count := len(operands[0])) > 1:
        if count % 2:
            unpaired_sum = _ripple_carry_add(
                unpaired_sum, [bitmaps[-1] for bitmaps in operands]
            )
        half = count // 2
        operands = _ripple_carry_add(
            [b[:half] for b in operands], [b[half : 2 * half] for b in operands]
        )
    return _ripple_carry_add(unpaired_sum, [bitmaps[0] for bitmaps in operands])


def _ripple_carry_add(a: BitSlices, b: BitSlices) -> BitSlices:
    """Add two bit-sliced numbers using ripple-carry addition."""
    shorter, longer = sorted((a, b), key=len)
    if not shorter:
        return longer
    total, carry = [], np.uint64(0)
    for x, y in zip(shorter, longer, strict=False):
        partial_sum = x ^ y
        total.append(partial_sum ^ carry)
        carry = x & y | partial_sum & carry
    for y in longer[len(shorter) :]:
        total.append(y ^ carry)
        carry = y & carry
    return [*total, carry] if carry.any() else total
