"""Canonical Huffman codes of limited length, packed and unpacked with array operations."""

from __future__ import annotations

import numpy as np

LANE = 64  # ids between two checkpoints


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbols with these counts (all above 0).

    Package-merge: from the deepest level up, neighbours are packed in pairs and merged with the
    symbols; each of the 2n - 2 cheapest entries of the last level lengthens its symbols' codes.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels, merged = [], weights
    is_symbol = np.ones(n, bool)
    for _ in range(max_bits - 1):
        levels.append(is_symbol)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        merged, is_symbol = both[place], place < n
    levels.append(is_symbol)
    lengths = np.zeros(n, np.uint8)
    take = 2 * n - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[:symbols] += 1
        take = 2 * (take - symbols)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """The canonical code of a set of ids: shorter codes first, equal lengths in order of id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype("<u4"), lengths[order].astype(np.int64)
        self.bits = int(self.lengths.max(initial=1))
        spans = np.int64(1) << (self.bits - self.lengths)
        self._codes = (np.cumsum(spans) - spans) >> (self.bits - self.lengths)
        table = np.repeat(np.arange(len(self.ids)), spans)
        self._table = np.concatenate([table, np.zeros((1 << self.bits) - len(table), np.int64)])
        self._by_id = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        self._by_id[self.ids] = np.arange(len(self.ids))

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The code bits of ``ids``, and the bit length of each lane of ``LANE`` ids."""
        symbol = self._by_id[ids]
        length = self.lengths[symbol]
        end = np.cumsum(length)
        start = end - length
        total = int(end[-1]) if len(end) else 0
        word = self._codes[symbol] << (40 - length - (start & 7))
        out = np.zeros(total // 8 + 6)
        for k in range(5):
            out += np.bincount((start >> 3) + k, (word >> (32 - 8 * k)) & 255, len(out))
        lanes = np.add.reduceat(length, np.arange(0, len(ids), LANE)) if len(ids) else length
        return out[: (total + 7) // 8].astype(np.uint8).tobytes(), lanes.astype("<u2").tobytes()

    def unpack(self, packed: bytes, lanes: bytes, count: int) -> np.ndarray:
        """Decode a block by table: all lanes advance together, each from its checkpoint."""
        raw = np.concatenate([np.frombuffer(packed, np.uint8), np.zeros(8, np.uint8)]).astype(np.int64)
        windows = (raw[:-4] << 32) | (raw[1:-3] << 24) | (raw[2:-2] << 16) | (raw[3:-1] << 8) | raw[4:]
        size = np.frombuffer(lanes, "<u2").astype(np.int64)
        at = np.cumsum(size) - size
        out = np.zeros((len(size), LANE), np.int64)
        mask = (1 << self.bits) - 1
        for step in range(LANE):
            live = len(size) if step < (count - 1) % LANE + 1 else len(size) - 1
            place = at[:live]
            symbol = self._table[(windows[place >> 3] >> (40 - self.bits - (place & 7))) & mask]
            out[:live, step] = symbol
            at[:live] += self.lengths[symbol]
        return self.ids[out.reshape(-1)[:count]]
