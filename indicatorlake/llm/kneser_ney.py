"""Modified Kneser-Ney character model kept in sorted arrays of packed n-grams."""

from __future__ import annotations

import numpy as np

#: Characters are read as UTF-16 units, so four of any script fill one 64-bit number. Those beyond 65,535 take two units.
BITS = 16
ORDER = 4


def packed_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed 4-grams of all texts, one ending at each unit: ``(grams, starts, inside)``.

    Every text is led by three line breaks, so its first characters are
    predicted too. ``starts`` holds each text's first gram; grams that end in
    the next text's lead are not ``inside``.
    """
    lead = ("\n" * (ORDER - 1)).encode("utf-16-le")
    coded = [t.encode("utf-16-le", "surrogatepass") for t in texts]
    units = np.frombuffer(b"".join([x for t in coded for x in (lead, t)]), "<u2").astype(np.uint64)
    n = max(0, len(units) - ORDER + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(ORDER):
        grams <<= np.uint64(BITS)
        grams |= units[k : k + n]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 2
    starts = np.concatenate([[0], np.cumsum(lengths + ORDER - 1)[:-1]])
    inside = np.ones(n, bool)
    inside[(starts[1:, None] - np.arange(1, ORDER)).ravel()] = False
    return grams, starts, inside


def count_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams of all texts with their counts."""
    grams, _, inside = packed_grams(texts)
    return np.unique(grams[inside], return_counts=True)


def _last(grams: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` units of each gram."""
    return grams & np.uint64((1 << BITS * n) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number in sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off each count."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cuts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
    return cuts[np.minimum(counts, 3).astype(int)]


class CharModel:
    """Interpolated modified Kneser-Ney probabilities of packed 4-grams.

    For each length, the seen n-grams lie in one sorted array with their
    probabilities, and their contexts in another with the share that each
    hands to the shorter n-grams. All characters never seen count as one.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        seen = [(grams[order], counts[order])]
        for n in range(ORDER - 1, 0, -1):  # a shorter gram counts once for each character seen before it
            seen.append(np.unique(_last(seen[-1][0], n), return_counts=True))
        self.unseen = 1 / (len(seen[-1][0]) + 1)
        self.levels: list[tuple] = []
        for keys, often in reversed(seen):
            contexts, of = np.unique(keys >> np.uint64(BITS), return_inverse=True)
            cut, total = _discounts(often), np.bincount(of, often)
            handed = np.bincount(of, cut) / total
            shorter = self.probabilities(keys, len(self.levels))
            self.levels.append((keys, (often - cut) / total[of] + handed[of] * shorter, contexts, handed))

    def probabilities(self, grams: np.ndarray, n: int = ORDER) -> np.ndarray:
        """Probability of each gram's last unit after the ``n - 1`` units before it."""
        if n == 0:
            return np.full(len(grams), self.unseen)
        keys, values, contexts, handed = self.levels[n - 1]
        grams = _last(grams, n)
        at, known = _find(keys, grams)
        out = values[at]
        if not known.all():
            rest = grams[~known]
            at, continued = _find(contexts, rest >> np.uint64(BITS))
            out[~known] = np.where(continued, handed[at], 1) * self.probabilities(rest, n - 1)
        return out

    def bits_per_character(self, texts: list[str]) -> np.ndarray:
        """Mean surprise of each text; 0 for an empty one. Perplexity is 2 to this power."""
        if not texts:
            return np.zeros(0)
        grams, starts, inside = packed_grams(texts)
        if not len(grams):
            return np.zeros(len(texts))
        values = np.zeros(len(grams) + 1)
        values[:-1][inside] = np.log2(self.probabilities(grams[inside]))
        return -np.add.reduceat(values, starts) / np.maximum(1, np.fromiter(map(len, texts), np.int64, len(texts)))
