"""A minimal perfect hash over a fixed set of byte strings.

Hash and displace: keys are thrown into buckets; starting with the fullest bucket, a
displacement is searched that sends the bucket's keys to free slots. ``n`` keys fill
exactly ``n`` slots, so a lookup is one hash, one displacement and one comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from xxhash import xxh3_128_intdigest

_LOW = (1 << 64) - 1
_KEYS_PER_BUCKET = 3


class PerfectHash:
    def __init__(self, keys: Sequence[bytes]):
        """``keys`` must be distinct. ``slots[i]`` is the position in ``keys`` held by slot ``i``."""
        n = self.size = len(keys)
        self.displacements = [0] * (n // _KEYS_PER_BUCKET + 1)
        self.slots = [-1] * n
        buckets: list[list[tuple[int, int, int]]] = [[] for _ in self.displacements]
        for position, key in enumerate(keys):
            digest = xxh3_128_intdigest(key)
            high, low = digest >> 64, digest & _LOW
            buckets[high % len(buckets)].append((high, low, position))
        free = iter(())
        for b in sorted(range(len(buckets)), key=lambda i: -len(buckets[i])):
            members = buckets[b]
            if len(members) > 1:
                self._place(b, members)
            elif members:
                # A bucket of one takes any free slot; the slot is stored as a negative number.
                slot = next(free, None)
                if slot is None:
                    free = iter([i for i, held in enumerate(self.slots) if held < 0])
                    slot = next(free)
                self.displacements[b] = -1 - slot
                self.slots[slot] = members[0][2]

    def _place(self, bucket: int, members: list[tuple[int, int, int]]) -> None:
        step = 1
        while True:
            wanted = {self._slot(high, low, step) for high, low, _ in members}
            if len(wanted) == len(members) and all(self.slots[s] < 0 for s in wanted):
                break
            step += 1
        self.displacements[bucket] = step
        for high, low, position in members:
            self.slots[self._slot(high, low, step)] = position

    def _slot(self, high: int, low: int, step: int) -> int:
        return ((low + step * high & _LOW) * self.size) >> 64

    def candidate(self, key: bytes) -> int:
        """The position of the only key that can equal ``key`` (the caller compares them)."""
        digest = xxh3_128_intdigest(key)
        high = digest >> 64
        step = self.displacements[high % len(self.displacements)]
        if step < 0:
            return self.slots[-1 - step]
        return self.slots[self._slot(high, digest & _LOW, step)]
