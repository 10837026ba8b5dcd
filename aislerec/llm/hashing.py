"""Vectorised word, shingle and byte-window hashes over Arrow text columns.

Texts are handled as UTF-8 bytes, many at once.  A hash of any byte range
comes from running sums of ``code(byte) * BASE**position``, so a window costs
the same however long it is.  One sum is taken modulo 2**64.  Texts of two
letters exist that agree in it whatever the base is, so a second one is taken
modulo a prime.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
PRIME = (1 << 31) - 1
PRIME_BASE = 0x2545F491 % PRIME
_powers = {way: np.ones(1, np.uint64) for way in ("up", "down", "up_prime", "down_prime")}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
_CODE_PRIME = (_CODE >> np.uint64(20)) % np.uint64(PRIME)

#: ASCII capitals to small letters; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at anything but ASCII letters, digits and non-ASCII text.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: Bytes of words that end at ASCII white space only.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def _power(n: int, way: str) -> np.ndarray:
    if len(_powers[way]) < n:
        step = BASE if way == "up" else pow(BASE, -1, 1 << 64)
        table = np.full(n, step, np.uint64)
        table[0] = 1
        _powers[way] = np.cumprod(table, dtype=np.uint64)
    return _powers[way][:n]


def _prime_power(n: int, way: str) -> np.ndarray:
    """Like ``_power`` modulo ``PRIME``; each step doubles the table."""
    step = PRIME_BASE if way == "up_prime" else pow(PRIME_BASE, -1, PRIME)
    while len(_powers[way]) < n:
        table = _powers[way]
        _powers[way] = np.concatenate([table, table * np.uint64(pow(step, len(table), PRIME)) % np.uint64(PRIME)])
    return _powers[way][:n]


class RangeHash:
    """Hashes of byte ranges of one buffer, comparable between buffers."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums, self.prime_sums = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
        np.cumsum(_CODE[data] * _power(n, "up"), out=self.sums[1:])
        np.cumsum(_CODE_PRIME[data] * _prime_power(n, "up_prime") % np.uint64(PRIME), out=self.prime_sums[1:])
        self.down, self.prime_down = _power(n + 1, "down"), _prime_power(n + 1, "down_prime")

    def _of(self, total, down, prime_total, prime_down) -> np.ndarray:
        prime = prime_total % np.uint64(PRIME) * prime_down % np.uint64(PRIME)
        return mix(total * down + prime * np.uint64(BASE))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._of(self.sums[end] - self.sums[start], self.down[start],
                        self.prime_sums[end] - self.prime_sums[start], self.prime_down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every window of ``width`` bytes, by start."""
        n = len(self.sums) - width
        return self._of(self.sums[width:] - self.sums[:n], self.down[:n],
                        self.prime_sums[width:] - self.prime_sums[:n], self.prime_down[:n])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts; nulls are empty.

    A run holds at most ``limit`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Words:
    """The words of a run of texts: hashes, byte ranges and text numbers."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray):
        self.data = LOWER[data]
        self.n_texts = len(offsets) - 1
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = kind[self.data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (first | ~before))
        self.end = np.flatnonzero(before & (first | ~inside))
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        self.count = np.bincount(self.text, minlength=self.n_texts)
        self.first = np.concatenate([[0], np.cumsum(self.count)])
        self.hash = RangeHash(self.data)(self.start, self.end)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(word number, hash) of each run of ``k`` words within one text."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[k - 1:])
        return at, shingle_hash([self.hash[at + i] for i in range(k)])


def shingle_hash(words: list[np.ndarray]) -> np.ndarray:
    """One hash for a sequence of word hashes, in order."""
    total = np.full_like(words[0], len(words))
    for word in words:
        total = mix(total * np.uint64(BASE) + word)
    return total


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a Spark BIGINT."""
    return x.view(np.int64)
