"""Compressing token ids by adaptive context mixing and range coding.

Ids are cut into blocks. Each block starts from fresh models, so it can be read alone. For every
id, the id that last followed the same two ids (order 2) and the one that last followed the same
single id (order 1) are candidates. Whether a candidate is right is predicted by three models: how
often order 2 and order 1 were right at their present confidence, and how frequent the candidate
is (order 0). Their odds are mixed by weights that learn from every outcome, and the result drives
the range coder. Ids that no candidate meets are coded in four steps of four bits by how often
such ids have come.

NumPy codes many blocks in lockstep, one id of each at a time. All numbers are whole, so that any
machine can read what another has written.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids of a block, which must be under 2**16.
BLOCK = 4096
#: Entries of each context table, and levels of confidence in an entry.
SLOTS, SURE = 4096, 8
#: Contexts of four bits: the 273 of the first twelve bits, and those that the last four share.
CONTEXTS = 273 + 509
#: Odds: ln(p / (1 - p)) in 256ths, for p in 4096ths, and back.
ONE = 4096
STRETCH = np.array([round(256 * float(np.log((p + 0.5) / (ONE - p - 0.5)))) for p in range(ONE)])
SQUASH = np.array([min(max(round(ONE / (1 + float(np.exp(-d / 256)))), 1), ONE - 1) for d in range(-2400, 2401)])
#: A weight of one.
UNIT = 1 << 16
#: What four bits of each value add to the running counts, and the one that every value has from the start.
ADD = np.array([[15 * (k > bits) for k in range(17)] for bits in range(16)], "u2")
ONES = np.arange(1, 17, dtype="u2")


class _Lanes:
    """The models of ``n`` blocks; coder and decoder take the same steps."""

    def __init__(self, n: int):
        self.row = np.arange(n)
        #: Orders 1 and 2: the id that followed each context, and the confidence in it.
        self.known, self.sure = np.zeros(2 * n * SLOTS, "u2"), np.zeros(2 * n * SLOTS, "i1")
        self.before, self.last = np.zeros(n, "i8"), np.zeros(n, "i8")
        #: Per candidate and order: how often it was right, by confidence and by whether the order names it.
        start = np.repeat([ONE * s // (s + 1) + 40 for s in range(SURE)], 2) * 14
        self.rates = np.tile(start, (2, 2, n))
        self.weights = np.full((2, 3, n), UNIT * 2 // 5)
        self.count = np.zeros(n * SLOTS, "u2")
        #: Order 0: running counts of each four bits, after the bits before them.
        self.bits = np.zeros((n * CONTEXTS, 17), "u2")
        self.table = np.array([[0], [n * SLOTS]])

    def look_up(self) -> None:
        """Find the entries of both contexts."""
        slots = np.array([self.last * 40503 >> 3, (self.before * 40503 + self.last * 30011 + 7) >> 4]) & (SLOTS - 1)
        self.at = slots + self.row * SLOTS + self.table
        self.guess, self.trust = self.known[self.at].astype("i8"), self.sure[self.at].astype("i8")

    def predict(self, turn: int, rows: np.ndarray, candidate: np.ndarray, done: int) -> np.ndarray:
        """Mixed probability, in 4096ths, that each candidate is right."""
        self.used = [rows * 2 * SURE + 2 * self.trust[o, rows] + (self.guess[o, rows] == candidate) for o in (0, 1)]
        seen = self.count[rows * SLOTS + (candidate & (SLOTS - 1))].astype("i8")
        self.odds = np.array([STRETCH[self.rates[turn, 0][self.used[0]] >> 4], STRETCH[self.rates[turn, 1][self.used[1]] >> 4],
                              STRETCH[(seen * 2 + 1) * (ONE - 1) // (2 * done + 2)]])
        mixed = (self.weights[turn][:, rows] * self.odds).sum(0) >> 16
        self.chance = SQUASH[np.clip(mixed, -2400, 2400) + 2400]
        return self.chance

    def learn(self, turn: int, rows: np.ndarray, hit: np.ndarray) -> None:
        """Move the rates and weights just used towards the outcome."""
        for rates, used in zip(self.rates[turn], self.used):
            old = rates[used]
            rates[used] = old + ((hit * (ONE * 16 - 16) - old) >> 4)
        self.weights[turn][:, rows] += self.odds * (hit * ONE - self.chance) >> 11

    def store(self, ids: np.ndarray) -> None:
        """Remember what followed; an entry gives way once its confidence is used up."""
        same = self.guess == ids
        new = np.where(same, np.minimum(self.trust + 1, SURE - 1), self.trust >> 1)
        taken = ~same & (new == 0)
        self.known[self.at] = np.where(taken, ids, self.guess)
        self.sure[self.at] = new + taken
        self.count[self.row * SLOTS + (ids & (SLOTS - 1))] += 1
        self.before, self.last = self.last, ids


class _Writer:
    """Range coder with a 48-bit range for each lane, giving out 16 bits at a time."""

    def __init__(self, n: int, ids: int):
        self.low, self.range = np.zeros(n, "u8"), np.full(n, 1 << 48, "u8")
        self.out, self.at, self.row = np.zeros((n, 3 * ids + 8), "u2"), np.ones(n, "i8"), np.arange(n)

    def code(self, rows: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray | int) -> None:
        """Narrow the ranges of some lanes to ``size`` parts of ``total`` from ``start`` on."""
        part = self.range[rows] // np.asarray(total, "u8")
        low, left = self.low[rows] + part * start.astype("u8"), part * size.astype("u8")
        over = rows[low >> np.uint64(48) > 0]
        self.low[rows], self.range[rows] = low & np.uint64((1 << 48) - 1), left
        at = self.at[over] - 1
        while len(over):
            self.out[over, at] += np.uint16(1)
            more = self.out[over, at] == 0
            over, at = over[more], at[more] - 1
        small = rows[left < (1 << 32)]
        if len(small):
            self._shift(small)

    def _shift(self, rows: np.ndarray) -> None:
        self.out[rows, self.at[rows]] = self.low[rows] >> np.uint64(32)
        self.at[rows] += 1
        self.low[rows] = (self.low[rows] & np.uint64((1 << 32) - 1)) << np.uint64(16)
        self.range[rows] <<= np.uint64(16)

    def finish(self) -> list[bytes]:
        for _ in range(3):
            self._shift(self.row)
        return [self.out[i, :n].astype("<u2").tobytes() for i, n in enumerate(self.at)]


class _Reader:
    def __init__(self, blocks: list[bytes]):
        n = max(len(b) for b in blocks) // 2 + 4
        self.data = np.zeros((len(blocks), n), "u8")
        for i, b in enumerate(blocks):
            self.data[i, :len(b) // 2] = np.frombuffer(b, "<u2")
        self.value = (self.data[:, 1] << np.uint64(32)) + (self.data[:, 2] << np.uint64(16)) + self.data[:, 3]
        self.value += self.data[:, 0] << np.uint64(48)
        self.range, self.at = np.full(len(blocks), 1 << 48, "u8"), np.full(len(blocks), 4)

    def place(self, rows: np.ndarray, total: np.ndarray | int) -> np.ndarray:
        """Where in ``total`` parts each lane's value lies."""
        part = self.range[rows] // np.asarray(total, "u8")
        return np.minimum(self.value[rows] // part, np.asarray(total, "u8") - np.uint64(1)).astype("i8")

    def code(self, rows: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray | int) -> None:
        part = self.range[rows] // np.asarray(total, "u8")
        self.value[rows] -= part * start.astype("u8")
        self.range[rows] = left = part * size.astype("u8")
        small = rows[left < (1 << 32)]
        if len(small):
            self.value[small] = (self.value[small] << np.uint64(16)) + self.data[small, np.minimum(self.at[small], self.data.shape[1] - 1)]
            self.range[small] <<= np.uint64(16)
            self.at[small] += 1


def _run(n: int, length: int, coder: _Writer | _Reader, given: np.ndarray | None) -> np.ndarray:
    """Code ``given`` ids (blocks x length), or read them where there are none."""
    lanes, reads = _Lanes(n), given is None
    ids = np.zeros((n, length), "u2") if reads else given

    def meets(turn: int, rows: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        chance = lanes.predict(turn, rows, candidate, i)
        hit = coder.place(rows, ONE) < chance if reads else x[rows] == candidate
        coder.code(rows, np.where(hit, 0, chance), np.where(hit, chance, ONE - chance), ONE)
        lanes.learn(turn, rows, hit)
        x[rows[hit]] = candidate[hit]
        return rows[~hit]

    for i in range(length):
        x = ids[:, i].astype("i8")
        lanes.look_up()
        one, two = lanes.guess
        first = np.where(lanes.trust[1] > 0, two, one)
        rest = meets(0, lanes.row, first)
        other = one[rest] != first[rest]
        rest = np.concatenate([rest[~other], meets(1, rest[other], one[rest[other]])])
        if len(rest):
            found, begin, own = np.zeros(len(rest), "i8"), 0, np.arange(len(rest))
            for level in range(4):
                at = rest * CONTEXTS + begin + (found if level < 3 else found % (CONTEXTS - 273))
                upto = lanes.bits[at]
                total = upto[:, 16] + 16
                bits = ((upto[:, 1:] + ONES <= coder.place(rest, total).astype("u2")[:, None]).sum(1) if reads else x[rest] >> (12 - 4 * level) & 15)
                start = upto[own, bits] + bits
                coder.code(rest, start, upto[own, bits + 1] + bits + 1 - start, total)
                lanes.bits[at] = upto + ADD[bits]
                found, begin = found * 16 + bits, begin * 16 + 1
            x[rest] = found
        ids[:, i] = x
        lanes.store(x)
    return ids


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of equal length (blocks x ids, under 2**16), each with its checksum in front."""
    ids = np.ascontiguousarray(ids, "u2")
    coder = _Writer(*ids.shape)
    _run(*ids.shape, coder, ids)
    return [zlib.crc32(row.astype("<u2").tobytes()).to_bytes(4, "little") + b for row, b in zip(ids, coder.finish())]


def decode_blocks(blocks: list[bytes], length: int) -> np.ndarray:
    """The ids of blocks of ``length`` ids each; a block that fails its checksum raises."""
    ids = _run(len(blocks), length, _Reader([b[4:] for b in blocks]), None)
    for row, b in zip(ids, blocks):
        if zlib.crc32(row.astype("<u2").tobytes()).to_bytes(4, "little") != b[:4]:
            raise ValueError("a block of token ids fails its checksum")
    return ids
