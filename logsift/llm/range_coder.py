"""Adaptive range coding of token ids, many lanes of a block at a time.

A block is cut into equally long lanes that are coded side by side, one id of each per
step, with a model that all lanes of the block share and that starts empty in every block.
The model predicts an id from the two ids before it in three ways:

* order 2 and order 1 remember which id last followed the same two ids or the same one id,
  and how often that guess has held since;
* order 0 counts how often each id has occurred.

The evidence of the three orders about the best guess selects an adaptive probability that
the guess is right, so how much each order counts is learned from the block itself. A range
coder first codes whether the guess is right and, if not, the id by its order-0 frequency.
The arithmetic is in integers only: any machine decodes what another has encoded.
"""

from __future__ import annotations

import numpy as np

LANE_IDS = 512
MAX_LANES = 4096
GUESS_BITS = 16
CONTEXT_BITS = 18
SEEN = 16
STATES = 8 * 8 * 2 * 32
RENEW_EVERY = 64
ADAPT_EVERY = 8
LONGEST_HELD = 7
WORD = np.uint64(32)
WORD_MASK = np.uint64(0xFFFFFFFF)
LEAST_RANGE = np.uint64(1 << 31)
TOP = np.uint64(63)
BELOW_TOP = np.uint64((1 << 63) - 1)
KEPT_LOW = np.uint64(31)


class Model:
    """Predictions shared by the lanes of one block; encoder and decoder keep it in step."""

    def __init__(self, alphabet: int, lanes: int) -> None:
        self.counts = np.ones(alphabet, dtype=np.int64)
        self.coded: list[np.ndarray] = []
        self.steps = 0
        self._renew()
        self.after_one = np.zeros(1 << CONTEXT_BITS, dtype=np.int32)
        self.after_two = np.zeros(1 << CONTEXT_BITS, dtype=np.int32)
        self.held_one = np.zeros(1 << CONTEXT_BITS, dtype=np.int8)
        self.held_two = np.zeros(1 << CONTEXT_BITS, dtype=np.int8)
        self.evidence = 64 * np.arange(64).reshape(8, 8)
        self.right = np.ones(STATES, dtype=np.int64)
        self.tried = np.full(STATES, 3, dtype=np.int64)
        self.chance = self._chances()
        self.guessed: list[np.ndarray] = []
        self.held: list[np.ndarray] = []
        self.last = np.zeros(lanes, dtype=np.int64)
        self.before_last = np.zeros(lanes, dtype=np.int64)

    def _renew(self) -> None:
        """Fold the ids coded since the last time into the order-0 frequencies."""
        if self.coded:
            self.counts += SEEN * np.bincount(np.concatenate(self.coded), minlength=len(self.counts))
            self.coded = []
        ends = np.cumsum(self.counts)
        self.starts = (ends - self.counts).astype(np.uint64)
        self.ends = ends.astype(np.uint64)
        self.total = self.ends[-1]
        self.level = np.frexp(self.counts.astype(np.float64))[1].astype(np.int16)

    def _adapt(self) -> None:
        """Take in how often the guesses since the last time were right."""
        self.tried += np.bincount(np.concatenate(self.guessed), minlength=STATES)
        self.right += np.bincount(np.concatenate(self.held), minlength=STATES)
        self.guessed, self.held = [], []
        self.chance = self._chances()

    def _chances(self) -> np.ndarray:
        """Probability of each state, in units of 2**-16, that the guess is right."""
        return np.clip((self.right << GUESS_BITS) // self.tried, 32, (1 << GUESS_BITS) - 32).astype(np.uint64)

    def size(self, ids: np.ndarray) -> np.ndarray:
        """Order-0 frequency of ``ids`` when the frequencies were last renewed."""
        return self.ends.take(ids) - self.starts.take(ids)

    def guess(self) -> tuple[np.ndarray, np.ndarray]:
        """The best guess of each lane's next id, and its probability in units of 2**-16."""
        mask = (1 << CONTEXT_BITS) - 1
        self.one = self.last & mask
        self.two = (self.last * 40_503 + self.before_last * 30_011 + 1) & mask
        held_one, held_two = self.held_one.take(self.one), self.held_two.take(self.two)
        from_one, from_two = self.after_one.take(self.one), self.after_two.take(self.two)
        self.found = (from_one, held_one), (from_two, held_two)
        guess = np.where(held_two > 0, from_two, from_one)
        self.state = self.evidence.take(8 * held_two + held_one) + 32 * (guess == from_one) + self.level.take(guess)
        return guess, self.chance.take(self.state)

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Take in the ids that followed."""
        self.guessed.append(self.state)
        self.held.append(self.state[hit])
        tables = (self.one, self.after_one, self.held_one), (self.two, self.after_two, self.held_two)
        for (context, after, held), (followed, times) in zip(tables, self.found):
            held[context] = np.where(followed == ids, np.minimum(times + 1, LONGEST_HELD), 1)
            after[context] = ids
        self.before_last, self.last = self.last, ids
        self.coded.append(ids)
        self.steps += 1
        early = self.steps & (self.steps - 1) == 0
        if early or self.steps % ADAPT_EVERY == 0:
            self._adapt()
        if early or self.steps % RENEW_EVERY == 0:
            self._renew()


def _shape(n: int) -> tuple[int, int]:
    """Lanes and steps of a block of ``n`` ids."""
    lanes = max(1, min(MAX_LANES, n // LANE_IDS))
    return lanes, -(-n // lanes)


class _Writer:
    def __init__(self, lanes: int, steps: int) -> None:
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.range = np.full(lanes, BELOW_TOP, dtype=np.uint64)
        self.words = np.zeros((2 * steps + 4, lanes), dtype=np.uint64)  # lanes advance about equally: a step writes few rows
        self.used = np.ones(lanes, dtype=np.int64)  # word 0 takes a carry out of the first

    def put(self, lanes: np.ndarray | slice, low: np.ndarray, size: np.ndarray) -> None:
        """Narrow the range of ``lanes`` to ``size`` from ``low`` on."""
        self.low[lanes] += low
        self.range[lanes] = size
        over = np.flatnonzero(self.low >> TOP)
        if len(over):
            self.words[self.used[over] - 1, over] += np.uint64(1)
            self.low[over] &= BELOW_TOP
        self.shift(np.flatnonzero(self.range < LEAST_RANGE))

    def shift(self, lanes: np.ndarray) -> None:
        low = self.low[lanes]
        self.words[self.used[lanes], lanes] = low >> KEPT_LOW
        self.used[lanes] += 1
        self.low[lanes] = (low << WORD) & BELOW_TOP
        self.range[lanes] <<= WORD

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """The words of all lanes in a row, and how many each lane has."""
        every = np.arange(len(self.low))
        self.shift(every)
        self.shift(every)
        longest = int(self.used.max())
        for k in range(longest - 1, 0, -1):
            self.words[k - 1] += self.words[k] >> WORD
        kept = np.arange(longest) < self.used[:, None]
        kept[:, 0] = False
        return (self.words[:longest] & WORD_MASK).astype("<u4").T[kept], (self.used - 1).astype("<u4")


def encode(ids: np.ndarray) -> bytes:
    """Code one block of ids; ``decode`` with the same length gives them back."""
    if not len(ids):
        return b""
    alphabet = int(ids.max()) + 1
    lanes, steps = _shape(len(ids))
    rows = np.zeros(lanes * steps, dtype=np.int64)
    rows[:len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model, out = Model(alphabet, lanes), _Writer(lanes, steps)
    for row in rows:
        guess, chance = model.guess()
        hit = guess == row
        bound = (out.range >> np.uint64(GUESS_BITS)) * chance
        out.put(slice(None), np.where(hit, np.uint64(0), bound), np.where(hit, bound, out.range - bound))
        missed = np.flatnonzero(~hit)
        if len(missed):
            unit, symbol = out.range[missed] // model.total, row[missed]
            out.put(missed, unit * model.starts.take(symbol), unit * model.size(symbol))
        model.learn(row, hit)
    words, used = out.finish()
    return np.array([alphabet], dtype="<u4").tobytes() + used.tobytes() + words.tobytes()


def decode(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a coded block."""
    if not n:
        return np.zeros(0, dtype=np.uint32)
    lanes, steps = _shape(n)
    header = np.frombuffer(data, dtype="<u4", count=1 + lanes)
    words = np.concatenate([np.frombuffer(data, dtype="<u4", offset=4 * (1 + lanes)), np.zeros(2, dtype="<u4")]).astype(np.uint64)
    at = np.cumsum(header[1:], dtype=np.int64) - header[1:]
    value = (words[at] << KEPT_LOW) | (words[at + 1] >> np.uint64(1))
    rest = words[at + 1] & np.uint64(1)
    at += 2
    model = Model(int(header[0]), lanes)
    size = np.full(lanes, BELOW_TOP, dtype=np.uint64)
    rows = np.empty((steps, lanes), dtype=np.uint32)

    def refill() -> None:
        short = np.flatnonzero(size < LEAST_RANGE)
        word = words[np.minimum(at[short], len(words) - 1)]
        value[short] = (value[short] << WORD) | (rest[short] << KEPT_LOW) | (word >> np.uint64(1))
        rest[short] = word & np.uint64(1)
        size[short] <<= WORD
        at[short] += 1

    for step in range(steps):
        guess, chance = model.guess()
        bound = (size >> np.uint64(GUESS_BITS)) * chance
        hit = value < bound
        value -= np.where(hit, np.uint64(0), bound)
        size = np.where(hit, bound, size - bound)
        refill()
        ids = guess.astype(np.int64)
        missed = np.flatnonzero(~hit)
        if len(missed):
            unit = size[missed] // model.total
            symbol = np.searchsorted(model.ends, value[missed] // unit, side="right")
            value[missed] -= unit * model.starts.take(symbol)
            size[missed] = unit * model.size(symbol)
            refill()
            ids[missed] = symbol
        rows[step] = ids
        model.learn(ids, hit)
    return rows.T.reshape(-1)[:n]
