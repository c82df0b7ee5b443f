"""Adaptive arithmetic coding of token ids, many blocks at a time.

Each block starts from the same state, so that it can be read without the others.
For each id three predictions are mixed: the id that followed the last two ids
(order 2), the one that followed the last id (order 1), and how often each id
occurs in the file (order 0). A block is one number of a range coder. It first holds
the ids that only order 0 predicts, as their chances need no other id to be known,
then which prediction is right for each id, with chances that follow how well each
did lately.

All blocks of a file advance together, one id per step, as numpy vectors. Those that
leave most ids to order 0 come first, so that blocks with more to come are a slice.
"""

from __future__ import annotations

import numpy as np

BLOCK = 2048
TOTAL = 16  # log2 of the sum of all chances
SLOTS = 4096  # a power of two
#: A block's words: at most two chances of 16 bits per id, and the coder's end.
MOST_WORDS = 2 * BLOCK + 3
#: Blocks whose predictions are looked up at once when writing.
TOGETHER = 64
#: What the chances of orders 2 and 1 move towards, by outcome: pairs of 32-bit numbers.
TARGETS = (np.array([1, 0, 0, 1, 0, 0], np.int32) * np.int32((1 << TOTAL) - 1024)).view(np.int64)
#: How fast they do, by what they depend on.
SLOWNESS = np.array([[4], [5]], np.int32)
#: The 16-bit hash of a context, from its last id and the one before; its upper bits are the slot.
LAST, BEFORE, UNUSED = np.uint16(40503), np.uint16(30011), np.uint16(17 - SLOTS.bit_length())
#: A coder's range stays between these two; what leaves its lower end is a word of 16 bits and what it carries.
BOTTOM, TOP = np.uint64(1 << 32), np.uint64(1 << 48)
LOW16, LOW32 = np.uint64(16), np.uint64(32)


class Mixer:
    """How well orders 2 and 1 did lately in each of a number of blocks."""

    def __init__(self, blocks: int):
        self.row = np.arange(blocks)
        self.nines = np.stack([self.row, self.row + blocks]) * 9
        self.chances = np.full(blocks * 36, (1 << TOTAL) // 4, np.int32).view(np.int64)
        self.ends = np.zeros((4, blocks), np.uint64)  # where the chances of outcomes begin and end
        self.ends[3] = 1 << TOTAL

    def mix(self, lately: np.ndarray) -> None:
        """Set ``ends`` by the last two outcomes (first row), and by the last one and whether the orders agree."""
        self.at = self.nines + lately
        self.chance = self.chances.take(self.at).view(np.int32)
        mixed = self.chance[0] + self.chance[1]
        mixed >>= 1
        mixed += 64
        self.ends[1] = mixed[::2]
        np.add(mixed[::2], mixed[1::2], out=self.ends[2], casting="unsafe")

    def update(self, outcome: np.ndarray) -> None:
        """``outcome``: 0 if order 2 was right, 1 for order 1, 2 for neither."""
        step = TARGETS.take(outcome).view(np.int32) - self.chance
        step >>= SLOWNESS
        step += self.chance
        self.chances[self.at] = step.view(np.int64)


def id_chances(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur, and chances for them that add up to 2**16."""
    count = np.bincount(ids)
    found = np.flatnonzero(count)
    chance = 1 + count[found] * ((1 << TOTAL) - len(found)) // len(ids)
    chance[np.argmax(chance)] += (1 << TOTAL) - chance.sum()
    return found.astype(np.uint16), chance.astype(np.uint32)


def _id_ranges(found: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chance of each id begins, and its size."""
    size = np.zeros(1 << 16, np.uint64)
    size[found] = chance
    return np.cumsum(size) - size, size


def _more_to_come(rests: np.ndarray) -> list[int]:
    """How many blocks have a first, second, ... id left to order 0; ``rests`` falls."""
    return np.searchsorted(-rests, -np.arange(rests[0])).tolist()


class _Writer:
    def __init__(self, blocks: int):
        self.low, self.range = np.zeros(blocks, np.uint64), np.full(blocks, TOP - np.uint64(1))
        self.words = np.zeros(blocks * MOST_WORDS, np.uint32)
        self.first = np.arange(blocks) * MOST_WORDS
        self.next = self.first.copy()

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow the first blocks to these chances."""
        low, width = self.low[:len(start)], self.range[:len(start)]
        width >>= LOW16
        low += width * start
        width *= size
        at = np.flatnonzero(width < BOTTOM)
        self.word(at)
        width[at] = width.take(at) << LOW16

    def word(self, at: np.ndarray) -> None:
        low, place = self.low.take(at), self.next.take(at)
        self.words[place] = low >> LOW32
        self.next[at] = place + 1
        self.low[at] = (low & (BOTTOM - np.uint64(1))) << LOW16

    def finish(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of all blocks, and how many each has; ``order`` tells which blocks these are."""
        for _ in range(3):
            self.word(np.arange(len(order)))
        first, written = np.zeros((2, len(order)), np.int64)
        first[order], written[order] = self.first, self.next - self.first
        words = np.concatenate([self.words[a:a + n] for a, n in zip(first, written, strict=True)])
        over = np.flatnonzero(words >> LOW16.astype(np.uint32))
        while len(over):  # a block's first word carries nothing
            words[over] &= 0xFFFF
            over -= 1
            words[over] += 1
            over = over[words[over] > 0xFFFF]
        return words.astype(np.uint16), written


def _followed(ids: np.ndarray, context: np.ndarray) -> np.ndarray:
    """For each id of each row: the one that last stood in the same context, or 0."""
    keys = (context.astype(np.uint64) << np.uint64(27)) | (np.arange(BLOCK, dtype=np.uint64) << LOW16) | ids
    keys.sort(axis=1)
    before = np.where((keys[:, 1:] ^ keys[:, :-1]) >> np.uint64(27), 0, keys[:, :-1].astype(np.uint16))
    expected = np.zeros_like(ids)
    np.put_along_axis(expected, ((keys[:, 1:] >> LOW16) & np.uint64(BLOCK - 1)).astype(np.int64), before, axis=1)
    return expected


def _outcomes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which order is right for each id of each row, and whether both expect the same."""
    hashed = np.zeros((2, *ids.shape), np.uint16)
    np.multiply(ids[:, :-1], LAST, out=hashed[1, :, 1:])
    hashed[0] = hashed[1]
    hashed[0, :, 2:] += ids[:, :-2] * BEFORE
    second, first = (_followed(ids, h >> UNUSED) for h in hashed)
    wrong = second != ids
    return wrong.astype(np.uint8) + (wrong & (first != ids)), second == first


def encode(ids: np.ndarray, found: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(16-bit words of all blocks, number of words of each, number of ids that each leaves to order 0).

    The last block is filled with an id that occurs.
    """
    blocks = -(-len(ids) // BLOCK)
    grid = np.full((blocks, BLOCK), found[0], np.uint16)
    grid.reshape(-1)[:len(ids)] = ids
    outcomes, agree = (np.concatenate(x) for x in zip(
        *(_outcomes(grid[i:i + TOGETHER]) for i in range(0, blocks, TOGETHER)), strict=True))
    rests = np.count_nonzero(outcomes == 2, axis=1)
    order = np.argsort(-rests, kind="stable")
    outcomes, agree, sizes = outcomes[order], agree[order], rests[order]

    out, mixer = _Writer(blocks), Mixer(blocks)
    start, size = _id_ranges(found, chance)
    rest, first = grid[order][outcomes == 2], np.cumsum(sizes) - sizes
    for i, more in enumerate(_more_to_come(sizes)):
        now = rest.take(first[:more] + i)
        out.narrow(start.take(now), size.take(now))

    lately = np.zeros((BLOCK, 2, blocks), np.uint8)
    lately[1:] = 3 * outcomes.T[:-1, None]
    lately[2:, 0] += outcomes.T[:-2]
    lately[:, 1] += agree.T
    for outcome, last in zip(np.ascontiguousarray(outcomes.T), lately, strict=True):
        mixer.mix(last)
        at = outcome * np.int64(blocks) + mixer.row
        begin = mixer.ends.take(at)
        out.narrow(begin, mixer.ends.take(at + blocks) - begin)
        mixer.update(outcome)

    return *out.finish(order), rests


class _Reader:
    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.words, self.next = words, starts + 3
        self.range = np.full(len(starts), TOP - np.uint64(1))
        a, b, c = (words.take(starts + i).astype(np.uint64) for i in range(3))
        self.code = (((a << LOW16) | b) << LOW16) | c

    def fill(self, width: np.ndarray) -> None:
        """Read a word where the range of the first blocks, ``width``, is small."""
        at = np.flatnonzero(width < BOTTOM)
        place = self.next.take(at)
        self.code[at] = (self.code.take(at) << LOW16) | self.words.take(place)
        self.next[at] = place + 1
        width[at] = width.take(at) << LOW16


def decode(words: np.ndarray, sizes: np.ndarray, rests: np.ndarray, found: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The ids of all blocks, with those that fill the last one."""
    blocks, order = len(sizes), np.argsort(-rests, kind="stable")
    source, mixer = _Reader(words, (np.cumsum(sizes) - sizes)[order]), Mixer(blocks)
    start, size = _id_ranges(found, chance)
    holder, rests = np.repeat(found, chance), rests[order]
    candidates = np.zeros((3, blocks), np.uint16)  # what orders 2, 1 and 0 give
    next_rest = np.cumsum(rests) - rests
    rest = np.zeros(rests.sum() + 1, np.uint16)
    for i, more in enumerate(_more_to_come(rests)):
        code, width = source.code[:more], source.range[:more]
        width >>= LOW16
        now = holder.take((code // width).view(np.int64), mode="clip")
        rest[next_rest[:more] + i] = now
        code -= width * start.take(now)
        width *= size.take(now)
        source.fill(width)

    slots = slot = np.stack([mixer.row, mixer.row + blocks]) * SLOTS
    followed = np.zeros(2 * blocks * SLOTS, np.uint16)
    hashed, before = np.zeros((2, blocks), np.uint16), np.zeros(blocks, np.uint16)
    lately, last = np.zeros((2, blocks), np.int64), np.zeros(blocks, np.int64)
    steps = np.zeros((BLOCK, blocks), np.uint16)
    for now in steps:
        followed.take(slot, out=candidates[:2], mode="clip")
        rest.take(next_rest, out=candidates[2], mode="clip")
        lately[1] += candidates[0] == candidates[1]
        mixer.mix(lately)
        source.range >>= LOW16
        ends = mixer.ends * source.range
        outcome = (source.code >= ends[1]).astype(np.int64)
        outcome += source.code >= ends[2]
        at = outcome * blocks
        at += mixer.row
        begin = ends.take(at)
        source.code -= begin
        np.subtract(ends.take(at + blocks), begin, out=source.range)
        source.fill(source.range)
        candidates.take(at, out=now, mode="clip")
        next_rest += outcome >> 1
        mixer.update(outcome)
        for one in slot:
            followed[one] = now
        np.multiply(now, LAST, out=hashed[1])
        np.add(hashed[1], before, out=hashed[0])
        before = now * BEFORE
        slot = slots + (hashed >> UNUSED)
        np.multiply(outcome, 3, out=lately[1])
        np.add(lately[1], last, out=lately[0])
        last = outcome
    ids = np.zeros((blocks, BLOCK), np.uint16)
    ids[order] = steps.T
    return ids.reshape(-1)
