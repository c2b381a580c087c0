"""Sort all suffixes of a text by external induced sorting, with their common prefixes.

A suffix is *L-type* if it is larger than the next one and *S-type* if it is smaller.
Only the suffixes where S begins after L are sorted directly; two sweeps induce the
rest from them.  A sweep takes suffixes from a queue in sorted order and puts the
suffix that starts one place earlier back into it, under its own first symbol.  The
order of insertion is the right order within a symbol, so the queue is a priority
queue with a lane per symbol, handled in bulk; lanes that don't fit in memory wait on
disk.

The suffixes to begin with are sorted by the same means: a first induction sorts the
stretches between them, these get numbers, and the shorter text of numbers is sorted.

With each suffix travels the length of its common prefix with the one before it in its
lane: one more than the least among the suffixes that the two were induced from.
"""

from __future__ import annotations

import tempfile

import numpy as np

SYMBOLS = 256
#: A text is made of UTF-8 bytes plus 2 (those end at 0xF4), with 1 between parts.
SHIFT, BREAK = 2, 1


class Lanes:
    """Suffixes waiting under their first symbol: places and common prefixes."""

    def __init__(self, in_memory: int = 8_000_000):
        self.limit, self.held, self.disk = in_memory, 0, None
        self.lanes: list[list] = [[] for _ in range(SYMBOLS)]

    def put(self, symbol: int, places: np.ndarray, common: np.ndarray) -> None:
        self.lanes[symbol].append((places, common))
        self.held += len(places)
        if self.held > self.limit:
            self._to_disk()

    def _to_disk(self) -> None:
        self.disk = self.disk or tempfile.TemporaryFile()
        self.disk.seek(0, 2)
        for lane in self.lanes:
            for k, part in enumerate(lane):
                if len(part) == 2:
                    lane[k] = (self.disk.tell(), len(part[0]), None)
                    self.disk.write(part[0].astype(np.int64).tobytes() + part[1].astype(np.int16).tobytes())
        self.held = 0

    def take(self, symbol: int) -> tuple[np.ndarray, np.ndarray] | None:
        lane, self.lanes[symbol] = self.lanes[symbol], []
        parts = []
        for part in lane:
            if len(part) == 3:
                self.disk.seek(part[0])
                data = self.disk.read(10 * part[1])
                part = np.frombuffer(data, np.int64, part[1]), np.frombuffer(data, np.int16, part[1], 8 * part[1])
            else:
                self.held -= len(part[0])
            parts.append(part)
        return (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else None


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, cap: int) -> np.ndarray:
    """Length of the common prefix, up to ``cap``, of the suffixes at a and at b."""
    out, live, step = np.zeros(len(a), np.int64), np.arange(len(a)), 16
    padded = np.concatenate([text, np.zeros(step, text.dtype)])
    near = np.lib.stride_tricks.sliding_window_view(padded, step)
    while len(live):
        x, y = a[live] + out[live], b[live] + out[live]
        inside = np.maximum(x, y) < len(text)
        live, x, y = live[inside], x[inside], y[inside]
        differ = near[x] != near[y]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), step)
        out[live] += same
        live = live[(same == step) & (out[live] < cap)]
    return np.minimum(out, cap)


def _sweep(text, of_type, lanes, seeds, symbols, cap):
    """One induction sweep over the symbols in the given order.  ``of_type`` marks the
    suffixes it sorts, and ``seeds(symbol, last)`` gives those already sorted that come
    after them.  Returns the sorted suffixes of each symbol."""
    sorted_by = [[] for _ in range(SYMBOLS)]
    # For each lane, the least common prefix since the last suffix that went there.
    since = np.full(SYMBOLS, -1, np.int64)

    def induce(places, common):
        nonlocal since
        picked = np.flatnonzero((places > 0) & of_type[places - 1])
        lane = text[places[picked] - 1]
        by_lane = np.argsort(lane, kind="stable")
        picked, lane = picked[by_lane], lane[by_lane]
        least = common.min()
        if not len(picked):
            since = np.minimum(since, least)
            return
        first = np.ones(len(picked), bool)
        first[1:] = lane[1:] != lane[:-1]
        begin = np.where(first, 0, np.concatenate(([0], picked[:-1] + 1)))
        ends = np.append(common, cap)  # a range may end where the array does
        new = np.minimum.reduceat(ends, np.stack([begin, picked + 1], axis=1).ravel())[::2].astype(np.int64)
        new[first] = np.minimum(new[first], since[lane[first]])
        new = np.minimum(new + 1, cap).astype(np.int16)
        starts = np.flatnonzero(first)
        stops = np.append(starts[1:], len(picked))
        since = np.minimum(since, least)
        last = picked[stops - 1]
        since[lane[starts]] = np.minimum.reduceat(ends, np.stack([last + 1, np.full(len(last), len(common))], axis=1).ravel()[:-1])[::2] \
            if len(last) else since[lane[starts]]
        for a, b in zip(starts, stops):
            lanes.put(int(lane[a]), places[picked[a:b]] - 1, new[a:b])

    for symbol in symbols:
        last = None
        while (part := lanes.take(symbol)) is not None:
            sorted_by[symbol].append(part)
            induce(*part)
            last = part[0][-1]
        more = seeds(symbol, last)
        if more is not None:
            induce(*more)
    return [(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])) if parts else None
            for parts in sorted_by]


def _induce(text, is_s, starts, common, cap):
    """The sorted suffixes and common prefixes, from the sorted ``starts``."""
    first = text[starts]
    bounds = np.searchsorted(first, np.arange(SYMBOLS + 1))
    pair = lambda a, b: common_prefix(text, np.array([a]), np.array([b]), cap)[0]

    def sorted_starts(symbol, last):
        a, b = bounds[symbol], bounds[symbol + 1]
        if a == b:
            return None
        own = common[a:b].copy()
        own[0] = 0 if last is None else pair(last, starts[a])
        return starts[a:b], own

    larger = _sweep(text, ~is_s, Lanes(), sorted_starts, range(SYMBOLS), cap)

    def reversed_larger(symbol, last):
        if larger[symbol] is None:
            return None
        places, own = larger[symbol]
        back = np.append(0, own[:0:-1]).astype(np.int16)
        back[0] = 0 if last is None else pair(last, places[-1])
        return places[::-1], back

    lanes = Lanes()
    lanes.put(int(text[-1]), np.array([len(text) - 1]), np.zeros(1, np.int16))
    smaller = _sweep(text, is_s, lanes, reversed_larger, range(SYMBOLS - 1, -1, -1), cap)

    places, own = [], []
    for symbol in range(SYMBOLS):
        last = None
        if larger[symbol] is not None:
            places.append(larger[symbol][0])
            own.append(larger[symbol][1])
            last = places[-1][-1]
        if smaller[symbol] is not None:
            down, of_down = smaller[symbol]
            places.append(down[::-1])
            up = np.append(0, of_down[:0:-1]).astype(np.int16)
            up[0] = 0 if last is None else pair(last, down[-1])
            own.append(up)
    return np.concatenate(places), np.concatenate(own)


def sort_suffixes(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a text, at least by their first ``cap`` symbols.

    ``text`` holds symbols from 1 to 255 and a last 0.  Returns their places in order
    and, for each, how many symbols it has in common with the one before it, up to
    ``cap`` (0 for the first).
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.int16)
    # A suffix has the type of the next place where the symbol changes.
    change = np.flatnonzero(text[1:] != text[:-1])
    next_change = change[np.minimum(np.searchsorted(change, np.arange(n - 1)), len(change) - 1)]
    is_s = np.append(text[next_change] < text[next_change + 1], True)
    starts = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1

    # First induction: the starts in the order of their first symbol alone.
    rough = starts[np.argsort(text[starts], kind="stable")]
    one = np.ones(len(rough), np.int16)
    order, common = _induce(text, is_s, rough, one, cap)
    is_start = np.zeros(n, bool)
    is_start[starts] = True
    at = np.flatnonzero(is_start[order])
    stretch = order[at]
    ranges = np.stack([np.append(0, at[:-1] + 1), at + 1], axis=1).ravel()
    shared = np.minimum.reduceat(np.append(common, cap), ranges)[::2]
    ends = np.append(starts[1:], n - 1)
    length = ends[np.searchsorted(starts, stretch)] - stretch + 1
    known = np.ones(len(stretch), bool)  # the stretch differs from the one before it
    known[1:] = (length[1:] != length[:-1]) | (shared[1:] < np.minimum(length[1:], cap))
    number = np.empty(len(starts), np.int64)
    number[np.searchsorted(starts, stretch)] = np.cumsum(known)

    # The text of numbers: compare 2, 4, 8... stretches until all differ or are long enough.
    step = 1
    while number.max() < len(number) and (step == 1 or (np.minimum(
            np.append(starts, np.full(step, n + cap))[step:] - starts, cap) < cap).any()):
        ahead = np.zeros(len(number), np.int64)
        ahead[:-step or None] = number[step:] if step < len(number) else 0
        number = np.unique(number * (len(number) + 1) + ahead, return_inverse=True)[1] + 1
        step *= 2
    sorted_starts = starts[np.argsort(number, kind="stable")]
    common = np.append(0, common_prefix(text, sorted_starts[:-1], sorted_starts[1:], cap)).astype(np.int16)
    return _induce(text, is_s, sorted_starts, common, cap)
