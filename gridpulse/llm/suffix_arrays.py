"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

A suffix is small if it precedes the one after it, else large. The leftmost of each run
of small suffixes are sorted first; one sweep over the buckets of first symbols then
puts all large suffixes in order, and one back puts the small ones. All suffixes of a
bucket that are known take part at once, so a sweep takes a step for each bucket and
each length of a run of equal symbols, not for each suffix.
"""

from __future__ import annotations

import numpy as np

#: Larger alphabets are written with two symbols each.
ALPHABET = 1024
#: So few names are ranked by doubling: sweeps over them would cost more in steps than in suffixes.
FEW = 1 << 20


def _sweep(kinds: np.ndarray, leftmost: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order.

    kinds is twice a suffix's first symbol, and one more if it is small. edges holds
    the begin of each symbol's bucket and the end of the last.
    """
    order = np.empty(len(kinds), np.int32)
    head, tail = edges[:-1].copy(), edges[1:].copy()

    def place(suffixes: np.ndarray, small: int) -> None:
        before = suffixes[suffixes > 0] - 1
        kind = kinds[before]
        own = (kind & 1) == small
        before, symbol = before[own], kind[own] >> 1
        by = np.argsort(symbol, kind="stable")
        before, symbol = before[by], symbol[by]
        first = np.flatnonzero(np.diff(symbol, prepend=-1))
        size = np.diff(first, append=len(symbol))
        nth = np.arange(len(symbol)) - np.repeat(first, size)
        at = symbol[first]
        if small:
            order[np.repeat(tail[at] - 1, size) - nth] = before
            tail[at] -= size
        else:
            order[np.repeat(head[at], size) + nth] = before
            head[at] += size

    symbols = np.flatnonzero(np.diff(edges))
    starts = np.searchsorted(kinds[leftmost] >> 1, np.arange(len(edges)))
    place(np.array([len(kinds)]), 0)
    for symbol in symbols:
        done = edges[symbol]
        while done < head[symbol]:
            done, known = head[symbol], order[done : head[symbol]]
            place(known, 0)
        if starts[symbol] < starts[symbol + 1]:
            place(leftmost[starts[symbol] : starts[symbol + 1]], 0)
    for symbol in symbols[::-1]:
        done = edges[symbol + 1]
        while done > tail[symbol]:
            done, known = tail[symbol], order[tail[symbol] : done]
            place(known[::-1], 1)
        if edges[symbol] < head[symbol]:
            place(order[edges[symbol] : head[symbol]][::-1], 1)
    return order


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Number the substrings from each leftmost small suffix to the next; equal ones alike."""
    length = np.diff(leftmost, append=len(text) - 1)[index]
    a, b = ordered[:-1], ordered[1:]
    same = length[:-1] == length[1:]
    same[(a == leftmost[-1]) | (b == leftmost[-1])] = False  # only the last one reaches the end
    left = np.flatnonzero(same)
    step = 0
    while len(left):
        differs = text[a[left] + step] != text[b[left] + step]
        same[left[differs]] = False
        step += 1
        left = left[~differs & (length[left] >= step)]
    names = np.empty(len(index), np.int64)
    names[index] = np.concatenate([[0], np.cumsum(~same)])
    return names


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of all suffixes, from pairs of ranks that cover twice the length each time."""
    rank, reach = names + 1, 1
    while True:
        behind = np.zeros(len(rank), np.int64)
        behind[:-reach] = rank[reach:]
        key = rank * (len(rank) + 1) + behind
        index = np.argsort(key)
        rank = np.empty(len(key), np.int64)
        rank[index] = np.cumsum(np.diff(key[index], prepend=-1) != 0)
        if rank[index[-1]] == len(rank):
            return index
        reach *= 2


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Starts of all suffixes in order; an end comes before any symbol. symbols: size of the alphabet."""
    size = len(text)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    step = np.flatnonzero(text[1:] != text[:-1])
    small = np.zeros(size, bool)
    small[: step[-1] + 1 if len(step) else 0] = np.repeat(text[step + 1] > text[step], np.diff(step, prepend=-1))
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    kinds = text.astype(np.uint16) * 2 + small
    edges = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
    if len(leftmost) > 1:
        ordered = _sweep(kinds, leftmost[np.argsort(text[leftmost], kind="stable")], edges)
        first = np.zeros(size, bool)
        first[leftmost] = True
        ordered = ordered[first[ordered]]
        number = np.cumsum(first, dtype=np.int32) - 1
        index = number[ordered]
        names = _names(text, leftmost, ordered, index)
        count = int(names.max()) + 1
        if count < len(leftmost):
            if len(names) <= FEW:
                index = _by_doubling(names)
            elif count <= ALPHABET:
                index = suffix_array(names.astype(np.uint16), count)
            else:  # two digits for each name keep the order and the number of buckets small
                base = int(np.ceil(np.sqrt(count)))
                index = suffix_array(np.stack(np.divmod(names, base), axis=1).ravel().astype(np.uint16), base)
                index = index[index % 2 == 0] // 2
        leftmost = leftmost[index]
    return _sweep(kinds, leftmost, edges)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of a text of bytes the one before it in order, or -1, and their common length.

    Where the same byte stands before both, the length is one less than that of the
    suffix one byte earlier; only the others are compared, eight bytes at a time.
    """
    size = len(text)
    before = np.empty(size, np.int32)
    before[order[1:]] = order[:-1]
    before[order[:1]] = -1
    place = np.arange(size, dtype=np.int32)
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (text[before[1:] - 1] == text[:-1])
    own = np.flatnonzero(~follows)
    other = before[own]
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (size + 8,), (1,)).copy()
    common = np.zeros(len(own), np.int32)
    left = np.flatnonzero(other >= 0)
    done = 0
    while len(left):
        a, b = own[left] + done, other[left] + done
        differ = eight[a] ^ eight[b]
        equal = np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3  # 8 if nothing differs
        room = size - np.maximum(a, b)
        common[left] += np.minimum(equal, room)
        left = left[(equal == 8) & (room > 8)]
        done += 8
    return before, np.repeat(common + own, np.diff(own, append=size)) - place
