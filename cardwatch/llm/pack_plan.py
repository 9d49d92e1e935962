"""How many pieces of each length go together into sequences of a fixed capacity.

The plan is made from the number of pieces per length, so its size and cost depend on the capacity
and not on the number of documents. Long pieces follow the linear grouping scheme: sorted by length,
they are cut into groups of equal cardinality and rounded up to the longest of their group. With so
few sizes, sequences are composed by subset sums, many alike at a time. Then the real lengths take
their places, and short pieces go where they fit best in the room that is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

GROUPS = 1024
SHORT = 8  # pieces of up to an eighth of the capacity are short


class Placement(NamedTuple):
    """A range of the pieces of one length and where it goes.

    Piece ``first + i`` goes to sequence ``sequence + i // each``, at ``offset + i % each * length``.
    """

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class Group:
    """Pieces of similar length, which count as long as the longest of them."""

    def __init__(self, lengths: list[list[int]]):
        self.lengths = lengths  # [length, number of pieces], longest first
        self.size = lengths[0][0]
        self.number = sum(n for _, n in lengths)

    def take(self, number: int) -> list[tuple[int, int]]:
        """Remove pieces, the longest first, as (length, number)."""
        taken, self.number = [], self.number - number
        while number:
            length, left = self.lengths[0]
            now = min(left, number)
            taken.append((length, now))
            number -= now
            if now == left:
                self.lengths.pop(0)
            else:
                self.lengths[0][1] -= now
        return taken


def plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Placements of all pieces; ``counts`` has the number of pieces per length from 1 to capacity."""
    placed: list[Placement] = []
    used = dict.fromkeys(counts, 0)
    rooms: list[tuple[int, int, int]] = []  # sorted (room left, first sequence, number of sequences)
    sequences = 0

    def put(length: int, each: int, number: int, sequence: int, offset: int) -> None:
        placed.append(Placement(length, used[length], each, sequence, offset))
        used[length] += each * number

    for number, lengths in _long_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            put(length, 1, number, sequences, offset)
            offset += length
        insort(rooms, (capacity - offset, sequences, number))
        sequences += number

    for length in sorted((n for n in counts if n <= capacity // SHORT), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, (length, -1, -1))
            if at == len(rooms):  # no room anywhere: as many new sequences as it takes
                number = -(-left // (capacity // length))
                rooms.append((capacity, sequences, number))
                sequences += number
            room, sequence, number = rooms.pop(at)
            each = room // length
            full = min(number, left // each)
            if full:
                put(length, each, full, sequence, capacity - room)
                insort(rooms, (room - each * length, sequence, full))
                left -= each * full
            if full < number and left:  # fewer than fill one more sequence
                put(length, left, 1, sequence + full, capacity - room)
                insort(rooms, (room - left * length, sequence + full, 1))
                full, left = full + 1, 0
            if full < number:
                insort(rooms, (room, sequence + full, number - full))
    return placed


def _long_sequences(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Numbers of sequences and the lengths of the long pieces in each of them."""
    groups = _equal_groups({n: c for n, c in counts.items() if n > capacity // SHORT})
    while groups:
        chosen = _fullest(groups, capacity)
        number = min(g.number // chosen.count(g) for g in chosen)
        taken = [g.take(number) for g in chosen]
        groups = [g for g in groups if g.number]
        while number:
            alike = min(places[0][1] for places in taken)
            yield alike, [places[0][0] for places in taken]
            number -= alike
            taken = [
                places[1:] if places[0][1] == alike else [(places[0][0], places[0][1] - alike), *places[1:]]
                for places in taken
            ]


def _equal_groups(counts: dict[int, int]) -> list[Group]:
    """Groups of equally many pieces, the longest first."""
    total = sum(counts.values())
    share = max(1, -(-total // GROUPS))
    groups, current, room = [], [], share
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            now = min(left, room)
            current.append([length, now])
            left, room = left - now, room - now
            if not room:
                groups.append(Group(current))
                current, room = [], share
    return [*groups, Group(current)] if current else groups


def _fullest(groups: list[Group], capacity: int) -> list[Group]:
    """The longest group and those that fill up a sequence with it as far as possible."""
    first, room = groups[0], capacity - groups[0].size
    within = (1 << (room + 1)) - 1
    sums, before = 1, []  # bit s: some choice of pieces is s long
    for group in groups:
        before.append(sums)
        for _ in range(min(group.number - (group is first), room // group.size)):
            more = (sums | sums << group.size) & within
            if more == sums:
                break
            sums = more
    chosen, length = [first], sums.bit_length() - 1
    for group, earlier in zip(reversed(groups), reversed(before)):
        while not earlier >> length & 1:
            chosen.append(group)
            length -= group.size
    return chosen
