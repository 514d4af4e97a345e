"""Context-tree weighting over the bytes of texts.

A byte is coded as eight binary decisions.  For each decision, contexts of no, one,
two and up to ``DEPTH`` earlier bytes of the text each have a Krichevsky-Trofimov
estimate; every node of the tree of contexts mixes its own estimate with those of
the longer contexts below it, by how well each would have coded the training texts.

A context and the byte after it are one number, the nearest byte of the context
first.  The tree below each pair of nearest bytes can then be handled on its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5
# The part of the tree that is handled apart from the rest: contexts of at least two bytes.
SUBTREE_DEPTH = 2

_BYTE = np.uint64(8)
_SEVEN = np.uint64(7)


def contexts(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte, the number of its context and itself.

    ``starts`` are the places where a text begins; before it, contexts hold zeros.
    """
    found = letters.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        earlier = np.zeros(len(letters), np.uint64)
        earlier[back:] = letters[:-back]
        for place in range(back):
            early = starts + place
            earlier[early[early < len(letters)]] = 0
        found |= earlier << np.uint64(8 * (DEPTH - back + 1))
    return found


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, to about ten digits."""
    shift = np.zeros_like(x)
    x = x.copy()
    for _ in range(8):
        low = x < 8
        shift[low] += np.log(x[low])
        x[low] += 1
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


class Level(NamedTuple):
    """The nodes for contexts of one length: how often a bit came, and how often it was 1.

    ``nodes`` is the context with the bits of the next byte so far; ``weighted`` the
    logarithm of the mixed probability of all bits seen there, ``own`` the share of
    the node's own estimate in the mix.
    """

    nodes: np.ndarray
    total: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    own: np.ndarray

    @property
    def estimate(self) -> np.ndarray:
        """The probability that the next bit is 1."""
        return (self.ones + 0.5) / (self.total + 1)


def weigh(nodes: np.ndarray, total: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Level:
    """A level from its counts and the sum of ``weighted`` over each node's longer contexts."""
    alone = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - np.log(np.pi) - log_gamma(total + 1.0)
    if below is None:
        return Level(nodes, total, ones, alone, np.ones(len(nodes)))
    mixed = np.logaddexp(alone, below) - np.log(2)
    return Level(nodes, total, ones, mixed, np.exp(alone - np.log(2) - mixed))


def _path(found: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node that decides ``bit`` (0 is the first) of the next byte, for contexts of ``depth`` bytes."""
    context = found >> np.uint64(8 * (DEPTH - depth + 1))
    prefix = (found & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return context << _BYTE | prefix


def parents(nodes: np.ndarray) -> np.ndarray:
    """The nodes one byte of context up, for nodes of one level."""
    return nodes >> np.uint64(16) << _BYTE | nodes & np.uint64(255)


def levels(found: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The levels from ``DEPTH`` up to ``SUBTREE_DEPTH`` for contexts with next byte and their counts."""
    made: list[Level] = []
    for depth in range(DEPTH, SUBTREE_DEPTH - 1, -1):
        nodes, where = np.unique(np.concatenate([_path(found, depth, b) for b in range(8)]), return_inverse=True)
        bits = np.concatenate([(found >> np.uint64(7 - b)) & np.uint64(1) for b in range(8)])
        times = np.tile(counts, 8)
        total = np.bincount(where, times, len(nodes))
        ones = np.bincount(where, times * bits, len(nodes))
        below = None
        if made:
            up = np.searchsorted(nodes, parents(made[-1].nodes))
            below = np.bincount(up, made[-1].weighted, len(nodes))
        made.append(weigh(nodes, total, ones, below))
    return made


class Top(NamedTuple):
    """What contexts of no and one byte add, by the nearest byte and the bits so far (65,536 of each).

    The chance of a 1 is ``fixed + rest * below``, with the chance ``below`` from
    longer contexts, or ``only`` where none of these was seen.
    """

    fixed: np.ndarray
    rest: np.ndarray
    only: np.ndarray


def top(nodes: np.ndarray, total: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Top:
    """The top of the tree from the counts of contexts of one byte and what lies below them."""
    near = weigh(nodes, total, ones, below)
    prefixes, where = np.unique(nodes & np.uint64(255), return_inverse=True)
    root = weigh(prefixes, *(np.bincount(where, x, len(prefixes)) for x in (total, ones, near.weighted)))
    fixed, rest, only = np.zeros(1 << 16), np.zeros(1 << 16), np.full(1 << 16, 0.5)
    for prefix, own, chance in zip(root.nodes.tolist(), root.own, root.estimate):
        only[prefix::256] = chance
    seen = near.total > 0
    at, own, chance = near.nodes[seen].astype(np.int64), root.own[where][seen], root.estimate[where][seen]
    fixed[at] = own * chance + (1 - own) * near.own[seen] * near.estimate[seen]
    rest[at] = (1 - own) * (1 - near.own[seen])
    only[at] = own * chance + (1 - own) * near.estimate[seen]
    return Top(fixed, rest, only)


def code_lengths(found: np.ndarray, made: list[Level], above: Top) -> np.ndarray:
    """Bits that coding the next byte after its context takes."""
    length = np.zeros(len(found))
    for bit in range(8):
        chance, seen = np.full(len(found), 0.5), np.zeros(len(found), bool)
        for depth, level in zip(range(DEPTH, SUBTREE_DEPTH - 1, -1), made):
            at = np.searchsorted(level.nodes, _path(found, depth, bit))
            own = np.where(seen, level.own[at], 1.0)
            here = level.total[at] > 0
            chance = np.where(here, own * level.estimate[at] + (1 - own) * chance, chance)
            seen |= here
        near = _path(found, 1, bit).astype(np.int64)
        chance = np.where(seen, above.fixed[near] + above.rest[near] * chance, above.only[near])
        one = (found >> np.uint64(7 - bit)) & np.uint64(1) == 1
        length -= np.log2(np.where(one, chance, 1 - chance))
    return length
