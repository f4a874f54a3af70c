"""Double-array tries over word codes, walked from many text positions at once.

A state is a place in two arrays: ``base`` tells where its children begin, ``check`` whose
child a place is. Words are numbered and enter digit by digit, so that no state has more
than 64 children and states can be packed tightly whatever the vocabulary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BITS = 6
_WIDE = 8  # a state with more children gets a run of places of its own


class Trie(NamedTuple):
    alphabet: np.ndarray  # codes of the words that occur, sorted
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray    # number of the phrase that ends in a state
    length: int           # words of every phrase


def _shifts(alphabet: int) -> range:
    """The digits of a word's number, highest first."""
    digits = max(1, -(-max(alphabet - 1, 1).bit_length() // _BITS))
    return range((digits - 1) * _BITS, -1, -_BITS)


def _bases(first: np.ndarray, count: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, int]:
    """Where the children of every node begin, so that no two share a place; and how many places there are.

    Nodes with many children come first. The others are put at random places, all of a size together,
    until they fit; a third of the places are filled at most, so a few tries are enough.
    """
    wide = np.flatnonzero(count > _WIDE)
    base = np.zeros(len(count), dtype=np.int64)
    base[wide] = 1 + (np.arange(len(wide)) << _BITS)
    size = 1 + (len(wide) << _BITS) + 3 * len(digit) + (2 << _BITS)
    used, owner = np.zeros(size, dtype=bool), np.zeros(size, dtype=np.int64)
    used[0] = True  # the root
    for node in wide:
        used[base[node] + digit[first[node]:first[node] + count[node]]] = True
    random = np.random.default_rng(1)
    for children in range(_WIDE, 0, -1):
        waiting = np.flatnonzero(count == children)
        while len(waiting):
            guess = random.integers(1, size - (1 << _BITS), len(waiting))
            places = guess[:, None] + digit[first[waiting][:, None] + np.arange(children)]
            free = ~used[places].any(axis=1)
            owner[places[free]] = waiting[free][:, None]
            fits = free & (owner[places] == waiting[:, None]).all(axis=1)
            used[places[fits]] = True
            base[waiting[fits]] = guess[fits]
            waiting = waiting[~fits]
    return base, size


def build(phrases: np.ndarray) -> Trie:
    """A trie of different phrases: a row each, holding the codes of its words."""
    alphabet, number = np.unique(phrases, return_inverse=True)
    digits = (number.reshape(phrases.shape)[:, :, None] >> np.array(_shifts(len(alphabet)))) & ((1 << _BITS) - 1)
    path = digits.reshape(len(phrases), -1)
    order = np.lexsort(path.T[::-1])
    path = path[order]

    # Number the nodes level by level; a phrase opens a new one where it leaves the phrase before it.
    node, fresh = np.zeros(len(path), dtype=np.int64), np.zeros(len(path), dtype=bool)
    fresh[:1] = True
    parents, digit, nodes = [], [], 1
    for column in path.T:
        fresh[1:] |= column[1:] != column[:-1]
        parents.append(node[fresh])
        digit.append(column[fresh])
        node = nodes + np.cumsum(fresh) - 1
        nodes += int(np.count_nonzero(fresh))
    parent, digit = np.concatenate(parents), np.concatenate(digit)
    count = np.bincount(parent, minlength=nodes)
    base, size = _bases(np.cumsum(count) - count, count, digit)

    state = np.concatenate([[0], base[parent] + digit])
    placed, check, phrase = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
    placed[state] = base
    check[state[1:]] = state[parent]
    phrase[state[node]] = order
    return Trie(alphabet, placed, check, phrase, phrases.shape[1])


def match(trie: Trie, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``starts`` at which a phrase of the trie stands in ``words`` (codes), and which phrase it is.

    The states of all positions advance together, digit by digit; positions drop out where no child follows.
    """
    number = np.minimum(np.searchsorted(trie.alphabet, words), len(trie.alphabet) - 1)
    known = trie.alphabet[number] == words
    state = np.zeros(len(starts), dtype=np.int64)
    for step in range(trie.length):
        goes_on = known[starts + step]
        starts, state = starts[goes_on], state[goes_on]
        for shift in _shifts(len(trie.alphabet)):
            child = trie.base[state] + ((number[starts + step] >> shift) & ((1 << _BITS) - 1))
            goes_on = trie.check[child] == state
            starts, state = starts[goes_on], child[goes_on]
    return starts, trie.phrase[state]
