"""Deep-shallow suffix sorting within a single task.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm"
(Algorithmica 2004).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


class _TrieNode(NamedTuple):
    """A trie node branching at `depth`. Children are nodes or index lists of equal suffixes."""

    depth: int
    children: dict


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(first), len(second))
    difference = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (difference.bit_length() + 7) // 8


def argsort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort `suffixes` lexicographically.

    Multikey quicksort orders them by their first `shallow_depth` bytes. Groups that are still tied
    are sorted with a blind trie, to avoid scanning long common prefixes chunk by chunk.
    """
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 1:
            order += group
        elif depth >= shallow_depth:
            order += _iter_leaves(_build_blind_trie(suffixes, group))
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys, strict=True):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order


def _build_blind_trie(
    suffixes: Sequence[bytes], group: Sequence[int]
) -> _TrieNode | list[int]:
    """Build a trie storing only branch points. Each insert compares against one other suffix."""
    sentinel = {b"": [group[0]]}
    for index in group[1:]:
        suffix, node = suffixes[index], sentinel[b""]
        while isinstance(node, _TrieNode):
            symbol = suffix[node.depth : node.depth + 1]
            node = node.children.get(symbol) or next(iter(node.children.values()))
        nearest = suffixes[node[0]]
        if nearest == suffix:
            node.append(index)
            continue

        depth = common_prefix_length(suffix, nearest)
        siblings, symbol = sentinel, b""
        while isinstance(node := siblings[symbol], _TrieNode) and node.depth < depth:
            siblings = node.children
            symbol = suffix[node.depth : node.depth + 1]
        if not isinstance(node, _TrieNode) or node.depth > depth:
            node = siblings[symbol] = _TrieNode(
                depth, {nearest[depth : depth + 1]: node}
            )
        node.children[suffix[depth : depth + 1]] = [index]
    return sentinel[b""]


def _iter_leaves(root: _TrieNode | list[int]) -> Iterator[int]:
    stack = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += (
                node.children[symbol] for symbol in sorted(node.children, reverse=True)
            )
        else:
            yield from node
