"""Online Viterbi decoding that emits each label as soon as no later input can change it.

Each state has one survivor path: its lowest-cost path so far. Survivors share a reference-counted tree of
backpointers. A node is freed when its count reaches zero, and the prefix common to all survivors is emitted.
Memory use therefore scales with the unresolved suffixes rather than the input length.
"""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition with its output label, target state and cost."""

    label: object
    target: int
    cost: int


class _Node:
    __slots__ = ("label", "parent", "children", "references")

    def __init__(self, label: object, parent: "_Node | None"):
        self.label = label
        self.parent = parent
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1


class SurvivorPaths:
    """Track the lowest-cost paths from an initial state, breaking ties lexicographically by transition order.

    Tie-breaking considers the full unresolved suffixes, however early they diverge. This needs no traversal:
    survivors are stored in suffix order, and extending them in sequence preserves that order.

    ``slack`` is an upper bound on the difference in future cost between any two states. A survivor that trails the best
    by more than this can never be optimal, and is pruned so that it does not keep the others from coalescing.
    """

    def __init__(self, initial_state: int, slack: float = math.inf):
        self._root, self._slack = _Node(None, None), slack
        self._paths = {initial_state: (0, self._root)}
        self.n_nodes = 1

    def costs(self) -> dict[int, int]:
        """Return the cost of each state's survivor path, in tie-breaking order."""
        return {state: cost for state, (cost, _) in self._paths.items()}

    def advance(self, transitions: Mapping[int, Iterable[Transition]]) -> list:
        """Advance one step, given each state's transitions in priority order, and return the newly finalized labels."""
        best = {}
        for state, (cost, node) in self._paths.items():
            for label, target, step_cost in transitions[state]:
                if target not in best or cost + step_cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = cost + step_cost, label, node
        max_cost = min(cost for cost, _, _ in best.values()) + self._slack
        previous_paths = self._paths.values()
        self._paths = {
            state: (cost, _Node(*node_args))
            for state, (cost, *node_args) in best.items()
            if cost <= max_cost
        }
        self.n_nodes += len(self._paths)
        for _, node in previous_paths:
            self._release(node)
        return self._settled()

    def finish(self, final_state: int) -> list:
        """Finish decoding in ``final_state`` and return the remaining labels of its survivor path."""
        for state in self._paths.keys() - {final_state}:
            self._release(self._paths.pop(state)[1])
        return self._settled()

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.n_nodes -= 1

    def _settled(self) -> list:
        labels = []
        while self._root.references == 1 and self._root.children:
            (self._root,) = self._root.children
            self._root.parent = None
            labels.append(self._root.label)
        self.n_nodes -= len(labels)
        return labels
