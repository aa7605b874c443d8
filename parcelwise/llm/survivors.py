"""Online Viterbi decoding that emits transitions as soon as they are final.

The lowest-cost path to each state is its survivor path, and the survivors' backpointers form a reference-counted tree.
A branch is freed when its last survivor is pruned, and the prefix shared by all survivors is final (Šrámek, Brejová
and Vinař, "On-line Viterbi Algorithm", 2007). Memory therefore scales with the undecided suffix, not the full sequence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to `state`. Ties between equal-cost paths are broken by the lexicographic order of their labels."""

    label: str
    cost: int
    state: int
    output: str = ""


TransitionTable = Mapping[int, Sequence[Transition]]


@dataclass(slots=True, eq=False)
class _Node:
    parent: _Node | None
    move: Transition | None
    references: int = 1


class SurvivorPaths:
    """The lowest-cost paths from an initial state.

    Paths costing more than `margin` above the best are pruned, so it must be large enough that they cannot catch up.
    """

    def __init__(self, state: int, margin: float = math.inf):
        self._margin = margin
        self._root = _Node(None, None)
        self._paths = {state: (0, self._root)}

    def advance(self, transitions: TransitionTable) -> list[Transition]:
        """Advance one step using each state's outgoing `transitions`, and return the newly finalised transitions.

        If all transitions in a step lead to the same state, the entire path becomes final.
        """
        best = {}
        for state, (cost, node) in self._paths.items():
            for transition in transitions.get(state, ()):
                total, current = cost + transition.cost, best.get(transition.state)
                if (
                    current is None
                    or total < current[0]
                    or total == current[0]
                    and _precedes(node, transition, *current[1:])
                ):
                    best[transition.state] = total, node, transition
        max_cost = min([total for total, _, _ in best.values()]) + self._margin
        previous_paths, self._paths = self._paths, {}
        for state, (total, node, transition) in best.items():
            if total <= max_cost:
                node.references += 1
                self._paths[state] = total, _Node(node, transition)
        for _, node in previous_paths.values():
            node.references -= 1
            while not node.references:
                node = node.parent
                node.references -= 1
        return self._cut_trunk() if self._root.references == 1 else []

    def ranked(self) -> list[tuple[int, int]]:
        """Return the state and cost of each survivor path, sorted by label sequence."""
        labels = {
            state: [step.move.label for step in self._suffix(node)]
            for state, (_, node) in self._paths.items()
        }
        return [
            (state, self._paths[state][0]) for state in sorted(labels, key=labels.get)
        ]

    def _cut_trunk(self) -> list[Transition]:
        finalised = []
        for node in self._suffix(next(iter(self._paths.values()))[1]):
            if self._root.references > 1:
                break
            finalised.append(node.move)
            self._root, node.parent = node, None
        return finalised

    def _suffix(self, node: _Node) -> list[_Node]:
        nodes = []
        while node is not self._root:
            nodes.append(node)
            node = node.parent
        return nodes[::-1]


def _precedes(
    node: _Node, transition: Transition, other: _Node, other_transition: Transition
) -> bool:
    """Compare two equal-length paths by their labels at the point where they diverge, however far back that is."""
    while node is not other:
        node, transition, other, other_transition = (
            node.parent,
            node.move,
            other.parent,
            other.move,
        )
    return transition.label < other_transition.label
