"""Probabilistic automata, learned from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", ICGI 1994). The examples form a frequency prefix tree. Two states are merged if
their next-symbol distributions are indistinguishable under the Hoeffding bound at every depth.
In red-blue terminology, red states are final and blue states are the candidates for merging.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A transition table of (next state, log-probability) by state and symbol. Starts at state 0."""

    states: list[dict[str, tuple[int, float]]]

    @classmethod
    def learn(cls, examples: Iterable[str], alpha: float = 0.001) -> "Automaton":
        """Learn an automaton. ``alpha`` is the significance level of each compatibility test."""
        red_states = [_build_prefix_tree(examples)]
        tolerance = math.sqrt(math.log(2 / alpha) / 2)
        while frontier := _get_frontier_edges(red_states):
            # Take the most frequent edge first, so loops form before low-count branches are tested.
            parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
            state = parent.successors[symbol]
            compatible = [
                other
                for other in red_states
                if _are_compatible(other, state, tolerance)
            ]
            if compatible:
                parent.successors[symbol] = min(compatible, key=state.distance)
                _merge_states(state, parent.successors[symbol])
            else:
                red_states.append(state)
        state_ids = {state: state_id for state_id, state in enumerate(red_states)}
        return cls([state.transitions(state_ids) for state in red_states])

    def log_likelihood(self, symbols: str) -> float:
        """Return the log-probability of ``symbols``, given that the string is at least that long."""
        state, total = 0, 0.0
        for symbol in symbols:
            if symbol not in self.states[state]:
                return -math.inf
            state, log_probability = self.states[state][symbol]
            total += log_probability
        return total


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)

    def distance(self, other: "_State") -> float:
        """Return the largest difference in next-symbol probability, including the end symbol."""
        n, m = self.counts.total(), other.counts.total()
        symbols = self.counts.keys() | other.counts.keys()
        return max(
            abs(self.counts[symbol] / n - other.counts[symbol] / m)
            for symbol in symbols
        )

    def transitions(
        self, state_ids: dict["_State", int]
    ) -> dict[str, tuple[int, float]]:
        n_outgoing = self.counts.total() - self.counts[_END_SYMBOL]
        return {
            symbol: (state_ids[successor], math.log(self.counts[symbol] / n_outgoing))
            for symbol, successor in self.successors.items()
        }


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.successors:
                state.successors[symbol] = _State()
            state = state.successors[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _get_frontier_edges(red_states: list[_State]) -> list[tuple[_State, str]]:
    """Return the edges from red states to unprocessed states of the prefix tree."""
    red_set = set(red_states)
    return [
        (state, symbol)
        for state in red_states
        for symbol, successor in state.successors.items()
        if successor not in red_set
    ]


def _are_compatible(red_state: _State, blue_state: _State, tolerance: float) -> bool:
    pairs = [(red_state, blue_state)]
    while pairs:
        a, b = pairs.pop()
        bound = tolerance * (a.counts.total() ** -0.5 + b.counts.total() ** -0.5)
        if bound >= 1:
            continue
        if a.distance(b) > bound:
            return False
        pairs += [
            (a.successors[s], b.successors[s])
            for s in b.successors
            if s in a.successors
        ]
    return True


def _merge_states(blue_state: _State, red_state: _State) -> None:
    """Merge the subtree at ``blue_state`` into the matching states reachable from ``red_state``."""
    pairs = [(red_state, blue_state)]
    while pairs:
        a, b = pairs.pop()
        a.counts.update(b.counts)
        for symbol, successor in b.successors.items():
            if symbol in a.successors:
                pairs.append((a.successors[symbol], successor))
            else:
                a.successors[symbol] = successor
