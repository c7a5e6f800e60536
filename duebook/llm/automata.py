"""Infer a probabilistic automaton from example strings by merging the states of their prefix tree.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state merging
method") with red-blue ordering, processing the blue state with the highest support first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""
# Smoothing spreads one pseudocount over the printable characters and the end symbol.
_SYMBOLS = 96
# Kept low because each merge tests many symbols in many states, and a false rejection leaves a spurious state.
SIGNIFICANCE = 0.001


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions, as symbol -> (cost in bits, next state), and unseen-symbol costs. Starts in state 0."""

    moves: list[dict[str, tuple[float, int]]]
    unseen_bits: list[float]

    def bits_per_symbol(self, text: str) -> float:
        """Return the negative log-likelihood per symbol, including ``END``. Unseen symbols do not change the state."""
        state, total = 0, 0.0
        for symbol in (*text, END):
            bits, state = self.moves[state].get(symbol) or (
                self.unseen_bits[state],
                state,
            )
            total += bits
        return total / (len(text) + 1)


@dataclass(eq=False, slots=True)
class _State:
    visits: int = 0
    counts: Counter[str] = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton by merging all states that a Hoeffding test at ``significance`` cannot distinguish.

    The result does not depend on the order of the examples.
    """
    red_states = {_build_prefix_tree(sorted(examples)): 0}
    bound_scale = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, child in state.following.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.following[symbol]
        # A rare state matches almost any other. Prefer the most visited target, then the deepest, to limit distortion.
        by_support = sorted(
            red_states,
            key=lambda state: (state.visits, red_states[state]),
            reverse=True,
        )
        merge_target = next(
            (
                state
                for state in by_support
                if _are_compatible(state, candidate, bound_scale)
            ),
            None,
        )
        if merge_target:
            parent.following[symbol] = merge_target
            _merge_subtree(merge_target, candidate)
        else:
            red_states[candidate] = len(red_states)
    return _build_automaton(red_states)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, END):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != END:
                state = state.following.get(symbol) or state.following.setdefault(
                    symbol, _State()
                )
    return root


def _are_compatible(state: _State, subtree: _State, bound_scale: float) -> bool:
    """Return whether the symbol frequencies of two states and their descendants agree within the Hoeffding bound."""
    pairs = [(state, subtree)]
    while pairs:
        a, b = pairs.pop()
        bound = bound_scale * (a.visits**-0.5 + b.visits**-0.5)
        if any(
            abs(a.counts[s] / a.visits - b.counts[s] / b.visits) > bound
            for s in a.counts.keys() | b.counts
        ):
            return False
        # Skip children with too few visits: the bound exceeds 1 for them and all their descendants.
        testable_children = (
            (s, child)
            for s, child in b.following.items()
            if child.visits > bound_scale**2
        )
        pairs += [
            (a.following[s], child)
            for s, child in testable_children
            if s in a.following
        ]
    return True


def _merge_subtree(state: _State, subtree: _State) -> None:
    """Add a detached subtree's counts to the corresponding states reachable from ``state``."""
    pairs = [(state, subtree)]
    while pairs:
        a, b = pairs.pop()
        a.visits += b.visits
        a.counts.update(b.counts)
        for symbol, child in b.following.items():
            if a.following.setdefault(symbol, child) is not child:
                pairs.append((a.following[symbol], child))


def _build_automaton(state_ids: dict[_State, int]) -> Automaton:
    def compute_cost(state: _State, count: int) -> float:
        return math.log2((state.visits + 1) / (count + 1 / _SYMBOLS))

    transitions = [
        {
            s: (compute_cost(state, n), state_ids[state.following.get(s, state)])
            for s, n in state.counts.items()
        }
        for state in state_ids
    ]
    return Automaton(transitions, [compute_cost(state, 0) for state in state_ids])
