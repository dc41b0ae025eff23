"""Probabilistic automata for credential formats, inferred by merging prefix-tree states.

In the prefix tree, a character gets its own branch only if it is a separator or is too frequent at
its position to be random. All other characters share one branch, so examples of the same format
follow the same path and every position has enough samples.

Two states are merged if their next-character distributions, and those of their successors, are
indistinguishable under Hoeffding's bound (Carrasco and Oncina, "Learning stochastic regular
grammars by means of a state merging method", 1994). States at different distances from a separator
or the end are distinguishable, so a fixed-length segment stays a chain and a variable-length
segment becomes a loop.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

END = "$"

_SEPARATORS = (".", "=", END)
# Characters that formats tend to use together. Members of a class are treated as equally likely.
_CHAR_CLASSES = (
    *_SEPARATORS,
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "+/",
    "_-",
)
ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_SYMBOL = {
    symbol: char_class for char_class in _CHAR_CLASSES for symbol in char_class
}
_SHARED_BRANCH = ""

# Minimum count and fraction of examples needed to treat a character as fixed at a position.
_FIXED_EXAMPLES, _FIXED_SHARE = 8, 0.25
# Per-state smoothing pseudo-counts for the format's character classes and for the whole alphabet.
_FORMAT_WEIGHT = 4.0
_ALPHABET_WEIGHT = 0.05


class Automaton(NamedTuple):
    """Transition table of (next state, log-probability) by state and symbol. Starts in state 0."""

    moves: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, value: str, floor: float = -math.inf) -> float:
        """Return the log-probability of a string, stopping early once it falls below `floor`."""
        state, total, transitions = 0, 0.0, self.moves
        for symbol in value + END:
            state, log_prob = transitions[state][symbol]
            if (total := total + log_prob) < floor:
                break
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    """Next-symbol counts, keyed by symbol if fixed or a separator, otherwise by character class."""
    following: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float) -> Automaton:
    """Infer an automaton from examples of a format. A lower `significance` merges more states."""
    state_ids = {_build_prefix_tree(sorted(examples)): 0}
    incompatible = set()
    scale = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, branch, child)
        for parent in state_ids
        for branch, child in parent.following.items()
        if child not in state_ids
    ]:
        parent, branch, child = max(frontier, key=lambda edge: edge[2].counts.total())
        if targets := [
            state
            for state in state_ids
            if _are_compatible(state, child, scale, incompatible)
        ]:
            # A state with few samples is compatible with anything, so pick the best-fitting target.
            parent.following[branch] = target = min(
                targets, key=lambda state: _mismatch_cost(state, child)
            )
            _merge_states(child, target)
        else:
            state_ids[child] = len(state_ids)
    class_counts = Counter()
    for state in state_ids:
        class_counts.update(
            {label: n for label, n in state.counts.items() if len(label) > 1}
        )
    return Automaton(
        [_build_transitions(state, state_ids, class_counts) for state in state_ids]
    )


def fit_char_class_markov_chain(examples: Iterable[str]) -> Automaton:
    """Fit a language-agnostic, first-order Markov chain over character classes."""
    class_sequences = (
        map(_CHAR_CLASS_BY_SYMBOL.get, END + example + END) for example in examples
    )
    bigram_counts = Counter(
        bigram for classes in class_sequences for bigram in pairwise(classes)
    )
    states = sorted(_CHAR_CLASSES, key=END.__ne__)

    def build_state_transitions(prev_class: str) -> dict[str, tuple[int, float]]:
        total = sum(bigram_counts[prev_class, next_class] + 1 for next_class in states)
        return {
            symbol: (
                state,
                math.log(
                    (bigram_counts[prev_class, next_class] + 1)
                    / total
                    / len(next_class)
                ),
            )
            for state, next_class in enumerate(states)
            for symbol in next_class
        }

    return Automaton(list(map(build_state_transitions, states)))


def _build_prefix_tree(examples: list[str]) -> _State:
    root = _State()
    stack = [(root, 0, [example + END for example in examples])]
    while stack:
        state, position, state_examples = stack.pop()
        symbol_counts = Counter(example[position] for example in state_examples)
        branches = defaultdict(list)
        min_count = max(
            min(_FIXED_EXAMPLES, max(len(examples), 3)),
            _FIXED_SHARE * len(state_examples),
        )
        for example in state_examples:
            symbol = example[position]
            is_fixed = symbol in _SEPARATORS or symbol_counts[symbol] >= min_count
            state.counts[symbol if is_fixed else _CHAR_CLASS_BY_SYMBOL[symbol]] += 1
            if symbol != END:
                branches[symbol if is_fixed else _SHARED_BRANCH].append(example)
        for branch, branch_examples in branches.items():
            stack.append(
                (
                    state.following.setdefault(branch, _State()),
                    position + 1,
                    branch_examples,
                )
            )
    return root


def _are_compatible(
    target: _State, source: _State, scale: float, incompatible: set[tuple]
) -> bool:
    """Test two states and their successors, caching the pairs that fail in `incompatible`."""
    stack = [(target, source, None)]
    while stack:
        left, right, _ = path = stack.pop()
        tolerance = scale * (left.counts.total() ** -0.5 + right.counts.total() ** -0.5)
        if (left, right) in incompatible or _distribution_distance(
            left, right
        ) > tolerance:
            while path:
                incompatible.add(path[:2])
                path = path[2]
            return False
        if tolerance < 1:
            stack += [(*pair, path) for pair in _successor_pairs(left, right)]
    return True


def _mismatch_cost(target: _State, source: _State) -> float:
    """Estimate how many characters in the `source` subtree are unseen at the same `target` path."""
    total, stack = 0.0, [(target, source)]
    while stack:
        left, right = stack.pop()
        total += sum(
            count for label, count in right.counts.items() if label not in left.counts
        )
        stack += _successor_pairs(left, right)
    return total + _distribution_distance(target, source)


def _distribution_distance(left: _State, right: _State) -> float:
    n, m = left.counts.total(), right.counts.total()
    labels = left.counts.keys() | right.counts.keys()
    return max(
        abs(left.counts[label] / n - right.counts[label] / m) for label in labels
    )


def _successor_pairs(left: _State, right: _State) -> list[tuple[_State, _State]]:
    common_branches = (branch for branch in right.following if branch in left.following)
    return [
        (left.following[branch], right.following[branch]) for branch in common_branches
    ]


def _merge_states(source: _State, target: _State) -> None:
    stack = [(source, target)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for branch, child in source.following.items():
            if target.following.setdefault(branch, child) is not child:
                stack.append((child, target.following[branch]))


def _build_transitions(
    state: _State, state_ids: dict[_State, int], class_counts: Counter
) -> dict[str, tuple[int, float]]:
    """Build a state's smoothed transitions for every symbol in the alphabet.

    A symbol without a branch falls back to the shared branch, then any other, then a self-loop.
    """
    counts, weights = state.counts, {}
    random_fraction = (
        sum(counts[char_class] for char_class in class_counts) / counts.total()
    )
    for symbol, char_class in _CHAR_CLASS_BY_SYMBOL.items():
        pseudo_count = (
            _FORMAT_WEIGHT
            * random_fraction
            * class_counts[char_class]
            / (class_counts.total() or 1)
        )
        fixed_count = counts[symbol] if symbol != char_class else 0
        weights[symbol] = (counts[char_class] + pseudo_count) / len(
            char_class
        ) + fixed_count
        weights[symbol] += _ALPHABET_WEIGHT / len(ALPHABET)
    total = sum(weights.values())
    fallback = state.following[min(state.following)] if state.following else state
    return {
        symbol: (
            state_ids[state.following.get(symbol, fallback)],
            math.log(weight / total),
        )
        for symbol, weight in weights.items()
    }
