"""Learn a credential format as a probabilistic automaton.

Based on Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging
Method" (1994). A prefix tree is built from the examples, and states whose suffix distributions pass
a Hoeffding test are merged. Credentials are mostly random, so the tree branches on character sets
rather than individual characters. A transition observed with only one character treats it as a
literal, which preserves fixed prefixes.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

# Alphabets used by the random parts of credentials, narrowest first.
_ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
)
_RUN = re.compile(r"[A-Za-z0-9]+|.", re.DOTALL)
# Minimum count for the only character observed on a transition to be treated as a literal.
_MIN_LITERAL_COUNT = 3


@dataclass(eq=False)
class _State:
    visits: int = 0
    ends: int = 0
    # Outgoing transitions keyed by alphabet: observed character counts and the next state.
    read: dict[str, Counter] = field(default_factory=dict)
    following: dict[str, "_State"] = field(default_factory=dict)

    def leaving(self, alphabet: str) -> int:
        return self.read[alphabet].total() if alphabet in self.read else 0


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with numbered states (0 is the start) and log2 probabilities."""

    # Transition table: (next state, log2 probability) pairs for each state and character.
    steps: list[dict[str, list[tuple[int, float]]]]
    ends: list[float]
    # Minimum match length when scanning, since loops also accept fragments of a credential.
    min_length: int = 1

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of the Viterbi path for ``text``, or ``-inf`` if rejected."""
        scores = {0: 0.0}
        for character in text:
            prev_scores, scores = scores, {}
            for state, score in prev_scores.items():
                for next_state, log_prob in self.steps[state].get(character, ()):
                    scores[next_state] = max(
                        scores.get(next_state, -math.inf), score + log_prob
                    )
            if not scores:
                return -math.inf
        return max(score + self.ends[state] for state, score in scores.items())

    def stretches(
        self,
        text: str,
        start_scores: Mapping[int, float],
        end_scores: Mapping[int, float],
    ) -> Iterator[tuple[float, int, int]]:
        """Yield ``(score, start, end)`` for the best span ending at each offset in ``end_scores``.

        A span has at least ``min_length`` characters. Its score is its log likelihood plus its
        start and end scores. All start offsets are evaluated in a single pass over ``text``.
        """
        # Best paths keyed by (state, span length), with the length capped at ``min_length``.
        paths = {}
        for position, character in enumerate(text):
            if position in start_scores and position + self.min_length <= len(text):
                paths[0, 0] = start_scores[position], position
            prev_paths, paths = paths, {}
            for (state, length), (score, start) in prev_paths.items():
                for next_state, log_prob in self.steps[state].get(character, ()):
                    key = (next_state, min(length + 1, self.min_length))
                    path = (score + log_prob, start)
                    paths[key] = max(paths.get(key, path), path)
            if (end := position + 1) in end_scores:
                candidates = [
                    (score + self.ends[state] + end_scores[end], start, end)
                    for (state, length), (score, start) in paths.items()
                    if length == self.min_length
                ]
                if candidates:
                    yield max(candidates)


def learn_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Learn an automaton from ``examples``.

    A lower ``significance`` merges more states, so the automaton accepts more strings.
    """
    margin = math.sqrt(math.log(2 / significance) / 2)
    retained_states = [_build_prefix_tree(sorted(examples))]
    while frontier := list(_frontier(retained_states)):
        # Process the most-visited state first, since its tests are the most reliable.
        parent, alphabet, state = max(frontier, key=lambda edge: edge[2].visits)
        merge_target = next(
            (
                other
                for other in retained_states
                if _are_compatible(other, state, margin)
            ),
            None,
        )
        if merge_target is None:
            retained_states.append(state)
        else:
            parent.following[alphabet] = merge_target
            _merge_states(merge_target, state)
    return _compile_automaton(retained_states)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for run in _RUN.findall(example):
            alphabet = next(
                (charset for charset in _ALPHABETS if not run.strip(charset)), run
            )
            for character in run:
                state.visits += 1
                state.read.setdefault(alphabet, Counter())[character] += 1
                state = state.following.setdefault(alphabet, _State())
        state.visits += 1
        state.ends += 1
    return root


def _frontier(retained_states: list[_State]) -> Iterator[tuple[_State, str, _State]]:
    """Yield the transitions from retained states into unmerged subtrees."""
    retained_set = set(retained_states)
    for parent in retained_states:
        for alphabet, state in parent.following.items():
            if state not in retained_set:
                yield parent, alphabet, state


def _are_compatible(retained_state: _State, subtree: _State, margin: float) -> bool:
    """Return whether the two states pass the Hoeffding test, also after every common suffix."""
    stack = [(retained_state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        counts = [
            (left.leaving(alphabet), right.leaving(alphabet))
            for alphabet in left.read | right.read
        ]
        counts.append((left.ends, right.ends))
        if any(
            abs(n_left / left.visits - n_right / right.visits) > bound
            for n_left, n_right in counts
        ):
            return False
        common = left.following.keys() & right.following.keys()
        stack += [
            (left.following[alphabet], right.following[alphabet]) for alphabet in common
        ]
    return True


def _merge_states(retained_state: _State, subtree: _State) -> None:
    """Merge ``subtree`` into ``retained_state``, summing counts along matching suffixes."""
    stack = [(retained_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.ends += source.ends
        for alphabet, next_state in source.following.items():
            target.read.setdefault(alphabet, Counter()).update(source.read[alphabet])
            if target.following.setdefault(alphabet, next_state) is not next_state:
                stack.append((target.following[alphabet], next_state))


def _compile_automaton(states: list[_State]) -> Automaton:
    state_ids = {state: index for index, state in enumerate(states)}
    transitions = [{} for _ in states]
    for state, state_transitions in zip(states, transitions):
        for alphabet, counts in state.read.items():
            total = counts.total()
            # Literals keep their observed counts; other transitions are uniform over the alphabet.
            literal_counts = (
                counts
                if len(counts) == 1 and total >= _MIN_LITERAL_COUNT
                else Counter()
            )
            for character in alphabet:
                prob = (literal_counts[character] + 1 / len(alphabet)) / (
                    literal_counts.total() + 1
                )
                transition = state_ids[state.following[alphabet]], math.log2(
                    total / state.visits * prob
                )
                state_transitions.setdefault(character, []).append(transition)
    end_log_probs = [
        math.log2(state.ends / state.visits) if state.ends else -math.inf
        for state in states
    ]
    return Automaton(transitions, end_log_probs)
