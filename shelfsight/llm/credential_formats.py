"""Credential formats, modelled as grammars inferred from labelled examples.

Examples are grouped by literal prefix (``stem``), such as a vendor prefix. The remainder of each is
mapped to a sequence of character classes, and an automaton is learned for each group. Candidates
are scored by the log-likelihood ratio of a format against a background model of ordinary text.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfsight.llm.automata import Automaton

# Hexadecimal letters get their own classes, since many formats use no other letters.
_CLASSES = [
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
]
# Class 0 covers all other characters, which act as word delimiters.
N_CLASSES = len(_CLASSES) + 1
_CLASS_OF = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CLASSES, 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)

_MIN_EXAMPLES = 5
_MIN_STEM, _MAX_STEM = 3, 12
_LENGTH_SLACK = 0.2


def to_class_sequence(value: str) -> str:
    """Map each character of an ASCII string to its character class."""
    return value.encode().translate(_CLASS_OF).decode()


def count_class_pairs(data: bytes) -> np.ndarray:
    """Return character-class bigram counts as a flattened square matrix."""
    classes = np.frombuffer(data.translate(_CLASS_OF), np.uint8)
    return np.bincount(classes[:-1] * N_CLASSES + classes[1:], minlength=N_CLASSES**2)


@dataclass(frozen=True)
class Format:
    """A literal prefix, an automaton for the remainder, and the allowed total lengths."""

    stem: str
    automaton: Automaton
    lengths: range

    @classmethod
    def learn(cls, stem: str, examples: list[str]) -> "Format":
        min_length = math.ceil(min(map(len, examples)) * (1 - _LENGTH_SLACK))
        max_length = math.floor(max(map(len, examples)) * (1 + _LENGTH_SLACK))
        automaton = Automaton.learn(
            to_class_sequence(example[len(stem) :]) for example in examples
        )
        return cls(stem, automaton, range(min_length, max_length + 1))

    def log_likelihood(self, value: str) -> float:
        """Return the class sequence's log-likelihood, plus a bonus for the exact prefix match."""
        if len(value) not in self.lengths or not value.startswith(self.stem):
            return -math.inf
        bonus = sum(
            math.log(len(_CLASSES[ord(c) - 1])) for c in to_class_sequence(self.stem)
        )
        return bonus + self.automaton.log_likelihood(
            to_class_sequence(value[len(self.stem) :])
        )


@dataclass(frozen=True)
class FormatModel:
    """Credential formats and a background model of class-bigram log-probabilities."""

    formats: list[Format]
    ordinary: list[list[float]]

    @classmethod
    def learn(
        cls, credentials: Iterable[tuple[str, str]], pair_counts: np.ndarray
    ) -> "FormatModel":
        """Fit to distinct ``(label, value)`` pairs. Each format needs ``_MIN_EXAMPLES`` examples."""
        by_label = defaultdict(list)
        groups = defaultdict(list)
        for label, value in sorted(credentials):
            by_label[label].append(value)
        for label, values in by_label.items():
            prefix_counts = Counter(
                value[:n] for value in values for n in range(_MAX_STEM + 1)
            )
            for value in values:
                groups[label, _find_shared_prefix(value, prefix_counts)].append(value)
        formats = [
            Format.learn(stem, examples)
            for (_, stem), examples in groups.items()
            if len(examples) >= _MIN_EXAMPLES
        ]
        smoothed = pair_counts.reshape(N_CLASSES, N_CLASSES) + 1
        return cls(
            formats,
            np.log(smoothed / smoothed[:, 1:].sum(axis=1, keepdims=True)).tolist(),
        )

    def score(self, value: str) -> float:
        """Return the log-likelihood ratio of the best format, or ``-inf`` if no format matches."""
        best = max(
            (fmt.log_likelihood(value) for fmt in self.formats), default=-math.inf
        )
        if best == -math.inf:
            return best
        classes = to_class_sequence(f" {value}").encode()
        return best - sum(self.ordinary[prev][curr] for prev, curr in pairwise(classes))


def _find_shared_prefix(value: str, prefix_counts: Counter) -> str:
    """Return the longest frequent prefix of ``value``, or the empty string if there is none.

    To exclude chance matches, its last character must follow the rest at least half of the time.
    """
    for length in range(_MAX_STEM, _MIN_STEM - 1, -1):
        support = prefix_counts[value[:length]]
        is_frequent = support >= max(_MIN_EXAMPLES, prefix_counts[""] / 100)
        if is_frequent and 2 * support >= prefix_counts[value[: length - 1]]:
            return value[:length]
    return ""
