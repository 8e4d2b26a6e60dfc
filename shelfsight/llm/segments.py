"""Passage extraction by finding the maximal scoring segments of a text's word scores."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsight.llm import arrays

SEGMENTS_SCHEMA = (
    "n_words BIGINT, passages ARRAY<STRUCT<start: INT, end: INT, log_odds: DOUBLE>>"
)
STEM_LENGTH = 5


def split_words(texts: pa.Array) -> arrays.TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters and digits, preserving code point offsets."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return arrays.TokenizedTexts(pc.utf8_lower(normalized), arrays.NOT_ALPHANUMERIC)


@dataclass(frozen=True)
class Lexicon:
    """Word scores, ordered as ``terms``, ``stems``, then a negative default for unknown words."""

    terms: pa.Array
    stems: pa.Array
    scores: np.ndarray

    def scores_of(self, terms: pa.Array) -> np.ndarray:
        """Look up each term's score, falling back to its first :data:`STEM_LENGTH` characters."""
        indices = pc.index_in(terms, self.terms)
        if len(self.stems):
            stem_indices = pc.index_in(
                pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH), self.stems
            )
            indices = pc.coalesce(indices, pc.add(stem_indices, len(self.terms)))
        return self.scores[indices.fill_null(-1).to_numpy()]

    def scan(self, texts: pa.Array) -> list:
        """Return each text's maximal segments (in code points) as :data:`SEGMENTS_SCHEMA` columns."""
        words = split_words(texts)
        scores = self.scores_of(words.terms())
        positive_indices = np.flatnonzero(scores > 0)
        rows = []
        first_words = []
        last_words = []
        totals = []
        for row in np.unique(
            arrays.find_segment_indices(words.first, positive_indices)
        ).tolist():
            start, end = words.first[row : row + 2]
            for first, last, total in find_maximal_segments(scores[start:end]):
                rows.append(row)
                first_words.append(start + first)
                last_words.append(start + last)
                totals.append(total)
        start, end = words.spans(np.array(first_words, int), np.array(last_words, int))
        passages = arrays.build_struct_array(
            start=start, end=end, log_odds=np.array(totals, float)
        )
        return [
            words.counts,
            arrays.build_list_array(np.array(rows, int), len(texts), passages),
        ]


def find_maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal scoring segment, in order.

    Implements the linear-time algorithm of Ruzzo and Tompa (ISMB 1999). Each segment stores the
    cumulative sums before (``low``) and after it (``high``). It also links to the nearest earlier
    segment with a smaller ``low``, so the search for a merge candidate skips those in between.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positions = np.flatnonzero(np.asarray(scores) > 0)
    lows = prefix_sums[positions].tolist()
    highs = prefix_sums[positions + 1].tolist()
    segments: list[_Segment] = []
    for position, low, high in zip(positions.tolist(), lows, highs):
        current = _Segment(position, position, low, high, link=len(segments) - 1)
        while True:
            while current.link >= 0 and segments[current.link].low >= current.low:
                current.link = segments[current.link].link
            if current.link < 0 or segments[current.link].high >= current.high:
                break
            earlier = segments[current.link]
            del segments[current.link :]
            current = _Segment(
                earlier.first, current.last, earlier.low, current.high, earlier.link
            )
        segments.append(current)
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


@dataclass(slots=True)
class _Segment:
    first: int
    last: int
    low: float
    high: float
    link: int
