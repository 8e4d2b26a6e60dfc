"""Detect toxic passages and documents as high-scoring segments of word log-odds.

1. Each word's log-odds of occurring in a toxic document are estimated with an informative Dirichlet
   prior (Monroe, Colaresi and Quinn, "Fightin' words", 2008). Words not significantly associated
   with either class are grouped by prefix, which catches the rarer inflections of an insult. All
   remaining words share a slightly negative default score.
2. :mod:`shelfsight.llm.segments` finds all maximal segments, so that a short toxic passage is not
   diluted by a long surrounding text.
3. In clean text, the maximum segment score follows an extreme-value distribution (Karlin and
   Altschul, PNAS 1990). This gives each passage a p-value adjusted for document length.
4. Logistic regression maps the passages' combined evidence to the probability of a toxic label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    ln,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfsight.functions.numbers import sum_columns, total
from shelfsight.llm import arrays
from shelfsight.llm.documents import (
    add_computed_columns,
    add_fields,
    split_batches,
    doc_id,
    map_batches,
    text,
)
from shelfsight.llm.segments import SEGMENTS_SCHEMA, STEM_LENGTH, Lexicon, split_words
from shelfsight.operators.joins import lookup_join
from shelfsight.sources.scratch import Workspace

MAX_EXAMPLES = 500_000
SIGNIFICANCE = 0.05

# Prior pseudocounts: a total distributed like the labelled text, plus a constant for every term.
_PRIOR_WORDS, _PRIOR_COUNT = 1000, 0.5
# Approximate expected number of false-positive terms in the lexicon.
_EXPECTED_FALSE_TERMS = 0.1
_FREQUENCY_CLASSES = 64
_MAX_LEXICON_BYTES = 64 << 20
# One document can add many words to a stem's counts, so stems need high log-odds to be trusted.
_MIN_STEM_SCORE = 2.0
_MAX_OTHER_SCORE = -0.001
# Minimum segment score for the tail used to fit the extreme-value distribution.
_TAIL_START = 2.0
_SKETCH_SIZE, _SKETCH_GRAM_BYTES = 8, 24
# Prior mean of the logistic intercept and slope, used as is when there are no examples.
_PRIOR_CURVE = (-2.0, 1.5)


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Clean text has ``rate * exp(-decay * s)`` segments per word that score ``s`` or more."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, clean_docs: DataFrame) -> "ExtremeValueLaw":
        """Fit to scanned texts with the island method (Altschul, Bundschuh, Olsen and Hwa, 2001).

        One pseudo-island with decay 1, the value for true log-odds, handles input with no islands.
        """
        excess = col("log_odds") - _TAIL_START
        islands = clean_docs.select(inline("passages")).filter(excess >= 0)
        n_islands, total_excess = islands.agg(count("*"), total(excess)).first()
        decay = (n_islands + 1) / (total_excess + 1)
        n_words = clean_docs.agg(total("n_words")).first()[0]
        return cls(
            (n_islands + 1) / (n_words + 1) * math.exp(decay * _TAIL_START), decay
        )

    def surprise(self, passage: Column) -> Column:
        """Return the negative log p-value of the passage's score in ``n_words`` clean words."""
        log_expected = ln(self.rate * col("n_words")) - self.decay * passage["log_odds"]
        exact = -ln(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self) -> Column:
        """Return ``log1p`` of the summed significant surprisals, or of the largest if none are."""
        surprisals = transform("passages", self.surprise)
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -math.log(SIGNIFICANCE)
        )
        combined = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
        return log1p(greatest(combined, array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, their calibration, and the logistic regression intercept and slope."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    curve: tuple[float, float]

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Above ``max_examples`` labels, roughly that many are sampled by id hash. An id with both
        labels is treated as toxic, and null ids and labels are ignored. Exact and near duplicates
        count once. Unless both classes have examples, all texts get the same score.
        """
        with Workspace(documents.sparkSession) as workspace:
            examples = _select_training_examples(
                documents, labels, max_examples, workspace
            )
            lexicon = _fit_lexicon(workspace.store(_count_terms(examples)), workspace)
            scanned = workspace.store(_scan(examples, lexicon).drop("text"))
            distribution = ExtremeValueLaw.fit(scanned.filter(~col("toxic")))
            bins = scanned.groupBy(F.round(distribution.evidence(), 1))
            rows = bins.agg(count("*"), count_if("toxic")).collect()
        return cls(
            lexicon,
            distribution,
            _fit_curve(np.array(sorted(rows), float).reshape(-1, 3)),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, the significant ``passages``, a ``score`` from 0 to 1 and ``predicted``.

        Each passage has a code-point span, ``log_odds`` and ``p_value``. Scoring depends only on a
        row's text, so null ids, duplicate ids and duplicate rows are preserved. A null or empty
        text has no passages and scores the same as a text with no toxic words.
        """
        intercept, slope = self.curve
        score = 1 / (1 + exp(-intercept - slope * self.law.evidence()))
        passages = transform(
            "passages", lambda p: p.withField("p_value", exp(-self.law.surprise(p)))
        )
        result = struct(
            F.filter(passages, lambda p: p["p_value"] <= SIGNIFICANCE).alias(
                "passages"
            ),
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
        )
        return add_fields(_scan(documents, self.lexicon), result)


def _scan(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast = documents.sparkSession.sparkContext.broadcast(lexicon)
    return add_computed_columns(
        documents, lambda texts: broadcast.value.scan(texts), SEGMENTS_SCHEMA
    )


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, workspace: Workspace
) -> DataFrame:
    """Return ``text`` and ``toxic`` for the labelled documents, with near duplicates removed.

    A heavily duplicated toxic text would make all its words appear toxic. An example is therefore
    kept only if it is the first with its label to contain most of the hashes in its MinHash sketch.
    """
    toxic = col("toxic").cast("int")
    valid = (
        labels.filter(toxic.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(toxic == 1).alias("toxic"))
    )
    valid = workspace.store(valid.dropna())
    sampled = valid.filter(
        pmod(xxhash64("doc_id"), lit(valid.count() or 1)) < max_examples
    )
    labelled = lookup_join(
        documents.select(doc_id(), text().alias("text")), sampled, "doc_id"
    )
    with_sketches = workspace.store(
        add_computed_columns(
            labelled, _compute_minhashes, "sketch ARRAY<BIGINT>"
        ).withColumn(
            "rank", struct("doc_id", monotonically_increasing_id().alias("row"))
        )
    )
    hashes = with_sketches.select("rank", "toxic", explode("sketch").alias("hash"))
    first_per_hash = hashes.groupBy("hash", "toxic").agg(F.min("rank").alias("rank"))
    canonical = first_per_hash.groupBy("rank").count()
    canonical = workspace.store(
        canonical.filter(col("count") > _SKETCH_SIZE / 2).select("rank")
    )
    return lookup_join(with_sketches, canonical, "rank", "semi").select("text", "toxic")


def _compute_minhashes(texts: pa.Array) -> list:
    """Compute a MinHash sketch of each text's byte n-grams."""
    padded = pa.array(
        [t.ljust(_SKETCH_GRAM_BYTES) for t in texts.to_pylist()], pa.string()
    )
    data, offsets = arrays.flatten(padded)
    hashes = np.append(arrays.hash_ngrams(data, _SKETCH_GRAM_BYTES), np.uint64(0))
    ngram_bounds = np.stack(
        [offsets[:-1], offsets[1:] - _SKETCH_GRAM_BYTES + 1], 1
    ).ravel()
    minhashes = []
    for _ in range(_SKETCH_SIZE):
        hashes *= arrays.GOLDEN_RATIO_64
        minhashes.append(np.minimum.reduceat(hashes, ngram_bounds)[::2])
    return [np.stack(minhashes, 1).view(np.int64).tolist()]


def _count_terms(examples: DataFrame) -> DataFrame:
    """Compute each term's document frequency in the clean and toxic examples."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in split_batches(batches):
            words = split_words(block["text"])
            terms = words.terms().dictionary_encode()
            rows = np.repeat(np.arange(len(block)), words.counts)
            row_term_keys = np.sort(rows << 32 | terms.indices.to_numpy())
            rows, term_ids = np.divmod(
                row_term_keys[arrays.change_mask(row_term_keys)], 1 << 32
            )
            toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = np.bincount(
                2 * term_ids + toxic, minlength=2 * len(terms.dictionary)
            )
            yield [terms.dictionary, counts[::2], counts[1::2]]

    partials = map_batches(
        examples, count_batches, "term STRING, n_clean BIGINT, n_toxic BIGINT"
    )
    return partials.groupBy("term").agg(*sum_columns("n_clean", "n_toxic"))


def _fit_lexicon(counts: DataFrame, workspace: Workspace) -> Lexicon:
    clean, toxic = col("n_clean"), col("n_toxic")
    frequency_class = least(clean + toxic, lit(_FREQUENCY_CLASSES)).cast("int")
    by_class = counts.groupBy(frequency_class)
    class_stats = by_class.agg(count("*"), F.sum(clean), F.sum(toxic)).collect()
    total_clean, total_toxic = (
        sum(row[column] for row in class_stats) for column in (2, 3)
    )
    if not total_clean or not total_toxic:
        return Lexicon(*[pa.array([], pa.string())] * 2, np.array([_MAX_OTHER_SCORE]))

    pooled_rate = (clean + toxic) / (total_clean + total_toxic)
    prior = _PRIOR_COUNT + _PRIOR_WORDS * pooled_rate

    def log_rate(n: Column, n_total: int) -> Column:
        return ln((n + prior) / (n_total + _PRIOR_WORDS))

    def deviance(n: Column, n_total: int) -> Column:
        return when(n > 0, n * ln(n / (pooled_rate * n_total))).otherwise(0.0)

    # Likelihood-ratio test, with a multiple-testing correction over terms at least as frequent.
    n_terms = {row[0]: row[1] for row in class_stats}
    n_tests = list(
        accumulate(n_terms.get(n, 0) for n in range(_FREQUENCY_CLASSES, -1, -1))
    )[::-1]
    threshold = ln(get(lit(n_tests), frequency_class) / _EXPECTED_FALSE_TERMS)
    is_significant = (
        deviance(clean, total_clean) + deviance(toxic, total_toxic) > threshold
    )
    log_odds = log_rate(toxic, total_toxic) - log_rate(clean, total_clean)

    entry = when(is_significant, col("term")).otherwise(left("term", lit(STEM_LENGTH)))
    by_entry = counts.groupBy((~is_significant).alias("is_stem"), entry.alias("entry"))
    entry_counts = workspace.store(by_entry.agg(*sum_columns("n_clean", "n_toxic")))
    in_lexicon = is_significant & (~col("is_stem") | (log_odds >= _MIN_STEM_SCORE))
    summary = entry_counts.agg(
        total(clean, ~in_lexicon).alias("n_clean"),
        total(toxic, ~in_lexicon).alias("n_toxic"),
        total(octet_length("entry") + 16, in_lexicon).alias("n_bytes"),
    )
    default_score, n_bytes = summary.select(log_odds, "n_bytes").first()
    if n_bytes > _MAX_LEXICON_BYTES:
        raise ValueError(
            f"a lexicon of {n_bytes} bytes is too large to share; lower max_examples"
        )
    selected = (
        entry_counts.filter(in_lexicon).select("is_stem", "entry", log_odds).toArrow()
    )
    is_stem, entries, scores = (
        column.combine_chunks() for column in selected.sort_by("is_stem")
    )
    scores = np.append(scores, min(default_score, _MAX_OTHER_SCORE))
    return Lexicon(
        entries[: is_stem.false_count], entries[is_stem.false_count :], scores
    )


def _fit_curve(bins: np.ndarray) -> tuple[float, float]:
    """Fit logistic regression with a Gaussian prior to (evidence, n_examples, n_toxic) rows."""
    evidence, n_examples, n_toxic = bins.T
    features = np.stack([np.ones(len(bins)), evidence], 1)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = n_examples @ np.logaddexp(0, logits) - n_toxic @ logits
        return log_loss + np.sum((weights - _PRIOR_CURVE) ** 2) / 2

    weights = np.array(_PRIOR_CURVE)
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (n_examples * probs - n_toxic) + weights - _PRIOR_CURVE
        hessian = features.T * (n_examples * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            return tuple(weights.tolist())
