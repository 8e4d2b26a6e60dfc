"""Book recommendations from taste groups.

Users are clustered by reading history with a mixture of multinomials (Naive Bayes with latent
classes). A book's score for a user is the smoothed share of the user's group that has read it.
All users in a group share one ranking, so the exact top unread books are found by scanning that
ranking in order, without scoring any user against the whole catalogue.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    get,
    getbit,
    inline,
    least,
    lit,
    ln,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from shelfsight import settings
from shelfsight.functions.numbers import total
from shelfsight.models.reading_blocks import ReadingBlocks
from shelfsight.operators.joins import Salting, lookup_join, salted_join
from shelfsight.operators.ranking import running_totals, top, top_k_per_group
from shelfsight.sources.scratch import Workspace, materialize

# Smoothing pseudo-count of readers per book, split across groups by their share of all reads.
_PRIOR_READERS = 50
# Log lift is summed as integer millionths, so summation order never changes a user's group.
_EVIDENCE_SCALE = 1e6
# Number of top books shortlisted per group. Covers most users and fits a 64-bit bitmask.
_SHORTLIST = 64
# Chunk size for scanning the full ranking when a user has read nearly all of the shortlist.
_STRETCH = 10_000


def reading_history(ratings: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and ``isbn`` pairs of non-null ratings, including implicit ones."""
    return (
        ratings.select("user_id", "isbn", "book_rating")
        .dropna()
        .drop("book_rating")
        .distinct()
    )


@dataclass(frozen=True)
class TasteModel:
    """A recommender that clusters users into taste groups.

    ``members`` holds each user's ``taste`` group, and ``readers`` each book's reader count by group.
    """

    history: DataFrame
    members: DataFrame
    readers: DataFrame
    n_groups: int

    @classmethod
    def fit(
        cls, ratings: DataFrame, n_groups: int = 16, tolerance: float = 0.005
    ) -> "TasteModel":
        """Seed each group with the readers of a most-read book, then iteratively reassign users.

        Iteration stops when the relative improvement in total log lift is no greater than
        ``tolerance``.
        """
        history = materialize(reading_history(ratings))
        # One row per group, so it is safe to broadcast.
        seed_books = top(
            history.groupBy("isbn").count(), [desc("count"), "isbn"], n_groups
        )
        seed_assignments = (
            history.join(broadcast(seed_books), "isbn")
            .groupBy("user_id")
            .agg((F.max("place") - 1).alias("taste"))
        )
        groups = range(n_groups)
        with (
            Workspace(ratings.sparkSession) as workspace,
            ReadingBlocks(
                history, workspace.store(seed_assignments), n_groups, workspace
            ) as blocks,
        ):
            counts = blocks.first_counts()
            shares, objective = (
                _compute_group_shares(blocks.unnamed_readers(counts), groups),
                -math.inf,
            )
            while True:
                tastes = blocks.regroup(
                    counts, partial(_compute_block_log_lift, shares=shares)
                )
                # The number of split users is bounded, so they are safe to collect to the driver.
                split_assignments = _assign_best_groups(
                    blocks.split_evidence(tastes), groups
                )
                split_tastes = dict(
                    split_assignments.select("user_id", "taste").collect()
                )
                workspace.release(counts)
                counts = blocks.count(tastes, split_tastes)
                readers = blocks.unnamed_readers(counts)
                shares, previous_objective = (
                    _compute_group_shares(readers, groups),
                    objective,
                )
                objective = _total_log_lift(_compute_log_lift(readers, groups, shares))
                if objective - previous_objective <= tolerance * abs(objective):
                    break
                workspace.release(tastes)
            members = materialize(blocks.members(tastes, split_tastes))
            readers = materialize(blocks.readers(counts))
        return cls(history, members, readers, n_groups)

    def pooled(self) -> "TasteModel":
        """Return a popularity baseline model with all users in a single group."""
        members = self.members.withColumn("taste", lit(0))
        readers = self.readers.withColumn("readers", array("n_readers"))
        return TasteModel(self.history, members, readers, n_groups=1)

    def scores(self) -> DataFrame:
        """Return ``taste``, ``isbn`` and ``score`` for every group and every book with a reader."""
        member_counts = dict(self.members.groupBy("taste").count().collect())
        group_sizes = lit(
            [member_counts.get(group, 0) for group in range(self.n_groups)]
        )
        prior = _PRIOR_READERS * col("n_readers") / max(1, sum(member_counts.values()))
        score = (col("in_group") + prior) / (get(group_sizes, "taste") + _PRIOR_READERS)
        readers_by_group = posexplode("readers").alias("taste", "in_group")
        return self.readers.select("*", readers_by_group).select(
            "taste", "isbn", score.alias("score")
        )

    def recommend(self, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unread books by score, or all of them if fewer exist."""
        scores = self.scores()
        # The shortlists have a fixed length and number, so they are safe to broadcast.
        shortlists = top_k_per_group(
            scores, "taste", [desc("score"), "isbn"], _SHORTLIST
        )
        top_books = materialize(shortlists.withColumnRenamed("place", "rank"))
        users = materialize(self._unread_ranks(top_books, k))
        has_enough_candidates = size("ranks") == k
        shortlist_recommendations = (
            users.filter(has_enough_candidates)
            .select("user_id", "taste", posexplode("ranks").alias("position", "rank"))
            .join(broadcast(top_books), ["taste", "rank"])
            .select("user_id", (col("position") + 1).alias("place"), "isbn", "score")
        )
        fallback_users = users.filter(~has_enough_candidates).drop("ranks")
        if fallback_users.isEmpty():
            return shortlist_recommendations
        return shortlist_recommendations.unionByName(
            self._walk_whole_ranking(fallback_users, scores, k)
        )

    def hit_rates(self, holdout_events: DataFrame, k: int = 10) -> DataFrame:
        """Compute the hit rate at ``k`` for this model and for the popularity baseline.

        Only known users with a holdout event for a known, previously unread book are evaluated.
        """
        join_keys = ["user_id", "isbn"]
        new_reads = (
            holdout_events.select(*join_keys)
            .distinct()
            .join(self.history, join_keys, "anti")
        )
        for lookup_table, key in ((self.members, "user_id"), (self.readers, "isbn")):
            new_reads = lookup_join(
                new_reads, lookup_table.select(key), key, "semi", holdout_events
            )
        new_reads = materialize(new_reads)
        user_salting = Salting.measure(new_reads, "user_id")

        def compute_hit_rate(method: str, model: TasteModel) -> DataFrame:
            n_users = count_distinct("user_id")
            n_hits = count_distinct(when(col("pick") == col("isbn"), col("user_id")))
            # Join on user only, so each user's rows stay together and compress well in the shuffle.
            recommendations = model.recommend(k).select(
                "user_id", col("isbn").alias("pick")
            )
            return user_salting.join(
                new_reads, recommendations.hint("merge"), "left"
            ).agg(
                lit(method).alias("method"),
                n_users.alias("n_users"),
                n_hits.alias("n_hits"),
                try_divide(n_hits, n_users).alias("hit_rate"),
            )

        return compute_hit_rate("taste_groups", self).unionByName(
            compute_hit_rate("popularity", self.pooled())
        )

    def _unread_ranks(self, top_books: DataFrame, k: int) -> DataFrame:
        """Return each member with the first ``k`` unread ``ranks`` on their group's shortlist."""
        # This leaves at most one row per user and shortlisted book, so there are no hot keys.
        shortlist_history = self.history.join(broadcast(top_books), "isbn", "semi")
        rank_bit = call_function("shiftleft", lit(1).cast("long"), col("rank") - 1)
        read_bitmasks = (
            self.members.join(shortlist_history, "user_id", "left")
            .join(broadcast(top_books), ["taste", "isbn"], "left")
            .groupBy(*self.members.columns)
            .agg(coalesce(bit_or(rank_bit), lit(0)).alias("read"))
        )
        ranks = sequence(lit(1), least(bit_count("read") + k, lit(_SHORTLIST)))
        unread_ranks = F.filter(ranks, lambda rank: getbit("read", rank - 1) == 0)
        return read_bitmasks.select(
            *self.members.columns, F.slice(unread_ranks, 1, k).alias("ranks")
        )

    def _walk_whole_ranking(
        self, users: DataFrame, scores: DataFrame, k: int
    ) -> DataFrame:
        """Return each user's top ``k`` unread books from their group's full ranking.

        For a user who has read ``n`` books, only the first ``n + k`` ranks need to be scanned.
        """
        n_books = self.readers.count()
        group_scores = scores.join(broadcast(users.select("taste").distinct()), "taste")
        numbered_scores = running_totals(
            group_scores.withColumn("rows", lit(1)),
            ["taste", desc("score"), "isbn"],
            "rows",
        )
        rank = (col("running_rows") - 1) % n_books + 1
        join_key = struct("taste", "rank").alias("step")
        ranking = numbered_scores.withColumn("rank", rank).select(
            join_key, "rank", "isbn", "score"
        )

        max_rank = col("n_read") + k
        chunk_ranks = sequence("start", least(col("start") + _STRETCH - 1, max_rank))
        candidate_ranks = (
            users.withColumn(
                "start", explode(sequence(lit(1), max_rank, lit(_STRETCH)))
            )
            .repartition(
                settings.get_fixed_partition_count(users.sparkSession),
                "user_id",
                "start",
            )
            .select("user_id", "taste", explode(chunk_ranks).alias("rank"))
            .select("user_id", join_key)
        )
        candidates = salted_join(candidate_ranks, ranking.hint("merge"), "step")
        user_history = lookup_join(
            self.history, users.select("user_id"), "user_id", "semi"
        )
        unread_candidates = candidates.join(user_history, ["user_id", "isbn"], "anti")
        recommendations = top_k_per_group(unread_candidates, "user_id", ["rank"], k)
        return recommendations.select("user_id", "place", "isbn", "score")


def _compute_group_shares(readers: DataFrame, groups: Sequence[int]) -> list[float]:
    """Return each group's smoothed share of all reads."""
    read_counts = readers.agg(
        *(total(col("readers")[group]) for group in groups)
    ).first()
    return [(count + 1) / (sum(read_counts) + len(groups)) for count in read_counts]


def _compute_log_lift(
    readers: DataFrame, groups: Sequence[int], shares: list[float] | None = None
) -> DataFrame:
    """Add ``evidence``, each book's scaled log lift per group relative to all users."""

    def log_lift(group_readers: Column, share: Column) -> Column:
        lift = (group_readers / share + _PRIOR_READERS) / (
            col("n_readers") + _PRIOR_READERS
        )
        return (ln(lift) * _EVIDENCE_SCALE).cast("int")

    log_lifts = zip_with(
        "readers", lit(shares or _compute_group_shares(readers, groups)), log_lift
    )
    return readers.withColumn("evidence", log_lifts)


def _compute_block_log_lift(readers: np.ndarray, shares: list[float]) -> np.ndarray:
    """Compute the same log lift as :func:`_compute_log_lift` from a matrix of counts.

    This runs after the shuffle, because counts are much cheaper to shuffle than log lifts.
    """
    lift = readers / shares + _PRIOR_READERS
    lift /= readers.sum(axis=1, keepdims=True) + _PRIOR_READERS
    return (np.log(lift, out=lift) * _EVIDENCE_SCALE).astype(np.int32)


def _total_log_lift(log_lifts: DataFrame) -> float:
    """Sum the log lift of every read under its reader's assigned group."""
    by_group = log_lifts.select(inline(arrays_zip("readers", "evidence")))
    return by_group.agg(total(col("readers") * col("evidence").cast("double"))).first()[
        0
    ]


def _assign_best_groups(user_log_lifts: DataFrame, groups: Sequence[int]) -> DataFrame:
    group_scores = array(*(F.sum(col("evidence")[group]) for group in groups))
    best_group = array_position("sums", array_max("sums")) - 1
    return (
        user_log_lifts.groupBy("user_id")
        .agg(F.count("*").alias("n_read"), group_scores.alias("sums"))
        .select("user_id", "n_read", best_group.cast("int").alias("taste"))
    )
