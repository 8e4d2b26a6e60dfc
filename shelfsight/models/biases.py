"""Baseline rating model: global mean plus user bias plus book bias."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
)

from shelfsight.models.links import Links
from shelfsight.operators.joins import lookup_join
from shelfsight.operators.ratings import filter_explicit_ratings
from shelfsight.sources.scratch import Workspace, materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

_ENTITY_KEYS = {"user": "user_id", "book": "isbn"}


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases. ``users`` and ``books`` hold the key, ``n_ratings`` and bias (``effect``)."""

    mean: float
    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        iterations: int | None = None,
        damping: float = 5.0,
        tolerance: float = 0.005,
    ) -> "BiasModel":
        """Alternately estimate book and user biases from ratings above 0, starting at zero bias.

        Each bias is the mean residual after subtracting the global mean and the other bias, with
        ``damping`` extra zero-residual ratings. This shrinks rare keys toward the global mean.

        Unless ``iterations`` is given, training continues until the RMS change in book biases,
        weighted by rating count, is below ``tolerance`` rating points.
        """
        if iterations is not None and iterations < 1:
            raise ValueError("at least one iteration is needed")
        explicit = filter_explicit_ratings(ratings).select(
            "user_id", "isbn", "book_rating"
        )
        mean = explicit.agg(avg("book_rating")).first()[0]
        if mean is None:
            mean = (LOWEST_RATING + HIGHEST_RATING) / 2

        def fit_bias(with_other_bias: DataFrame, key: str) -> DataFrame:
            residual_sum = F.sum(col("book_rating") - mean - col("effect"))
            return with_other_bias.groupBy(key).agg(
                F.count("*").alias("n_ratings"),
                (residual_sum / (F.count("*") + damping)).alias("effect"),
            )

        with Links(explicit) as links, Workspace(ratings.sparkSession) as workspace:
            books = workspace.store(
                fit_bias(explicit.withColumn("effect", lit(0.0)), "isbn")
            )
            for _ in range(1, iterations) if iterations else count():
                users = fit_bias(links.with_books(books), "user_id")
                previous, books = books, workspace.store(
                    fit_bias(links.with_users(users), "isbn")
                )
                if not iterations and _rms_change(previous, books) < tolerance:
                    break
                workspace.release(previous)
            users = fit_bias(links.with_books(books), "user_id")
            return cls(mean, materialize(users), materialize(books))

    def adjusted_means(self) -> DataFrame:
        """Return each user's mean rating adjusted for book bias, and each book's for user bias."""

        def to_means(biases: DataFrame, entity: str, key: str) -> DataFrame:
            return biases.select(
                lit(entity).alias("kind"),
                col(key).alias("item"),
                "n_ratings",
                (self.mean + col("effect")).alias("adjusted_mean"),
            )

        return to_means(self.users, "user", "user_id").unionByName(
            to_means(self.books, "book", "isbn")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clipped to the scale. Unknown users and books get zero bias."""
        prediction = self._estimate().alias("predicted_rating")
        return self._with_effects(pairs).select(*pairs.columns, prediction)

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Compute the RMSE of the model and of a global-mean baseline on held-out ratings.

        Returns one row per observed combination of ``user_known`` and ``book_known``.
        """
        joined = self._with_effects(ratings)

        def rmse(prediction: Column | float) -> Column:
            return sqrt(avg((col("book_rating") - prediction) ** 2))

        known_flags = (
            col(f"{entity}_effect").isNotNull().alias(f"{entity}_known")
            for entity in _ENTITY_KEYS
        )
        return joined.groupBy(*known_flags).agg(
            F.count("*").alias("n_ratings"),
            rmse(self._estimate()).alias("rmse"),
            rmse(self.mean).alias("rmse_of_mean"),
        )

    def _with_effects(self, pairs: DataFrame) -> DataFrame:
        joined = pairs
        for (entity, key), biases in zip(
            _ENTITY_KEYS.items(), (self.users, self.books)
        ):
            bias_lookup = biases.select(key, col("effect").alias(f"{entity}_effect"))
            joined = lookup_join(joined, bias_lookup, key, "left", keys_like=pairs)
        return joined

    def _estimate(self) -> Column:
        estimate = self.mean + sum(
            coalesce(f"{entity}_effect", lit(0.0)) for entity in _ENTITY_KEYS
        )
        return least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))


def _rms_change(previous: DataFrame, current: DataFrame) -> float:
    delta = col("effect") - col("earlier")
    mean_square = try_divide(
        F.sum(col("n_ratings") * delta * delta), F.sum("n_ratings")
    )
    joined = current.join(
        previous.select("isbn", col("effect").alias("earlier")), "isbn"
    )
    return joined.agg(sqrt(mean_square)).first()[0] or 0.0
