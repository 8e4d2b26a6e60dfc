"""A cached user-book link table for iterative models that alternate between users and books."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfsight import settings
from shelfsight.operators.joins import Salting, fits_broadcast


class Links:
    """Rows with ``user_id`` and ``isbn``, cached for repeated joins on either key.

    The rows are salted, repartitioned, sorted and cached at most once per join key, so each join
    shuffles only the other side. Materialize the final result before leaving the ``with`` block.
    """

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self._arrangements: dict[str, tuple[DataFrame, Salting]] = {}

    def __enter__(self) -> "Links":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached, _ in self._arrangements.values():
            cached.unpersist()

    def with_users(self, users: DataFrame) -> DataFrame:
        """Inner join the links to a table with one row per ``user_id``."""
        return self._merge(users, "user_id")

    def with_books(self, books: DataFrame) -> DataFrame:
        """Inner join the links to a materialized table with one row per ``isbn``.

        If ``books`` can be broadcast, the result is already partitioned for grouping by user.
        """
        if fits_broadcast(books):
            links_by_user, _ = self._arranged_by("user_id")
            return links_by_user.join(broadcast(books), "isbn").drop("_salt")
        return self._merge(books, "isbn")

    def _merge(self, other: DataFrame, join_key: str) -> DataFrame:
        partitioned, salting = self._arranged_by(join_key)
        replicated = salting.copy(other).hint("merge")
        return partitioned.join(replicated, salting.join_columns).drop("_salt")

    def _arranged_by(self, join_key: str) -> tuple[DataFrame, Salting]:
        if join_key not in self._arrangements:
            salting = Salting.measure(self._rows, join_key)
            n_partitions = settings.get_fixed_partition_count(self._rows.sparkSession)
            partitioned = salting.deal(self._rows).repartition(
                n_partitions, *salting.join_columns
            )
            cached = partitioned.sortWithinPartitions(*salting.join_columns).persist()
            self._arrangements[join_key] = cached, salting
        return self._arrangements[join_key]
