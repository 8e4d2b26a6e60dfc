"""Exact item-item cosine similarity between books, based on the users who rated both.

Generating all book pairs per user is quadratic in the size of the most active account. Prefix
filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007) avoids that
without losing any pairs or ratings:

1. Users are ordered by how many books they rated. Each book's ``min_common - 1`` most active
   readers form its suffix (``held_back``) and the rest form its prefix. The least active of
   ``min_common`` shared readers is in both prefixes, so pairing the prefixes finds every
   qualifying pair.
2. The shared readers not yet counted for a pair are all in one book's suffix: the one that starts
   with the less active reader. These few readers are looked up in the other book's ratings.
3. Pairs of books that were each rated by at least ``min_common`` bulk accounts are scored tile by
   tile in :mod:`shelfsight.operators.bulk_similarity`, without enumerating them as rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from shelfsight import settings
from shelfsight.functions.numbers import rounded_sort_key
from shelfsight.operators.bulk_similarity import COSINE_DECIMALS, find_top_neighbors
from shelfsight.operators.joins import Salting, fits_broadcast, sample_keys, lookup_join
from shelfsight.operators.ranking import (
    running_totals,
    top_k_per_group,
    with_ordered_ids,
)
from shelfsight.operators.ratings import filter_explicit_ratings
from shelfsight.sources.scratch import Workspace, materialize

# Users who rated more books than this are treated as bulk accounts.
MAX_BOOKS_PER_READER = 256
TILE_SIZE = 1024


def similar_books(
    ratings: DataFrame,
    k: int = 10,
    min_common: int = 3,
    max_shelf: int = MAX_BOOKS_PER_READER,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each book's ``k`` nearest neighbors with at least ``min_common`` shared readers.

    A user's value for a book is the mean of their explicit (above 0) ratings of it.
    """
    with Workspace(ratings.sparkSession) as workspace:
        rating_entries = _build_rating_entries(ratings, max_shelf, workspace)
        books = _index_books(rating_entries, min_common)
        indexed_entries = lookup_join(
            rating_entries, books.drop("held_back"), "isbn"
        ).drop("isbn")
        entries = workspace.store_split(indexed_entries, "is_bulk")
        is_candidate_entry = (col("reader") <= col("last_paired")) & ~col("is_bulk")
        pairs = workspace.store_split(
            _generate_candidate_pairs(entries.filter(is_candidate_entry)), "is_tiled"
        )
        untiled_pairs = pairs.filter(~col("is_tiled"))
        scored = _score_pairs(untiled_pairs, books, entries, min_common, workspace)
        if not books.filter("is_tiled").isEmpty():
            tile_positions = workspace.store(
                _assign_tile_positions(books.filter("is_tiled"), tile_size)
            )
            tiled_inputs = _join_tile_positions(
                entries.filter("is_bulk"), pairs.filter("is_tiled"), tile_positions
            )
            scored = scored.unionByName(
                find_top_neighbors(*tiled_inputs, k, min_common, tile_size)
            )
        order = [rounded_sort_key("cosine", COSINE_DECIMALS).desc(), "other_isbn"]
        return materialize(top_k_per_group(scored, "isbn", order, k))


def _build_rating_entries(
    ratings: DataFrame, max_shelf: int, workspace: Workspace
) -> DataFrame:
    """Return ``reader``, ``is_bulk``, ``isbn`` and ``value``. Reader IDs increase with activity."""
    mean_ratings = workspace.store(
        filter_explicit_ratings(ratings)
        .groupBy("user_id", "isbn")
        .agg(avg("book_rating").alias("value"))
    )
    readers = with_ordered_ids(
        mean_ratings.groupBy("user_id").count(), ["count", "user_id"], "reader"
    )
    readers = readers.withColumn("is_bulk", col("count") > max_shelf).drop("count")
    return workspace.store(
        lookup_join(mean_ratings, readers, "user_id").drop("user_id")
    )


def _index_books(entries: DataFrame, min_common: int) -> DataFrame:
    """Assign IDs to books with at least ``min_common`` readers, ordered by first suffix reader.

    ``held_back`` is a book's suffix and ``last_paired`` is the most active reader in its prefix.
    ``is_tiled`` is true if that reader is a bulk account.
    """
    norms = entries.groupBy("isbn").agg(
        sqrt(F.sum(col("value") * col("value"))).alias("norm")
    )

    def get_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column))).alias(column)

    top_readers = [
        struct(get_at_rank(rank, "reader"), get_at_rank(rank, "value"))
        for rank in range(min_common, 0, -1)
    ]
    books = materialize(
        top_k_per_group(entries, "isbn", [desc("reader")], min_common)
        .groupBy("isbn")
        .agg(
            top_readers[0]["reader"].alias("last_paired"),
            F.slice(array(*top_readers), 2, min_common - 1).alias("held_back"),
            get_at_rank(min_common, "is_bulk").alias("is_tiled"),
        )
        .filter(col("last_paired").isNotNull())
        .join(norms, "isbn")
    )
    first_suffix_reader = get("held_back", 0)["reader"]
    return with_ordered_ids(books, [first_suffix_reader, "isbn"], "book")


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Compute the partial ``n_common`` and ``dot`` product for book pairs ``a < b``.

    Expects a bounded number of entries per reader.
    """
    # Use a fixed partition count: this small input explodes into more rows than Spark can estimate.
    by_reader = entries.repartition(
        settings.get_fixed_partition_count(entries.sparkSession), "reader"
    )
    return (
        by_reader.groupBy("reader")
        .agg(collect_list(struct("book", "value", "is_tiled")).alias("shelf"))
        .select(inline("shelf").alias("a", "value_a", "a_is_tiled"), "shelf")
        .select(
            "a",
            "value_a",
            "a_is_tiled",
            inline("shelf").alias("b", "value_b", "b_is_tiled"),
        )
        .filter(col("a") < col("b"))
        .groupBy("a", "b", (col("a_is_tiled") & col("b_is_tiled")).alias("is_tiled"))
        .agg(
            count("*").alias("n_common"),
            F.sum(col("value_a") * col("value_b")).alias("dot"),
        )
    )


def _score_pairs(
    pairs: DataFrame,
    books: DataFrame,
    entries: DataFrame,
    min_common: int,
    workspace: Workspace,
) -> DataFrame:
    """Score candidate pairs by looking up ``a``'s suffix readers in ``b``'s ratings.

    Pairs are pruned as soon as they can no longer reach ``min_common`` shared readers.
    """
    suffixes = books.select(col("book").alias("a"), "held_back")
    b_entries = entries.select(
        struct("reader", col("book").alias("b")).alias("entry"), "value"
    )
    can_broadcast_books = fits_broadcast(suffixes)
    can_broadcast_entries = fits_broadcast(b_entries)
    book_salting = entry_salting = None
    if not (can_broadcast_books and can_broadcast_entries):
        book_salting, entry_salting = _build_saltings(pairs, suffixes, workspace)
    pairs = lookup_join(
        pairs, suffixes, "a", fits=can_broadcast_books, salting=book_salting
    )
    for n_lookups in range(1, min_common):
        a_entry = get("held_back", n_lookups - 1)
        keyed_pairs = pairs.withColumn(
            "entry", struct(a_entry["reader"].alias("reader"), "b")
        )
        pairs = (
            lookup_join(
                keyed_pairs,
                b_entries,
                "entry",
                "left",
                fits=can_broadcast_entries,
                salting=entry_salting,
            )
            .withColumn(
                "n_common", col("n_common") + col("value").isNotNull().cast("long")
            )
            .withColumn(
                "dot", col("dot") + a_entry["value"] * coalesce("value", lit(0.0))
            )
            .drop("entry", "value")
            .filter(col("n_common") > n_lookups)
        )
    qualified_pairs = workspace.store(pairs.select("a", "b", "n_common", "dot"))
    symmetric_pairs = array(
        struct(col("isbn_a").alias("isbn"), col("isbn_b").alias("other_isbn")),
        struct(col("isbn_b").alias("isbn"), col("isbn_a").alias("other_isbn")),
    )
    return _with_cosines(qualified_pairs, books, "isbn").select(
        inline(symmetric_pairs), "n_common", "cosine"
    )


def _build_saltings(
    pairs: DataFrame, suffixes: DataFrame, workspace: Workspace
) -> tuple[Salting, Salting]:
    """Build saltings for the hot ``a`` and ``entry`` keys of all lookups in one scan of pairs."""
    sample = workspace.store(sample_keys(pairs.select("a", "b")))
    readers = sample.join(suffixes, "a").select(
        explode("held_back.reader").alias("reader"), "b"
    )
    lookup_keys = readers.select(struct("reader", "b").alias("entry"))
    return Salting.from_sample(sample, "a"), Salting.from_sample(lookup_keys, "entry")


def _with_cosines(pairs: DataFrame, books: DataFrame, column: str) -> DataFrame:
    """Add ``cosine`` and both books' ``column``, suffixed with ``_a`` and ``_b``, to each pair."""
    joined = pairs
    book_lookup = books.select("book", "norm", column)
    can_broadcast = fits_broadcast(book_lookup)
    for side in "ab":
        side_lookup = book_lookup.toDF(side, f"norm_{side}", f"{column}_{side}")
        joined = lookup_join(
            joined, side_lookup, side, keys_like=pairs, fits=can_broadcast
        )
    return joined.withColumn("cosine", col("dot") / (col("norm_a") * col("norm_b")))


def _assign_tile_positions(books: DataFrame, tile_size: int) -> DataFrame:
    """Assign each book a tile position (``seat``), co-locating books by most active readers."""
    unit_counts = books.select(
        "book", "isbn", "norm", "last_paired", lit(1).alias("books")
    )
    tile = floor((col("running_books") - 1) / tile_size)
    slot = row_number().over(Window.partitionBy(tile).orderBy("isbn")) - 1
    tile_position = struct(tile.alias("tile"), slot.alias("slot"), "isbn").alias("seat")
    return running_totals(unit_counts, ["last_paired", "book"], "books").select(
        "book", "norm", tile_position
    )


def _join_tile_positions(
    entries: DataFrame, pairs: DataFrame, tile_positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    normalized = entries.select(
        "reader", "book", (col("value") / col("norm")).alias("value")
    )
    return lookup_join(normalized, tile_positions.drop("norm"), "book"), _with_cosines(
        pairs, tile_positions, "seat"
    )
