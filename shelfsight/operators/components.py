"""Connected components of the bipartite user-book rating graph.

The graph is contracted until no edges remain. Each pass merges every node into the lowest-ranked
node among itself and its neighbours. With a random ranking the graph shrinks by a constant factor
per pass, so even a long chain takes a logarithmic number of passes (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Neighbours are only aggregated, never
collected into adjacency lists.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfsight.functions.numbers import total
from shelfsight.operators.joins import lookup_join
from shelfsight.operators.ranking import with_ordered_ids
from shelfsight.operators.ratings import filter_explicit_ratings
from shelfsight.sources.scratch import Workspace, materialize

# The first passes rank nodes by popularity, since most of a real graph merges into its bestsellers.
_DEGREE_ORDERED_PASSES = 2


def book_components(ratings: DataFrame) -> DataFrame:
    """Return the ``component`` and component size for each book rated above 0.

    A component is identified by its smallest ISBN.
    """
    rating_edges = filter_explicit_ratings(ratings).select("user_id", "isbn")
    popularity = rating_edges.groupBy("isbn").count()
    books = with_ordered_ids(popularity, [desc("count"), "isbn"], "node").drop("count")
    encoded = lookup_join(rating_edges, books, "isbn").drop("isbn")

    # Merge each user into their most popular book so that only book nodes remain.
    users = materialize(encoded.groupBy("user_id").agg(F.min("node").alias("anchor")))
    edges = lookup_join(encoded, users, "user_id", keys_like=rating_edges).select(
        "node", "anchor"
    )
    user_counts = users.groupBy(col("anchor").alias("node")).agg(
        count("*").alias("n_anchored")
    )

    members = materialize(
        books.join(connected_components(edges), "node", "left")
        .join(user_counts, "node", "left")
        .select("isbn", "n_anchored", coalesce("root", "node").alias("root"))
    )
    components = members.groupBy("root").agg(
        F.min("isbn").alias("component"),
        count("*").alias("n_books"),
        total("n_anchored").alias("n_users"),
    )
    return lookup_join(
        members.drop("n_anchored"), materialize(components), "root"
    ).drop("root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given a two-column edge list of integer IDs.

    The root is a representative node shared by the whole component. Nodes with only self-loops are
    omitted.
    """
    with Workspace(edges.sparkSession) as workspace:
        mappings = []
        edges = workspace.store(_canonicalize_edges(edges.toDF("a", "b")))
        while not mappings or not edges.isEmpty():
            mappings.append(workspace.store(_choose_roots(edges, len(mappings))))
            contracted = workspace.store(
                _canonicalize_edges(_contract_edges(edges, mappings[-1]))
            )
            workspace.release(edges)
            edges = contracted

        roots = materialize(mappings.pop())
        for mapping in reversed(mappings):
            final_roots = roots.toDF("root", "later_root")
            resolved = lookup_join(mapping, final_roots, "root", "left").select(
                "node", coalesce("later_root", "root").alias("root")
            )
            roots = materialize(resolved)
    return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_roots(edges: DataFrame, pass_index: int) -> DataFrame:
    def get_rank(node_col: str) -> Column:
        if pass_index < _DEGREE_ORDERED_PASSES:
            return col(node_col)
        return xxhash64(lit(pass_index), node_col)

    candidate_root = when(get_rank("a") < get_rank("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), candidate_root.alias("offer")
        )
        .groupBy("node")
        .agg(min_by("offer", get_rank("offer")).alias("root"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    a_mapped = lookup_join(edges, mapping.toDF("a", "new_a"), "a")
    both_mapped = lookup_join(
        a_mapped, mapping.toDF("b", "new_b"), "b", keys_like=edges
    )
    return both_mapped.select(col("new_a").alias("a"), col("new_b").alias("b"))
