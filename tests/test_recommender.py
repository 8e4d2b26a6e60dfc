import math
import random
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfsight import settings
from shelfsight.models import recommender
from shelfsight.sources.tables import RATINGS_SCHEMA, read_table, read_tables
from tests.support import (
    assert_rows,
    track_bytes_moved,
    track_rows_moved,
    make_df,
    overridden,
)


def group_books_by_user(df):
    books = defaultdict(set)
    for row in df.collect():
        books[row.user_id].add(row.isbn)
    return books


@pytest.mark.parametrize("shortlist", [8, 64])
def test_recommendations_match_brute_force_top_unread_books(
    spark, odd_dir, monkeypatch, shortlist
):
    monkeypatch.setattr(recommender, "_SHORTLIST", shortlist)
    monkeypatch.setattr(recommender, "_STRETCH", 4)
    ratings = read_table(spark, odd_dir, "ratings")
    model = recommender.TasteModel.fit(ratings, n_groups=3, tolerance=1.0)
    assignments = dict(model.members.select("user_id", "taste").collect())
    ranked = sorted(model.scores().collect(), key=lambda row: (-row.score, row.isbn))
    expected = []
    for user, history in group_books_by_user(ratings.dropna()).items():
        unread = [
            row
            for row in ranked
            if row.taste == assignments[user] and row.isbn not in history
        ]
        expected += [
            (user, rank, row.isbn, row.score) for rank, row in enumerate(unread[:5], 1)
        ]
    assert min(Counter(row[0] for row in expected).values()) < 5
    assert_rows(model.recommend(5), expected)


def test_hit_rate_beats_popularity_baseline(spark, data_dir):
    ratings, feed = read_tables(spark, data_dir, "ratings", "rating_feed")
    model = recommender.TasteModel.fit(ratings)
    history = group_books_by_user(ratings.dropna())
    model_recs = group_books_by_user(model.recommend())
    assert model_recs.keys() == history.keys()
    assert all(len(model_recs[user] - history[user]) == 10 for user in history)

    reader_counts = Counter(isbn for books in history.values() for isbn in books)
    popular = sorted(reader_counts, key=lambda isbn: (-reader_counts[isbn], isbn))
    baseline_recs = {
        u: set(islice((b for b in popular if b not in history[u]), 10)) for u in history
    }
    future_books = group_books_by_user(feed)
    held_out = {
        user: future_books[user] & reader_counts.keys() - history[user]
        for user in history
    }
    n_users = sum(map(bool, held_out.values()))
    model_hits, baseline_hits = (
        sum(bool(recs[user] & held_out[user]) for user in history)
        for recs in (model_recs, baseline_recs)
    )
    assert model_hits > baseline_hits
    hits_by_method = {"taste_groups": model_hits, "popularity": baseline_hits}
    assert_rows(
        model.hit_rates(feed),
        [(m, n_users, n, n / n_users) for m, n in hits_by_method.items()],
    )


def test_clustering_runs_until_assignments_converge(spark, data_dir):
    model = recommender.TasteModel.fit(
        read_table(spark, data_dir, "ratings"), n_groups=4
    )
    with_log_lift = model.history.join(
        recommender._compute_log_lift(model.readers, range(4)), "isbn"
    )
    reassigned = recommender._assign_best_groups(with_log_lift, range(4))
    assert reassigned.exceptAll(model.members).count() < 0.01 * model.members.count()


def cluster_users_brute_force(history, n_groups, tolerance):
    groups = range(n_groups)
    popularity = Counter(b for books in history.values() for b in books)
    seeds = sorted(popularity, key=lambda isbn: (-popularity[isbn], isbn))[:n_groups]

    def compute_counts_and_log_lift(assignments):
        counts = {isbn: [0] * n_groups for isbn in popularity}
        for user, group in assignments.items():
            for isbn in history[user]:
                counts[isbn][group] += 1
        totals = list(map(sum, zip(*counts.values())))
        shares = [(total + 1) / (sum(totals) + n_groups) for total in totals]
        return counts, {
            isbn: [
                int(math.log((n / s + 50) / (sum(row) + 50)) * 1e6)
                for n, s in zip(row, shares)
            ]
            for isbn, row in counts.items()
        }

    _, log_lift = compute_counts_and_log_lift(
        {u: g for g in groups for u in history if seeds[g] in history[u]}
    )
    objective = -math.inf
    while True:
        assignments = {
            u: max(groups, key=lambda g: sum(log_lift[b][g] for b in history[u]))
            for u in history
        }
        (counts, log_lift), prev_objective = (
            compute_counts_and_log_lift(assignments),
            objective,
        )
        objective = sum(counts[b][g] * log_lift[b][g] for b in counts for g in groups)
        if objective - prev_objective <= tolerance * abs(objective):
            return assignments, counts


def test_clustering_matches_brute_force_with_skewed_books_and_users(spark):
    rng = random.Random(0)
    rows = [(f"u{u}", "bestseller", 0.0) for u in range(1200)]
    rows += [
        (f"u{u % 1500}", f"b{u % 3 + 3 * rng.randrange(200)}", 5.0) for u in range(6000)
    ]
    rows += [
        (f"bulk{u}", f"b{b}", 0.0)
        for u in range(4)
        for b in rng.sample(range(700), 400)
    ]
    ratings = make_df(spark, rows, RATINGS_SCHEMA)
    with overridden(spark, {settings.ROWS_PER_KEY: "20"}):
        model = recommender.TasteModel.fit(ratings, n_groups=3, tolerance=0.1)
    history = group_books_by_user(ratings)
    assignments, counts = cluster_users_brute_force(history, 3, 0.1)
    assert max(counts["bestseller"]) > 255
    assert_rows(
        model.members,
        [(user, len(history[user]), assignments[user]) for user in history],
    )
    assert_rows(model.readers, [(isbn, sum(row), row) for isbn, row in counts.items()])


def generate_ratings(spark, n_rows):
    user_id = col("id") % (n_rows // 10)
    isbn = pmod(xxhash64("id"), lit(2000))
    columns = user_id.cast("string"), isbn.cast("string"), lit(0.0)
    return spark.range(n_rows).select(*columns).toDF("user_id", "isbn", "book_rating")


def test_iterations_do_not_shuffle_history_when_books_exceed_broadcast_limit(spark):
    n_rows = 200_000
    with overridden(spark, {settings.BROADCAST_BYTES: "0"}), track_rows_moved(
        spark
    ) as shuffle_rows:
        recommender.TasteModel.fit(
            generate_ratings(spark, n_rows), n_groups=4, tolerance=1.0
        )
    assert sum(shuffle_rows) < 3 * n_rows


def test_hit_rates_shuffle_few_bytes_per_recommendation(spark):
    n_users, k = 10_000, 40
    ratings = generate_ratings(spark, 10 * n_users)
    model = recommender.TasteModel.fit(ratings, n_groups=2, tolerance=math.inf)
    held_out = ratings.withColumn(
        "isbn", ((col("isbn").cast("int") + 1) % 2000).cast("string")
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        hit_rates = model.hit_rates(held_out, k)
        with track_bytes_moved(spark) as shuffle_bytes:
            assert [row.n_users for row in hit_rates.collect()] == [n_users, n_users]
    assert max(shuffle_bytes) < 9 * n_users * k
