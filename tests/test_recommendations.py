"""Feed recommendations against a plain computation, and how few posts they look at."""

import random
from itertools import combinations

from pulsemetrics.operators.recommendations import further_posts, post_recommendations
from tests.helpers import feed_rows


def plain_recommendations(rows, k):
    likes, seen = {}, {}
    for user, action, post in rows:
        seen.setdefault(user, set()).add(post)
        if action == "like":
            likes.setdefault(post, set()).add(user)
    similar = {}
    for a, b in combinations(likes, 2):
        if (common := len(likes[a] & likes[b])) >= 2:
            similar[a, b] = similar[b, a] = common / len(likes[a] | likes[b])
    out = []
    for user, own in seen.items():
        scores = {}
        for (liked, other), score in similar.items():
            if user in likes[liked] and other not in own:
                scores[other] = max(score, scores.get(other, 0))
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(user, rank, post, round(score, 9)) for rank, (post, score) in enumerate(best, 1)]
    return sorted(out)


def test_short_rankings_equal_a_plain_computation(spark):
    """With few places, many posts lie beyond the first places of each liked one."""
    draw = random.Random(5)
    rows = [(draw.randrange(30), draw.choice(["like", "view"]), int(40 * draw.random() ** 2)) for _ in range(500)]
    rows += [(99, "like", post) for post in range(38)]
    time, rest = "2024-03-01 10:00:00", ("iOS", 0, 30, "organic", 0)
    feed = feed_rows(spark, [(user, action, time, *rest, post) for user, action, post in rows])
    for k in (1, 3):
        found = sorted((r["user_id"], r["rank"], r["post_id"], round(r["score"], 9)) for r in post_recommendations(feed, k).collect())
        assert found == plain_recommendations(rows, k)


def test_only_posts_that_can_enter_the_ranking_are_looked_at(spark):
    """User 1 has two good posts already, so of 50 others only the better one counts; user 2 has one."""
    likes = spark.createDataFrame([(1, 7), (2, 7)], "user_id long, post_id long")
    places = [(7, 100 + i, 0.9 if i == 2 else 0.1, i + 1) for i in range(52)]
    similar = spark.createDataFrame(places, "post_id long, other long, score double, place int")
    near = spark.createDataFrame([(1, 1, 5, 0.8), (1, 2, 6, 0.5), (2, 1, 5, 0.8)], "user_id long, rank int, post_id long, score double")
    seen = likes.unionByName(spark.sql("select explode(array(1L, 2L)) as user_id, id as post_id from range(60)").where("post_id <> 7"))
    found = further_posts(likes, similar, seen, near, 2).groupBy("user_id").count().collect()
    assert {r["user_id"]: r["count"] for r in found} == {1: 1, 2: 50}
