"""Feed recommendations: unseen posts that are liked by the same people as a user's liked posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import is_like
from pulsemetrics.session import materialize


def similar_posts(likes: DataFrame, min_common: int = 2) -> DataFrame:
    """(post_id, other, score) in both directions for posts with ``min_common`` common likers.

    ``likes`` has one row per user and post. The score is the number of users who liked both,
    divided by those who liked either.

    The ``min_common - 1`` users with the most likes form no pairs. Two posts that only they
    have in common aren't similar anyway, and for other posts they are counted by a list on
    each post. So an account that likes everything doesn't pair all posts with each other.
    """
    most = likes.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(min_common - 1)
    marked = likes.join(F.broadcast(most.select("user_id", F.lit(True).alias("heavy"))), "user_id", "left")
    posts = marked.groupBy("post_id").agg(
        F.count("*").alias("likers"), F.collect_list(F.when(F.col("heavy"), F.col("user_id"))).alias("heavy")
    )
    usual = marked.where("heavy is null").select("user_id", "post_id")
    pairs = usual.join(usual.withColumnRenamed("post_id", "other"), "user_id").where("post_id < other")
    pairs = pairs.groupBy("post_id", "other").agg(F.count("*").alias("common"))
    others = posts.select(F.col("post_id").alias("other"), F.col("likers").alias("other_likers"), F.col("heavy").alias("other_heavy"))
    common = F.col("common") + F.size(F.array_intersect("heavy", "other_heavy"))
    both = pairs.join(posts, "post_id").join(others, "other").withColumn("common", common).where(F.col("common") >= min_common)
    score = F.col("common") / (F.col("likers") + F.col("other_likers") - F.col("common"))
    directions = F.array(F.struct("post_id", "other"), F.struct(F.col("other").alias("post_id"), F.col("post_id").alias("other")))
    return both.select(score.alias("score"), F.inline(directions)).select("post_id", "other", "score")


def best_unseen(found: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, post_id, score): each user's ``k`` best of the ``found`` posts that aren't in ``seen``."""
    known = seen.select("user_id", "post_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("seen"))
    rows = found.select("user_id", "post_id", "score", F.lit(False).alias("seen")).unionByName(known)
    posts = rows.groupBy("user_id", "post_id").agg(F.max("score").alias("score"), F.bool_or("seen").alias("seen"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "post_id")
    ranked = posts.where("not seen").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "post_id", "score")


def further_posts(likes: DataFrame, similar: DataFrame, seen: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """(user_id, post_id, score) from beyond the first ``k`` places that can still enter a user's ``near`` ranking.

    A user with ``k`` posts in ``near`` needs only those that come before the last of them.
    Of the posts similar to a liked one, the first k plus as many as the user has seen are
    enough: among them are k unseen ones, if there are as many.
    """
    last = near.where(F.col("rank") == k).select("user_id", F.col("score").alias("last_score"), F.col("post_id").alias("last_post"))
    reach = seen.groupBy("user_id").agg((F.count("*") + k).alias("reach")).join(last, "user_id", "left")
    found = likes.join(reach, "user_id").join(similar.where(F.col("place") > k), "post_id").where("place <= reach")
    found = found.where("last_score is null or score > last_score or (score = last_score and other < last_post)")
    return found.select("user_id", F.col("other").alias("post_id"), "score")


def post_recommendations(feed: DataFrame, k: int = 10, min_common: int = 2) -> DataFrame:
    """(user_id, rank, post_id, score): each user's ``k`` best posts without any feed row.

    A post's score for a user is its highest similarity to a post that the user liked; equal
    scores go by post_id. Users without candidates have no rows.

    The ``k`` posts most similar to each liked one give a first ranking. It shows which of the
    many others can still enter the final one, and only those are looked at.
    """
    seen = materialize(feed.groupBy("user_id", "post_id").agg(F.bool_or(is_like()).alias("liked")))
    likes = seen.where("liked").select("user_id", "post_id")
    order = Window.partitionBy("post_id").orderBy(F.desc("score"), "other")
    similar = materialize(similar_posts(likes, min_common).withColumn("place", F.row_number().over(order)))
    likes = likes.where("user_id is not null")
    first = likes.join(similar.where(F.col("place") <= k), "post_id").select("user_id", F.col("other").alias("post_id"), "score")
    near = materialize(best_unseen(first, seen, k))
    further = further_posts(likes, similar, seen, near, k)
    return best_unseen(further.unionByName(near.drop("rank")), seen, k)
