"""The ranking of unseen posts that the feed's A/B tests try out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemetrics.jobs import common
from pulsemetrics.operators import recommendations


def post_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen posts for every user, by similarity to the posts that the user liked."""
    return recommendations.post_recommendations(common.feed(spark, tables_dir))


POST_RECOMMENDATIONS_SQL = """
WITH l AS (SELECT DISTINCT user_id, post_id FROM feed_actions WHERE action = 'like'),
n AS (SELECT post_id, count(*) AS n FROM l GROUP BY 1),
c AS (SELECT a.post_id AS p, b.post_id AS q, count(*) AS c FROM l a JOIN l b ON a.user_id = b.user_id AND a.post_id <> b.post_id
      GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p, q, c / (x.n + y.n - c) AS score FROM c JOIN n x ON x.post_id = p JOIN n y ON y.post_id = q),
u AS (SELECT user_id, q AS post_id, max(score) AS score FROM l JOIN s ON p = post_id GROUP BY ALL),
r AS (SELECT u.*, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id) AS rank
      FROM u ANTI JOIN feed_actions USING (user_id, post_id))
SELECT user_id, CAST(rank AS INT) AS rank, post_id, score FROM r WHERE rank <= 10"""
