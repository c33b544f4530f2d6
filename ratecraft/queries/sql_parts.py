"""Common table expressions (CTEs) shared by the queries' reference SQL statements."""

RATINGS_CTE = """
latest AS (
    SELECT seq, user_id, activity_id AS item_id, rating, rated_at,
           count(*) OVER (PARTITION BY user_id, activity_id) AS n_versions
    FROM activity_ratings WHERE user_id IS NOT NULL AND activity_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, activity_id)),
ratings AS (SELECT * FROM latest WHERE rating BETWEEN 1 AND 5)"""

MERGED_RATINGS_CTE = """
feed AS (
    SELECT DISTINCT seq, user_id, activity_id AS item_id, rating, rated_at
    FROM rating_updates WHERE user_id IS NOT NULL AND activity_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, activity_id)),
merged AS (
    SELECT seq, user_id, item_id, rating, rated_at, 'kept' AS origin
    FROM ratings ANTI JOIN feed USING (user_id, item_id)
    UNION ALL
    SELECT feed.*, if(ratings.seq IS NULL, 'inserted', 'updated')
    FROM feed LEFT JOIN ratings USING (user_id, item_id) WHERE feed.rating BETWEEN 1 AND 5)"""

REQUESTS_CTE = """
requests AS (SELECT DISTINCT request_id, user_id, activity_id AS item_id FROM score_requests)"""

_TRAIN_TEST_CTE = """
train AS (SELECT * FROM sides WHERE split <> 'test'),
test AS (SELECT * FROM sides WHERE split = 'test')"""

RANDOM_SPLIT_CTE = f"""
sides AS (
    SELECT user_id, item_id, rating,
           if(row_number() OVER (ORDER BY md5('42:' || user_id || ':' || item_id))
              <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
    FROM ratings), {_TRAIN_TEST_CTE}"""

TEMPORAL_SPLIT_CTE = f"""
cut AS (
    SELECT *, if(row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS LAST, item_id)
                 <= 4 * count(*) OVER (PARTITION BY user_id) // 5, 'train', 'test') AS split
    FROM latest),
sides AS (
    SELECT user_id, item_id, rating, split FROM cut SEMI JOIN catalog USING (item_id)
    WHERE rated_at IS NOT NULL AND rating BETWEEN 1 AND 5), {_TRAIN_TEST_CTE}"""

FILM_HOLDOUT_CTE = f"""
sides AS (
    SELECT *, if(row_number() OVER (PARTITION BY user_id ORDER BY seq) BETWEEN 11 AND 20,
                 'test', 'base') AS split
    FROM film_ratings), {_TRAIN_TEST_CTE}"""

FILM_FOLDS_CTE = """
folds AS (
    SELECT *, (5 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () + 1)::INT AS fold
    FROM film_ratings)"""

ALPHAS_CTE = "alphas AS (SELECT step / 10 AS alpha FROM range(11) AS steps (step))"


def latest_listings_cte(cte_name: str, table: str) -> str:
    """Build a CTE that selects the latest listing per item in `table`, if valid."""
    return f"""
{cte_name} AS (
    SELECT * REPLACE (coalesce(description, '') AS description)
    FROM (SELECT DISTINCT * FROM {table} WHERE item_id IS NOT NULL
          QUALIFY seq = max(seq) OVER (PARTITION BY item_id))
    WHERE isfinite(price) AND isfinite(duration))"""


CATALOG_CTE = latest_listings_cte("catalog", "activities")


def clip_score_sql(score_expr: str) -> str:
    return f"CASE WHEN {score_expr} < 1 THEN 1 WHEN {score_expr} > 5 THEN 5 ELSE {score_expr} END"


def clipped_rmse_sql(score_expr: str) -> str:
    return f"sqrt(avg(pow({clip_score_sql(score_expr)} - rating, 2)))"


BLEND_RMSE_SQL = clipped_rmse_sql("item_score + alpha * (user_score - item_score)")
AVERAGE_RMSE_SQL = clipped_rmse_sql("(user_score + item_score) / 2")


def similarity(entity_type: str, ratings_table: str) -> str:
    """Build CTEs for mean-centered cosine similarity, with both orderings of each pair.

    Defines `{entity_type}_means`, `{entity_type}_cells` and `{entity_type}_similarity`.
    """
    other_type = "item" if entity_type == "user" else "user"
    return f"""
{entity_type}_means AS (
    SELECT {entity_type}_id AS entity, if(min(rating) = max(rating), min(rating), avg(rating)) AS mean
    FROM {ratings_table} GROUP BY ALL),
{entity_type}_cells AS (
    SELECT entity, {other_type}_id AS other, rating - mean AS residual,
           sqrt(sum(pow(rating - mean, 2)) OVER (PARTITION BY entity)) AS norm
    FROM {ratings_table} JOIN {entity_type}_means ON entity = {entity_type}_id),
{entity_type}_similarity AS (
    SELECT a.entity, b.entity AS neighbor, count(*) AS n_common,
           coalesce(round(sum(a.residual * b.residual) / nullif(max(a.norm * b.norm), 0), 9), 0)
               + 0 AS similarity
    FROM {entity_type}_cells a JOIN {entity_type}_cells b USING (other) GROUP BY ALL)"""


def neighbor_offsets_cte(
    entity_type: str, pairs_table: str, neighbors_table: str | None = None
) -> str:
    """Build CTEs for the neighbor-based rating offset of each pair in `pairs_table`.

    `{entity_type}_voters` ranks the neighbors by similarity, and `{entity_type}_shifts` holds the
    similarity-weighted mean residual of the top 30.
    """
    other_type = "item" if entity_type == "user" else "user"
    return f"""
{entity_type}_voters AS (
    SELECT user_id, item_id, v.entity AS neighbor_id, v.residual,
           coalesce(s.similarity, 0) AS weight,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY weight DESC, v.entity) AS rank
    FROM (SELECT DISTINCT user_id, item_id FROM {pairs_table})
    JOIN {neighbors_table or f"{entity_type}_cells"} v ON v.other = {other_type}_id
    LEFT JOIN {entity_type}_similarity s ON s.entity = {entity_type}_id AND s.neighbor = v.entity),
{entity_type}_shifts AS (
    SELECT user_id, item_id, sum(weight * residual) / nullif(sum(abs(weight)), 0) AS shift
    FROM {entity_type}_voters WHERE rank <= 30 GROUP BY ALL)"""


def scored_pairs_cte(
    ratings_table: str,
    pairs_table: str,
    entity_types: tuple[str, ...] = ("user", "item"),
) -> str:
    """Build the `scored` CTE, which predicts ratings for `pairs_table` from `ratings_table`.

    Adds one `{entity_type}_score` column per entity type.
    """
    ctes = "".join(
        f"{similarity(entity_type, ratings_table)}, {neighbor_offsets_cte(entity_type, pairs_table)},"
        for entity_type in entity_types
    )
    score_exprs = ", ".join(
        f"""coalesce({entity_type}_means.mean, (SELECT avg(rating) FROM {ratings_table}))
            + coalesce({entity_type}_shifts.shift, 0) AS {entity_type}_score"""
        for entity_type in entity_types
    )
    joins = " ".join(
        f"""LEFT JOIN {entity_type}_means ON {entity_type}_means.entity = p.{entity_type}_id
            LEFT JOIN {entity_type}_shifts USING (user_id, item_id)"""
        for entity_type in entity_types
    )
    return f"{ctes} scored AS (SELECT p.*, {score_exprs} FROM {pairs_table} p {joins})"


USER_RANKING_METRICS_CTE = """
ideal AS (
    SELECT user_id, count(*) FILTER (rating >= 4) AS n_relevant,
           sum(rating / log2(place + 1)) FILTER (place <= 10) AS best_gain
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS place
          FROM test)
    GROUP BY ALL HAVING n_relevant > 0),
by_user AS (
    SELECT user_id, n_relevant, count(*) FILTER (rating >= 4) AS hits,
           hits / 10 AS "precision", hits / n_relevant AS recall,
           coalesce(sum(rating / log2(rank + 1)), 0) / best_gain AS ndcg
    FROM ideal LEFT JOIN lists USING (user_id) LEFT JOIN test USING (user_id, item_id)
    GROUP BY user_id, n_relevant, best_gain)"""
