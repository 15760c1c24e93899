"""Unoptimized DuckDB SQL reference implementation of the model, independent of the Spark code.

Every function takes and returns SQL strings. ``rows`` is a query that selects usable interactions.
"""

from __future__ import annotations

from nearshelf.params import DEFAULT_PARAMS, ModelParams


def usable(where: str = "TRUE", source: str = "interactions") -> str:
    """Select rows with non-null ids and a finite score, casting the score to double."""
    return f"""
        SELECT * REPLACE (score::DOUBLE AS score) FROM {source}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score) AND ({where})"""


USABLE_ROWS = usable()
POSITIVE_ROWS = usable("score > 0")

PARSED_LINES = r"""
    WITH split AS (SELECT *, string_split(coalesce(line, ''), ' ') AS f FROM interaction_lines),
    typed AS (
        SELECT *,
            if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
            if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
            if(regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
               try_cast(f[3] AS FLOAT), NULL) AS score
        FROM split)
    SELECT *, CASE WHEN len(f) < 3 THEN 'short'
                   WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
                   WHEN score IS NULL OR NOT isfinite(score) THEN 'bad_score'
                   ELSE 'good' END AS class
    FROM typed"""
VALID_LINES = f"SELECT * FROM ({PARSED_LINES}) WHERE class = 'good'"
USABLE_PARSED_ROWS = usable(source=f"({VALID_LINES})")

LAST_VALID_CHANGES = """
    SELECT * FROM preference_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND changed_at IS NOT NULL
      AND (op = 'delete' OR (op = 'upsert' AND isfinite(score)))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1"""


def latest(rows: str = USABLE_ROWS) -> str:
    """Select the latest row for each user-item pair."""
    return f"""
        SELECT * FROM ({rows}) QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY occurred_at DESC NULLS LAST, score DESC) = 1"""


def apply_changes(rows: str = USABLE_ROWS) -> str:
    """Apply valid upserts and deletes, returning each user-item score and its ``origin``."""
    return f"""
        SELECT user_id, item_id, if(applies, new_score, old_score)::FLOAT AS score,
               if(applies, 'change', 'log') AS origin
        FROM (SELECT user_id, item_id, op, l.score AS old_score, c.score AS new_score,
                     op IS NOT NULL AND NOT coalesce(occurred_at > changed_at, FALSE) AS applies
              FROM ({latest(rows)}) l FULL JOIN ({LAST_VALID_CHANGES}) c USING (user_id, item_id))
        WHERE NOT (applies AND op = 'delete')"""


def ranked(
    query: str, keys: str, order_by: str, count: int, rank_col: str = "rank"
) -> str:
    """Select the top ``count`` rows per key, with their rank in ``rank_col``."""
    return f"""
        FROM (SELECT *, (row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}))::INT AS {rank_col}
              FROM ({query}))
        WHERE {rank_col} <= {count}"""


def eligible(
    rows: str = USABLE_ROWS, params: ModelParams = DEFAULT_PARAMS, by: str = ""
) -> str:
    """Select active users' interactions with items that meet ``min_item_rows``.

    ``by`` lists extra grouping columns and must be empty or end with a comma.
    """
    return f"""
        SELECT * FROM ({rows})
        QUALIFY count(*) FILTER (score > 0) OVER (PARTITION BY {by} user_id)
                BETWEEN {params.min_user_prefs} AND {params.max_user_prefs}
            AND count(*) OVER (PARTITION BY {by} item_id) >= {params.min_item_rows}"""


def products(rows: str, by: str = "") -> str:
    """Compute each user's distinct score products for every pair of different items."""
    return f"""
        WITH scored AS ({rows})
        SELECT DISTINCT {by} user_id, x.item_id AS item_a, y.item_id AS item_b,
               x.score * y.score + 0 AS product
        FROM scored x JOIN scored y USING ({by} user_id) WHERE x.item_id < y.item_id"""


def cosines(
    rows: str, min_cosine: float = DEFAULT_PARAMS.min_cosine, by: str = ""
) -> str:
    """Select item pairs that meet ``min_cosine``, without filtering ``rows`` for eligibility."""
    return f"""
        WITH used AS ({rows}),
        dots AS (SELECT {by} item_a, item_b, sum(product) AS dot
                 FROM ({products("FROM used", by)}) GROUP BY ALL),
        norms AS (SELECT {by} item_id, sum(score * score) AS norm FROM used GROUP BY ALL)
        SELECT {by} item_a, item_b, dot, dot / sqrt(norm_a * norm_b) AS cosine
        FROM dots
        JOIN (SELECT {by} item_id AS item_a, norm AS norm_a FROM norms) USING ({by} item_a)
        JOIN (SELECT {by} item_id AS item_b, norm AS norm_b FROM norms) USING ({by} item_b)
        WHERE norm_a * norm_b > 0 AND round(cosine, 9) >= {min_cosine}"""


def symmetrize_pairs(pairs: str, by: str = "") -> str:
    """Emit each pair from ``cosines`` in both directions."""
    return f"""
        SELECT {by} unnest([item_a, item_b]) AS item_id,
               unnest([item_b, item_a]) AS similar_item_id, dot, cosine
        FROM ({pairs})"""


def top_cosines(rows: str, params: ModelParams = DEFAULT_PARAMS, by: str = "") -> str:
    """Select each item's top neighbours by cosine, without filtering ``rows`` for eligibility."""
    pairs = symmetrize_pairs(cosines(rows, params.min_cosine, by), by)
    order_by = "round(cosine, 9) DESC, similar_item_id"
    return ranked(pairs, f"{by} item_id", order_by, params.max_neighbours)


def neighbours(
    rows: str = USABLE_ROWS, params: ModelParams = DEFAULT_PARAMS, by: str = ""
) -> str:
    """Build the neighbour table, normalizing similarities by each item's top cosine."""
    return f"""
        SELECT {by} item_id, rank, similar_item_id,
               cosine / first(cosine) OVER (PARTITION BY {by} item_id ORDER BY rank) AS similarity
        FROM ({top_cosines(eligible(rows, params, by), params, by)})"""


def ranked_positive_rows(
    rows: str = USABLE_ROWS, params: ModelParams = DEFAULT_PARAMS
) -> str:
    """Select active users' positive interactions, with their profile rank in ``place``."""
    return f"""
        SELECT user_id, item_id, score, count(*) OVER (PARTITION BY user_id) AS positive_rows,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
        FROM ({rows}) WHERE score > 0
        QUALIFY positive_rows BETWEEN {params.min_user_prefs} AND {params.max_user_prefs}"""


def contributions(
    rows: str = USABLE_ROWS,
    params: ModelParams = DEFAULT_PARAMS,
    neighbour_lists: str = "",
) -> str:
    """Compute each source item's contribution to each candidate's score.

    Uses ``neighbour_lists`` if given; otherwise computes neighbours from ``rows``.
    """
    return f"""
        WITH places AS ({ranked_positive_rows(rows, params)}),
        sources AS (
            SELECT DISTINCT user_id, item_id, {1 if params.boolean_data else "score"} AS weight
            FROM ({eligible(rows, params)})
            ANTI JOIN (FROM places WHERE place > {params.profile_size}) USING (user_id, item_id)),
        reached AS (
            SELECT user_id, s.item_id AS source_item_id, similar_item_id AS item_id,
                   sum(similarity * weight) AS contribution
            FROM sources s JOIN ({neighbour_lists or neighbours(rows, params)}) n USING (item_id)
            GROUP BY 1, 2, 3)
        FROM reached
        ANTI JOIN (FROM places WHERE place <= {params.profile_size}) USING (user_id, item_id)"""


def candidates(
    rows: str = USABLE_ROWS,
    params: ModelParams = DEFAULT_PARAMS,
    neighbour_lists: str = "",
) -> str:
    """Score each user's candidate items."""
    return f"""
        SELECT user_id, item_id, count(*) AS source_count, round(sum(contribution), 9) AS score
        FROM ({contributions(rows, params, neighbour_lists)}) GROUP BY ALL"""


def top_k_items(
    scores: str, count: int, extra_cols: str = "", partition_key: str = "user_id"
) -> str:
    """Select the top ``count`` items by score per ``partition_key``, appending ``extra_cols``."""
    top_k = ranked(scores, partition_key, "score DESC, item_id", count)
    return f"SELECT {partition_key}, rank, item_id, score, {extra_cols} FROM ({top_k})"


def recommendations(
    rows: str = USABLE_ROWS,
    params: ModelParams = DEFAULT_PARAMS,
    neighbour_lists: str = "",
) -> str:
    """Build the recommendation table."""
    return top_k_items(
        candidates(rows, params, neighbour_lists), params.num_recommendations
    )


def entries(rows: str = USABLE_ROWS, params: ModelParams = DEFAULT_PARAMS) -> str:
    """Union the neighbour and recommendation tables, with one row per list entry."""
    return f"""
        SELECT 'item' AS kind, item_id AS owner_id, rank, similar_item_id AS item_id,
               similarity AS weight
        FROM ({neighbours(rows, params)})
        UNION ALL SELECT 'user', * FROM ({recommendations(rows, params)})"""


def listings(rows: str = USABLE_ROWS) -> str:
    """Format each neighbour list and recommendation list as one line of text."""
    return f"""
        SELECT kind, owner_id, owner_id || chr(9) || '[' || string_agg(
            '(' || item_id || ',' || round(weight::DECIMAL(38, 9), 6) || ')', ', ' ORDER BY rank
        ) || ']' AS line
        FROM ({entries(rows)}) GROUP BY 1, 2"""


def backfill_with_popular(user_recs: str, users: str, rows: str, count: int) -> str:
    """Backfill the positive-score ``user_recs`` for each of ``users`` with popular unseen items."""
    candidate_items = f"""
        WITH served AS ({users}),
        own AS (FROM ({user_recs}) SEMI JOIN served USING (user_id) WHERE score > 0),
        seen AS (SELECT user_id, item_id FROM ({rows}) UNION SELECT user_id, item_id FROM own),
        chart AS (
            SELECT item_id,
                   row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, item_id) AS place
            FROM ({rows}) WHERE score > 0 GROUP BY 1),
        walked AS (
            SELECT user_id, unnest(generate_series(1, count(item_id) + {count})) AS place
            FROM served LEFT JOIN seen USING (user_id) GROUP BY 1)
        SELECT user_id, item_id, 'model' AS origin, rank AS place FROM own
        UNION ALL
        SELECT user_id, item_id, 'popular', place
        FROM walked JOIN chart USING (place) ANTI JOIN seen USING (user_id, item_id)"""
    top_k = ranked(candidate_items, "user_id", "origin, place", count)
    return f"SELECT user_id, rank, item_id, origin FROM ({top_k})"


def ranking_metrics(
    user_recs: str, train_rows: str, test_rows: str, ks: list[int]
) -> str:
    """Compute ranking metrics for ``user_recs`` at each cutoff in ``ks``.

    Ground truth is the new positive interactions in ``test_rows`` of users active in ``train_rows``.
    """
    return f"""
        WITH ks AS (SELECT unnest({ks}) AS k),
        known AS ({ranked_positive_rows(train_rows)}),
        relevant AS (
            FROM (SELECT DISTINCT user_id, item_id FROM ({test_rows}) WHERE score > 0)
            SEMI JOIN known USING (user_id) ANTI JOIN known liked USING (user_id, item_id)),
        found AS (
            SELECT user_id, rank, unnest({ks}) AS k,
                   row_number() OVER (PARTITION BY user_id ORDER BY rank NULLS LAST) AS nth
            FROM relevant LEFT JOIN ({user_recs}) USING (user_id, item_id)),
        users AS (
            SELECT k, user_id, count(*) AS r, count(*) FILTER (rank <= k) AS hits,
                   sum(if(rank <= k, nth / rank, 0)) AS precisions,
                   sum(if(rank <= k, 1 / log2(rank + 1), 0)) AS gain,
                   sum(if(nth <= k, 1 / log2(nth + 1), 0)) AS ideal
            FROM found GROUP BY 1, 2)
        SELECT k, count(user_id) AS user_count, avg((hits > 0)::INT) AS hit_rate,
               avg(hits / k) AS mean_precision, avg(hits / r) AS mean_recall,
               avg(precisions / least(k, r)) AS mean_ap, avg(gain / ideal) AS mean_ndcg
        FROM ks LEFT JOIN users USING (k) GROUP BY 1"""
