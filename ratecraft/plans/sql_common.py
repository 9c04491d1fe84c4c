"""SQL fragments shared by the DuckDB reference queries.

The views ``train_ratings``, ``val_ratings``, ``business_profiles`` and
``user_profiles`` hold the raw exports.
"""

# Valid lines of one export as (user_id, business_id, stars, rating, date).
_VALID = """
SELECT user_id, business_id, stars,
       CAST(NULLIF(regexp_extract(stars, '^\\s*([1-5])', 1), '') AS INTEGER) AS rating, date
FROM {table}
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
  AND NOT (user_id = 'user_id' AND business_id = 'business_id')
  AND NULLIF(regexp_extract(stars, '^\\s*([1-5])', 1), '') IS NOT NULL
"""

VALID_TRAIN = _VALID.format(table="train_ratings")
VALID_VAL = _VALID.format(table="val_ratings")

# CTEs: train, val (valid lines), and lines (both, with split).
RATING_CTES = f"""
train AS ({VALID_TRAIN}),
val AS ({VALID_VAL}),
lines AS (SELECT 'train' AS split, * FROM train UNION ALL SELECT 'val' AS split, * FROM val)
"""

# CTEs after RATING_CTES: pair statistics and the kept similarity graph.
PAIR_CTES = """
pairs AS (
  SELECT a.user_id, a.business_id AS business_a, b.business_id AS business_b,
         a.rating AS rating_a, b.rating AS rating_b
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id < b.business_id
),
stats AS (
  SELECT business_a, business_b, count(*) AS n_co, count(DISTINCT user_id) AS n_raters,
         sum(rating_a) AS sx, sum(rating_b) AS sy, sum(rating_a * rating_a) AS sxx,
         sum(rating_b * rating_b) AS syy, sum(rating_a * rating_b) AS sxy
  FROM pairs GROUP BY business_a, business_b
),
pearson AS (
  SELECT business_a, business_b, n_co, n_raters,
         CASE WHEN n_co * sxy - sx * sy = 0 THEN 0.0
              ELSE CAST(n_co * sxy - sx * sy AS DOUBLE)
                   / sqrt(CAST(n_co * sxx - sx * sx AS DOUBLE) * CAST(n_co * syy - sy * sy AS DOUBLE))
         END AS sim
  FROM stats WHERE n_co >= 40
),
edges AS (SELECT business_a, business_b, n_co, sim FROM pearson WHERE sim > 0.1)
"""

# CTEs after PAIR_CTES: CF candidates, top 10, estimates and scores per request key.
CF_CTES = """
req AS (SELECT DISTINCT user_id, business_id FROM val),
cand AS (
  SELECT r.user_id, r.business_id, t.business_id AS neighbour_id, t.rating AS neighbour_rating, e.sim
  FROM req r JOIN train t ON t.user_id = r.user_id
  JOIN edges e ON e.business_a = least(r.business_id, t.business_id)
              AND e.business_b = greatest(r.business_id, t.business_id)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, business_id
                 ORDER BY sim DESC, neighbour_rating DESC, neighbour_id ASC) AS INTEGER) AS rank
  FROM cand
),
top AS (SELECT * FROM ranked WHERE rank <= 10),
est AS (
  SELECT user_id, business_id, CAST(count(*) AS INTEGER) AS n_neighbours,
         sum(sim * neighbour_rating) AS num, sum(sim * neighbour_rating) / sum(abs(sim)) AS estimate
  FROM top GROUP BY user_id, business_id
),
um AS (SELECT user_id, count(*) AS n, avg(rating) AS m FROM train GROUP BY user_id),
im AS (SELECT business_id, count(*) AS n, avg(rating) AS m FROM train GROUP BY business_id),
gm AS (SELECT avg(rating) AS m FROM train),
scores AS (
  SELECT r.user_id, r.business_id,
         CASE WHEN e.num IS NOT NULL AND e.num <> 0 THEN e.estimate
              WHEN um.m IS NOT NULL AND im.m IS NOT NULL THEN (im.m + um.m) / 2
              WHEN um.m IS NOT NULL THEN um.m
              WHEN im.m IS NOT NULL THEN im.m
              ELSE gm.m END AS prediction,
         CASE WHEN e.num IS NOT NULL AND e.num <> 0 THEN 'neighbours'
              WHEN um.m IS NOT NULL AND im.m IS NOT NULL THEN 'user_item_mean'
              WHEN um.m IS NOT NULL THEN 'user_mean'
              WHEN im.m IS NOT NULL THEN 'item_mean'
              ELSE 'global_mean' END AS source
  FROM req r
  LEFT JOIN est e ON e.user_id = r.user_id AND e.business_id = r.business_id
  LEFT JOIN um ON um.user_id = r.user_id
  LEFT JOIN im ON im.business_id = r.business_id
  CROSS JOIN gm
),
cf AS (
  SELECT v.user_id, v.business_id, v.rating, s.prediction, s.source
  FROM val v JOIN scores s ON s.user_id = v.user_id AND s.business_id = v.business_id
)
"""
