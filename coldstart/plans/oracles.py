"""Reference SQL (DuckDB dialect) that states the exact result of a job over the raw input tables.

Each constant is a complete query over the tables registered as views under their names (``feature_lines``,
``item_factor_lines``, ``user_factor_lines``, ``ratings``, ``feature_dictionary``). The SQL computes each
result the direct way (for instance every content distance as a sum over the item's features), independent
of the DataFrame plans, so the tests can compare the two. Defaults are those of ``coldstart.params``.
"""

from __future__ import annotations

from coldstart.params import DEFAULT

K_CONTENT = DEFAULT.k_content
K_TASTE = DEFAULT.k_taste
RANK = DEFAULT.rank
TOL = "1e-9::DOUBLE"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sum(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


def _dot(a: str, b: str) -> str:
    return _sum([f"{a}[{i}] * {b}[{i}]" for i in range(1, RANK + 1)])


def _norm(a: str) -> str:
    return "sqrt(" + _sum([f"{a}[{i}] * {a}[{i}]" for i in range(1, RANK + 1)]) + ")"


def _sqprod(a: str, b: str) -> str:
    return _sum([f"({a}[{i}] * {b}[{i}]) * ({a}[{i}] * {b}[{i}])" for i in range(1, RANK + 1)])


def _vector_of(cells: str, key: str) -> str:
    dims = ", ".join(f"coalesce(max(value) FILTER (WHERE dim = {d}), 0.0)" for d in range(1, RANK + 1))
    return f"SELECT id AS {key}, [{dims}] AS vector FROM {cells} GROUP BY id"


def _tie(col: str) -> str:
    return f"floor({col} / {TOL} + 0.5)"


# Parsing ----------------------------------------------------------------------------------------------------

FEATURE_LINES_CTE = f"""
fl_split AS (
    SELECT line_id, batch, file, line,
           list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda x: trim(x)) AS f
    FROM feature_lines
),
fl_valid AS (
    SELECT line_id, batch, CAST(f[1] AS BIGINT) AS item_id,
           list_transform(f[2:], lambda x: CAST(x AS INTEGER)) AS features
    FROM fl_split
    WHERE list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '-?[0-9]+')))
      AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND coalesce(list_bool_and(list_transform(f[2:], lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL)), true)
),
clean AS (
    SELECT batch, item_id, list_sort(list(DISTINCT feature_id)) AS features
    FROM (SELECT batch, item_id, unnest(features) AS feature_id FROM fl_valid)
    GROUP BY batch, item_id
)"""


def _factor_cte(name: str, table: str, tag: str, id_pos: int, dim_pos: int) -> str:
    return f"""
{name}_split AS (
    SELECT line_id, file, line, string_split(line, ',') AS f FROM {table}
),
{name}_cells AS (
    SELECT line_id, file, CAST(f[{id_pos}] AS BIGINT) AS id, CAST(f[{dim_pos}] AS INTEGER) AS dim,
           CAST(f[4] AS DOUBLE) AS value
    FROM {name}_split
    WHERE f[1] = '{tag}' AND len(f) = 4
      AND regexp_full_match(f[{id_pos}], '-?[0-9]+') AND TRY_CAST(f[{id_pos}] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[{dim_pos}], '-?[0-9]+') AND TRY_CAST(f[{dim_pos}] AS INTEGER) BETWEEN 1 AND {RANK}
      AND regexp_full_match(f[4], '{NUMBER}') AND isfinite(TRY_CAST(f[4] AS DOUBLE))
)"""


V_CTE = _factor_cte("v", "item_factor_lines", "V", 3, 2) + f""",
v_vec AS ({_vector_of("v_cells", "item_id")})"""
U_CTE = _factor_cte("u", "user_factor_lines", "U", 2, 3) + f""",
u_vec AS ({_vector_of("u_cells", "user_id")})"""

PARSE_FEATURE_LINES_SQL = f"WITH {FEATURE_LINES_CTE}\nSELECT line_id, batch, item_id, features FROM fl_valid"

QUARANTINE_FEATURE_LINES_SQL = f"""WITH {FEATURE_LINES_CTE}
SELECT line_id, batch, file, line FROM feature_lines WHERE line_id NOT IN (SELECT line_id FROM fl_valid)"""

CLEAN_FEATURES_SQL = f"WITH {FEATURE_LINES_CTE}\nSELECT batch, item_id, features FROM clean"

ITEM_FACTOR_CELLS_SQL = f"WITH {V_CTE}\nSELECT line_id, dim, id AS item_id, value FROM v_cells"

PARSE_ITEM_FACTORS_SQL = f"WITH {V_CTE}\nSELECT item_id, vector FROM v_vec"

PARSE_USER_FACTORS_SQL = f"WITH {U_CTE}\nSELECT user_id, vector FROM u_vec"


def _audit(name: str, table: str, tag: str) -> str:
    return f"""
SELECT '{tag}' AS matrix, s.file, count(*) AS lines,
       count(c.line_id) AS valid,
       count(*) FILTER (WHERE s.f[1] = '{tag}' AND c.line_id IS NULL) AS rejected,
       count(*) FILTER (WHERE s.f[1] IS DISTINCT FROM '{tag}') AS ignored,
       count(c.line_id) FILTER (WHERE c.line_id <> fl.first_line) AS repeated_cells
FROM {name}_split s
LEFT JOIN {name}_cells c ON c.line_id = s.line_id
LEFT JOIN (SELECT id, dim, min(line_id) AS first_line FROM {name}_cells GROUP BY id, dim) fl
       ON fl.id = c.id AND fl.dim = c.dim
GROUP BY s.file"""


AUDIT_FACTOR_LINES_SQL = f"WITH {V_CTE},{U_CTE}\n" + _audit("v", "item_factor_lines", "V") + "\nUNION ALL" + _audit(
    "u", "user_factor_lines", "U")


def _degenerate(name: str, side: str) -> str:
    return f"""
SELECT '{side}' AS side, id,
       count(*) FILTER (WHERE mx <> 0) = 0 AS zero,
       CAST({RANK} - count(*) AS INTEGER) AS missing_dims,
       CAST(count(*) FILTER (WHERE mx <> mn) AS INTEGER) AS conflicting_dims
FROM (SELECT id, dim, max(value) AS mx, min(value) AS mn FROM {name}_cells GROUP BY id, dim)
GROUP BY id
HAVING count(*) FILTER (WHERE mx <> 0) = 0 OR count(*) < {RANK}"""


FIND_DEGENERATE_VECTORS_SQL = f"WITH {V_CTE},{U_CTE}\n" + _degenerate("v", "item") + "\nUNION ALL" + _degenerate(
    "u", "user")

DICTIONARY_CTE = r"""
named AS (
    SELECT feature_id, kind,
           regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS clean_name
    FROM feature_dictionary
),
keyed AS (SELECT feature_id, kind, clean_name, lower(nfc_normalize(clean_name)) AS match_key FROM named)"""

NORMALIZE_FEATURE_DICTIONARY_SQL = f"""WITH {DICTIONARY_CTE}
SELECT a.feature_id, a.kind, a.clean_name, a.match_key,
       (SELECT min(b.feature_id) FROM keyed b
        WHERE b.kind = a.kind AND b.match_key = a.match_key AND b.feature_id <> a.feature_id) AS same_as
FROM keyed a"""

DUPLICATE_FEATURE_LINES_SQL = f"""WITH {FEATURE_LINES_CTE}
SELECT batch, item_id, count(*) AS lines, count(DISTINCT list_sort(list_distinct(features))) AS distinct_sets,
       count(DISTINCT list_sort(list_distinct(features))) > 1 AS conflicting
FROM fl_valid GROUP BY batch, item_id HAVING count(*) >= 2"""

SIDE_COVERAGE_REPORT_SQL = f"""WITH {FEATURE_LINES_CTE},{V_CTE},
content AS (SELECT item_id FROM clean WHERE batch = 'train'),
taste AS (SELECT item_id FROM v_vec)
SELECT item_id, side, item_id IN (SELECT item_id FROM fl_valid WHERE batch = 'train') AS has_line
FROM (SELECT item_id, 'content_only' AS side FROM content WHERE item_id NOT IN (SELECT item_id FROM taste)
      UNION ALL
      SELECT item_id, 'taste_only' AS side FROM taste WHERE item_id NOT IN (SELECT item_id FROM content))"""

UNMATCHED_FEATURE_NEW_ITEMS_SQL = f"""WITH {FEATURE_LINES_CTE},
known AS (SELECT DISTINCT unnest(features) AS feature_id FROM clean WHERE batch = 'train')
SELECT batch, item_id, CAST(len(features) AS INTEGER) AS n_features FROM clean c
WHERE batch IN ('test', 'cv')
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(c.features) AS feature_id) x
                  WHERE x.feature_id IN (SELECT feature_id FROM known))"""

FEATURE_DOCUMENT_FREQUENCY_SQL = f"""WITH {FEATURE_LINES_CTE},{DICTIONARY_CTE},
counts AS (
    SELECT feature_id, count(*) FILTER (WHERE batch = 'train') AS known,
           count(*) FILTER (WHERE batch IN ('test', 'cv')) AS new
    FROM (SELECT batch, unnest(features) AS feature_id FROM clean) GROUP BY feature_id
)
SELECT c.feature_id, k.kind, k.clean_name AS name, c.known, c.new
FROM counts c LEFT JOIN keyed k USING (feature_id)"""

# Single-pass model -------------------------------------------------------------------------------------------

MODEL_CTE = f"""{FEATURE_LINES_CTE},{V_CTE},
citems AS (SELECT item_id, features FROM clean WHERE batch = 'train'),
cmem AS (SELECT item_id, features, CAST(((item_id % {K_CONTENT}) + {K_CONTENT}) % {K_CONTENT} AS INTEGER) AS cluster_id
         FROM citems),
csize AS (SELECT cluster_id, count(*) AS members FROM cmem GROUP BY cluster_id),
ccent AS (
    SELECT m.cluster_id, CAST(m.feature_id AS INTEGER) AS feature_id, count(*) / s.members AS weight, s.members
    FROM (SELECT cluster_id, unnest(features) AS feature_id FROM cmem) m JOIN csize s USING (cluster_id)
    GROUP BY m.cluster_id, m.feature_id, s.members
),
cids AS (SELECT DISTINCT cluster_id FROM ccent),
cdist AS (
    SELECT e.item_id, i.cluster_id, sum((1 - coalesce(w.weight, 0)) * (1 - coalesce(w.weight, 0))) AS distance
    FROM (SELECT item_id, unnest(features) AS feature_id FROM citems) e
    CROSS JOIN cids i
    LEFT JOIN ccent w ON w.cluster_id = i.cluster_id AND w.feature_id = e.feature_id
    GROUP BY e.item_id, i.cluster_id
),
cassign AS (
    SELECT item_id, cluster_id, distance FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {_tie("distance")}, cluster_id) AS rn FROM cdist)
    WHERE rn = 1
),
tmem AS (SELECT item_id, vector, CAST(((item_id % {K_TASTE}) + {K_TASTE}) % {K_TASTE} AS INTEGER) AS cluster_id
         FROM v_vec),
tcent AS (
    SELECT cluster_id, [{", ".join(f"avg(vector[{i}])" for i in range(1, RANK + 1))}] AS vector, count(*) AS members
    FROM tmem GROUP BY cluster_id
),
tpairs AS (
    SELECT x.item_id, c.cluster_id, x.vector AS xv, c.vector AS cv, {_norm("x.vector")} AS xn, {_norm("c.vector")} AS cn
    FROM v_vec x CROSS JOIN tcent c
),
tdist_cosine AS (
    SELECT item_id, cluster_id,
           CASE WHEN xn > 0 AND cn > 0 THEN 1.0 - {_dot("cv", "xv")} / (xn * cn) END AS distance
    FROM tpairs
),
tdist_squared_product AS (
    SELECT item_id, cluster_id,
           CASE WHEN xn > 0 AND cn > 0 THEN {_sqprod("cv", "xv")} / (xn * cn) END AS distance
    FROM tpairs
)"""


def _assign(dist: str) -> str:
    return f"""SELECT item_id, cluster_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY {_tie("distance")}, cluster_id) AS rn
    FROM {dist} WHERE distance IS NOT NULL)
WHERE rn = 1"""


SEED_BUCKETS_SQL = f"""WITH {MODEL_CTE}
SELECT 'content' AS side, item_id, cluster_id AS bucket FROM cmem
UNION ALL SELECT 'taste' AS side, item_id, cluster_id AS bucket FROM tmem"""

CONTENT_BUCKET_CENTROIDS_SQL = f"WITH {MODEL_CTE}\nSELECT cluster_id, feature_id, weight, members FROM ccent"
TASTE_BUCKET_CENTROIDS_SQL = f"WITH {MODEL_CTE}\nSELECT cluster_id, vector, members FROM tcent"
SPARSE_DISTANCES_SQL = f"WITH {MODEL_CTE}\nSELECT item_id, cluster_id, distance FROM cdist"
DENSE_DISTANCES_COSINE_SQL = f"WITH {MODEL_CTE}\nSELECT item_id, cluster_id, distance FROM tdist_cosine"
DENSE_DISTANCES_SQUARED_PRODUCT_SQL = (
    f"WITH {MODEL_CTE}\nSELECT item_id, cluster_id, distance FROM tdist_squared_product"
)
ASSIGN_CONTENT_ITEMS_SQL = f"WITH {MODEL_CTE}\nSELECT item_id, cluster_id, distance FROM cassign"
ASSIGN_TASTE_ITEMS_SQL = f"WITH {MODEL_CTE}\n" + _assign("tdist_cosine")
ASSIGN_TASTE_ITEMS_SQUARED_PRODUCT_SQL = f"WITH {MODEL_CTE}\n" + _assign("tdist_squared_product")

CLUSTER_MEMBER_LISTS_SQL = f"""WITH {MODEL_CTE},
tassign AS ({_assign("tdist_cosine")})
SELECT 'content' AS side, cluster_id, list_sort(list(item_id)) AS items, count(*) AS size FROM cassign GROUP BY cluster_id
UNION ALL
SELECT 'taste' AS side, cluster_id, list_sort(list(item_id)) AS items, count(*) AS size FROM tassign GROUP BY cluster_id"""

DESCRIBE_CONTENT_CLUSTERS_SQL = f"""WITH {MODEL_CTE},{DICTIONARY_CTE}
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, feature_id, k.clean_name AS name, weight FROM (
    SELECT cluster_id, feature_id, weight,
           row_number() OVER (PARTITION BY cluster_id ORDER BY weight DESC, feature_id) AS rank
    FROM ccent) LEFT JOIN keyed k USING (feature_id)
WHERE rank <= 5"""

# Scoring -----------------------------------------------------------------------------------------------------


def _scoring_cte(metric: str = "cosine", batch: str = "test", min_score: str = "0.2::DOUBLE",
                 match_ratio: str = "1.05::DOUBLE", link_ratio: str = "1.05::DOUBLE") -> str:
    return f"""{MODEL_CTE},{U_CTE},
tassign AS ({_assign("tdist_" + metric)}),
ja AS (SELECT cluster_id AS content_cluster, count(*) AS na FROM cassign GROUP BY cluster_id),
jb AS (SELECT cluster_id AS taste_cluster, count(*) AS nb FROM tassign GROUP BY cluster_id),
sh AS (SELECT a.cluster_id AS content_cluster, b.cluster_id AS taste_cluster, count(*) AS shared
       FROM cassign a JOIN tassign b USING (item_id) GROUP BY a.cluster_id, b.cluster_id),
jac AS (
    SELECT content_cluster, taste_cluster, coalesce(shared, 0) AS shared,
           1.0 - coalesce(shared, 0) / (na + nb - coalesce(shared, 0)) AS distance
    FROM ja CROSS JOIN jb LEFT JOIN sh USING (content_cluster, taste_cluster)
),
links AS (
    SELECT content_cluster, taste_cluster, distance FROM (
        SELECT *, min(distance) OVER (PARTITION BY content_cluster) AS m FROM jac)
    WHERE distance <= {link_ratio} * m + {TOL}
),
aud AS (
    SELECT c.cluster_id AS taste_cluster, u.user_id, {_dot("c.vector", "u.vector")} AS score
    FROM u_vec u CROSS JOIN tcent c
    WHERE {_dot("c.vector", "u.vector")} > {min_score} + {TOL}
),
nitems AS (SELECT item_id, features FROM clean WHERE batch = '{batch}'),
ndist AS (
    SELECT e.item_id, i.cluster_id, sum((1 - coalesce(w.weight, 0)) * (1 - coalesce(w.weight, 0))) AS distance
    FROM (SELECT item_id, unnest(features) AS feature_id FROM nitems) e
    CROSS JOIN cids i
    LEFT JOIN ccent w ON w.cluster_id = i.cluster_id AND w.feature_id = e.feature_id
    GROUP BY e.item_id, i.cluster_id
),
matches AS (
    SELECT item_id, cluster_id AS content_cluster, distance FROM (
        SELECT *, min(distance) OVER (PARTITION BY item_id) AS m FROM ndist)
    WHERE distance <= {match_ratio} * m + {TOL}
),
recs AS (
    SELECT DISTINCT m.item_id, a.user_id
    FROM matches m JOIN links l USING (content_cluster) JOIN aud a USING (taste_cluster)
)"""


SCORING_CTE = _scoring_cte()

JACCARD_CLUSTER_DISTANCES_SQL = f"WITH {SCORING_CTE}\nSELECT content_cluster, taste_cluster, shared, distance FROM jac"
LINK_CLUSTERS_SQL = f"WITH {SCORING_CTE}\nSELECT content_cluster, taste_cluster, distance FROM links"
TASTE_AUDIENCES_SQL = f"WITH {SCORING_CTE}\nSELECT taste_cluster, user_id, score FROM aud"
MATCH_NEW_ITEMS_SQL = f"WITH {SCORING_CTE}\nSELECT item_id, content_cluster, distance FROM matches"
CONTENT_AUDIENCES_SQL = f"""WITH {SCORING_CTE}
SELECT DISTINCT l.content_cluster, a.user_id FROM links l JOIN aud a USING (taste_cluster)"""
RECOMMEND_NEW_ITEMS_SQL = f"WITH {SCORING_CTE}\nSELECT item_id, user_id FROM recs"
RECOMMEND_NEW_ITEMS_SQUARED_PRODUCT_SQL = f"WITH {_scoring_cte('squared_product')}\nSELECT item_id, user_id FROM recs"
SCORE_CV_ITEMS_SQL = f"WITH {_scoring_cte(batch='cv')}\nSELECT item_id, user_id FROM recs"

AUDIENCE_LISTS_CTE = f"""{SCORING_CTE},
reached AS (SELECT DISTINCT item_id FROM matches JOIN (SELECT DISTINCT content_cluster FROM links) USING (content_cluster)),
lists AS (
    SELECT r.item_id, coalesce(list_sort(list(x.user_id) FILTER (WHERE x.user_id IS NOT NULL)), []::BIGINT[]) AS users
    FROM reached r LEFT JOIN recs x USING (item_id) GROUP BY r.item_id
)"""
AUDIENCE_LISTS_SQL = f"WITH {AUDIENCE_LISTS_CTE}\nSELECT item_id, users, CAST(len(users) AS BIGINT) AS n_users FROM lists"
WRITE_RECOMMENDATION_TEXT_SQL = f"""WITH {AUDIENCE_LISTS_CTE}
SELECT item_id, CAST(item_id AS VARCHAR) || chr(9) || array_to_string(list_transform(users, lambda u: CAST(u AS VARCHAR)), ', ')
       AS line
FROM lists"""

RANKED_AUDIENCES_SQL = f"""WITH {SCORING_CTE}
SELECT item_id, user_id, score, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS rank
FROM (SELECT m.item_id, a.user_id, max(a.score) AS score
      FROM matches m JOIN links l USING (content_cluster) JOIN aud a USING (taste_cluster) GROUP BY m.item_id, a.user_id)"""

SIMILAR_KNOWN_ITEMS_SQL = f"""WITH {FEATURE_LINES_CTE},
pairs AS (SELECT n.batch, n.item_id, k.item_id AS known_item, len(list_intersect(n.features, k.features)) AS shared,
                 len(n.features) + len(k.features) AS both_sizes
          FROM clean n JOIN clean k ON n.batch IN ('test', 'cv') AND k.batch = 'train' AND n.item_id <> k.item_id),
ranked AS (SELECT *, shared / (both_sizes - shared) AS similarity,
                  row_number() OVER (PARTITION BY batch, item_id ORDER BY shared / (both_sizes - shared) DESC, known_item) AS rank
           FROM pairs WHERE shared > 0)
SELECT batch, item_id, rank, known_item, shared, similarity FROM ranked WHERE rank <= 10"""

NEW_ITEMS_PER_CLUSTER_SQL = f"""WITH {SCORING_CTE}
SELECT content_cluster, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id) AS n_items
FROM matches GROUP BY content_cluster"""

TASTE_AUDIENCE_SIZES_SQL = f"""WITH {SCORING_CTE}
SELECT c.cluster_id AS taste_cluster,
       (SELECT count(*) FROM tassign t WHERE t.cluster_id = c.cluster_id) AS members,
       (SELECT count(*) FROM aud a WHERE a.taste_cluster = c.cluster_id) AS audience,
       (SELECT count(*) FROM aud a WHERE a.taste_cluster = c.cluster_id) / (SELECT count(*) FROM u_vec) AS share
FROM tcent c"""

USER_BEST_TASTE_CLUSTER_SQL = f"""WITH {MODEL_CTE},{U_CTE},
scored AS (SELECT u.user_id, c.cluster_id AS taste_cluster, {_dot("c.vector", "u.vector")} AS score
           FROM u_vec u CROSS JOIN tcent c)
SELECT user_id, taste_cluster, score, score > 0.2::DOUBLE AS above FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY floor(-score / {TOL} + 0.5), taste_cluster) AS rn
    FROM scored)
WHERE rn = 1"""

CLUSTER_LINK_REPORT_SQL = f"""WITH {SCORING_CTE},
caud AS (SELECT DISTINCT l.content_cluster, a.user_id FROM links l JOIN aud a USING (taste_cluster))
SELECT s.content_cluster, s.na AS members,
       (SELECT count(*) FROM links l WHERE l.content_cluster = s.content_cluster) AS links,
       (SELECT min(distance) FROM jac j WHERE j.content_cluster = s.content_cluster) AS best_distance,
       (SELECT count(*) FROM caud c WHERE c.content_cluster = s.content_cluster) AS audience,
       (SELECT count(DISTINCT item_id) FROM matches m WHERE m.content_cluster = s.content_cluster) AS new_items
FROM ja s"""

RECOMMENDATION_COUNTS_PER_USER_SQL = f"""WITH {SCORING_CTE}
SELECT user_id, items, row_number() OVER (ORDER BY items DESC, user_id) AS rank
FROM (SELECT user_id, count(*) AS items FROM recs GROUP BY user_id)"""

THRESHOLD_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH {_scoring_cte(min_score=f"{t}::DOUBLE")}
SELECT {t}::DOUBLE AS min_score, count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM recs)"""
    for t in (0.0, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)
)

MODEL_ROUNDTRIP_SQL = RECOMMEND_NEW_ITEMS_SQL

NEW_ITEM_REACH_SQL = f"""WITH {SCORING_CTE},
mc AS (SELECT item_id, count(DISTINCT content_cluster) AS content_clusters FROM matches GROUP BY item_id),
tc AS (SELECT item_id, count(DISTINCT l.taste_cluster) AS taste_clusters
       FROM matches m JOIN links l USING (content_cluster) GROUP BY item_id),
rc AS (SELECT item_id, count(*) AS users FROM recs GROUP BY item_id)
SELECT mc.item_id, mc.content_clusters, coalesce(tc.taste_clusters, 0) AS taste_clusters,
       coalesce(rc.users, 0) AS users, coalesce(rc.users, 0) / (SELECT count(*) FROM u_vec) AS share
FROM mc LEFT JOIN tc USING (item_id) LEFT JOIN rc USING (item_id)"""

# Ratings -----------------------------------------------------------------------------------------------------

LATEST_CTE = """
latest AS (
    SELECT user_id, item_id, split, rating, rated_at, loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                     ORDER BY loaded_at DESC, rating DESC, rated_at DESC NULLS LAST, split DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL)
    WHERE rn = 1
)"""

MERGE_RATINGS_LATEST_SQL = f"WITH {LATEST_CTE}\nSELECT * FROM latest"
STREAM_RATINGS_UPSERT_SQL = MERGE_RATINGS_LATEST_SQL

TOP_ITEMS_BY_RATERS_SQL = f"""WITH {LATEST_CTE}
SELECT split, CAST(rank AS INTEGER) AS rank, item_id, raters, liked, mean_rating FROM (
    SELECT split, item_id, count(*) AS raters, count(*) FILTER (WHERE rating > 0) AS liked, avg(rating) AS mean_rating,
           row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, item_id) AS rank
    FROM latest GROUP BY split, item_id)
WHERE rank <= 20"""

HOT_KEY_REPORT_SQL = """
SELECT 'item' AS kind, item_id AS key, count(*) AS rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY item_id HAVING count(*) >= 0.005 * (SELECT count(*) FROM ratings)
UNION ALL
SELECT 'user' AS kind, user_id AS key, count(*) AS rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY user_id HAVING count(*) >= 0.005 * (SELECT count(*) FROM ratings)"""

USER_RATING_PROFILE_SQL = f"""WITH {LATEST_CTE}
SELECT user_id, count(*) AS ratings, count(*) FILTER (WHERE split = 'train') AS known,
       avg(rating) FILTER (WHERE split = 'train') AS mean, count(*) FILTER (WHERE rating = 0) AS zero,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM latest GROUP BY user_id"""

LATE_RATINGS_REPORT_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS rows, count(rated_at) AS timed,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000.0 > 24) AS late,
       max((epoch_us(loaded_at) - epoch_us(rated_at)) / 3600000000.0) AS max_delay_hours
FROM ratings GROUP BY 1"""

DAILY_ITEM_RATING_COUNTS_SQL = """
SELECT item_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS rows, count(DISTINCT user_id) AS raters,
       sum(rating) AS rating_sum
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2"""

ORPHAN_RATINGS_SQL = f"""WITH {FEATURE_LINES_CTE},{V_CTE},{U_CTE},
known_items AS (SELECT item_id FROM fl_valid UNION SELECT id FROM v_cells),
known_users AS (SELECT DISTINCT id AS user_id FROM u_cells)
SELECT user_id, item_id, item_id IN (SELECT item_id FROM known_items) AS item_known,
       user_id IN (SELECT user_id FROM known_users) AS user_known, count(*) AS rows
FROM ratings GROUP BY user_id, item_id
HAVING NOT (item_id IN (SELECT item_id FROM known_items)) OR NOT (user_id IN (SELECT user_id FROM known_users))"""

RATING_RMSE_SQL = f"""WITH {LATEST_CTE},{V_CTE},{U_CTE},
err AS (SELECT l.split, {_dot("u.vector", "v.vector")} - l.rating AS e
        FROM latest l JOIN v_vec v USING (item_id) JOIN u_vec u USING (user_id) WHERE l.split = 'train')
SELECT s.split, count(e.e) AS n, sqrt(avg(e.e * e.e)) AS rmse, avg(abs(e.e)) AS mae
FROM (SELECT DISTINCT split FROM latest WHERE split = 'train') s LEFT JOIN err e USING (split) GROUP BY s.split"""

# Evaluation --------------------------------------------------------------------------------------------------

EVAL_CTE = f"""{SCORING_CTE},{LATEST_CTE},
liked AS (SELECT DISTINCT item_id, user_id FROM latest WHERE split = 'test' AND rating > 0),
flags AS (
    SELECT coalesce(r.item_id, l.item_id) AS item_id, coalesce(r.user_id, l.user_id) AS user_id,
           r.item_id IS NOT NULL AS rec, l.item_id IS NOT NULL AS lk
    FROM recs r FULL JOIN liked l ON r.item_id = l.item_id AND r.user_id = l.user_id
)"""


def _scores(src: str, extra: str = "") -> str:
    return f"""SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM (SELECT *{extra}, CASE WHEN recommended > 0 THEN hits / recommended END AS precision,
             CASE WHEN liked > 0 THEN hits / liked END AS recall FROM {src})"""


EVALUATE_RECOMMENDATIONS_PER_ITEM_SQL = f"""WITH {EVAL_CTE},
per_item AS (SELECT item_id, count(*) FILTER (WHERE rec) AS recommended, count(*) FILTER (WHERE lk) AS liked,
                    count(*) FILTER (WHERE rec AND lk) AS hits FROM flags GROUP BY item_id)
SELECT item_id, recommended, liked, hits, precision, recall, f1 FROM ({_scores("per_item")})"""

EVALUATE_RECOMMENDATIONS_OVERALL_SQL = f"""WITH {EVAL_CTE},
pooled AS (SELECT count(*) FILTER (WHERE rec) AS recommended, count(*) FILTER (WHERE lk) AS liked,
                  count(*) FILTER (WHERE rec AND lk) AS hits,
                  count(DISTINCT user_id) FILTER (WHERE rec) AS users_reached,
                  count(DISTINCT user_id) FILTER (WHERE lk) AS liked_users FROM flags)
SELECT recommended, liked, hits, precision, recall, f1, users_reached, liked_users FROM ({_scores("pooled")})"""


BECAUSE_YOU_LIKED_SQL = f"""WITH {SCORING_CTE},{LATEST_CTE},
reasons AS (
    SELECT r.item_id, r.user_id, l.item_id AS liked_item, l.rating, len(list_intersect(n.features, k.features)) AS shared,
           len(n.features) + len(k.features) AS both_sizes
    FROM recs r JOIN latest l ON l.user_id = r.user_id AND l.split = 'train' AND l.rating > 0 AND isfinite(l.rating)
         AND l.item_id <> r.item_id
    JOIN clean n ON n.batch = 'test' AND n.item_id = r.item_id JOIN clean k ON k.batch = 'train' AND k.item_id = l.item_id),
ranked AS (SELECT *, shared / (both_sizes - shared) AS similarity, row_number() OVER (
               PARTITION BY item_id, user_id ORDER BY shared / (both_sizes - shared) DESC, rating DESC, liked_item) AS place
           FROM reasons WHERE shared > 0)
SELECT r.item_id, r.user_id, k.liked_item, k.similarity, k.rating
FROM recs r LEFT JOIN ranked k ON k.place = 1 AND k.item_id = r.item_id AND k.user_id = r.user_id"""


def _name(const: str) -> str:
    return const[: -len("_SQL")].lower()


ORACLES: dict[str, str] = {
    _name(k): v for k, v in dict(globals()).items() if k.endswith("_SQL") and isinstance(v, str)
}
