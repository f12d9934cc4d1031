"""Brute-force DuckDB reference queries that compute the corpus jobs' expected output for tests."""

_REACHABILITY_CTE = """
reached(id, other) AS (
    SELECT id, id FROM items UNION SELECT reached.id, b FROM reached JOIN links ON other = a
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), items AS (
    SELECT doc_id AS id, if(len(words) < 2, words,
        list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])
    ) AS shingles
    FROM texts
), occurrences AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items
), links AS (
    SELECT x.id AS a, y.id AS b FROM occurrences x JOIN occurrences y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM items JOIN components USING (id)
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y
    ON x.id != y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
), {_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
    id = component_id AS kept
FROM components
"""

_TURN_ORDER = "ORDER BY turn NULLS LAST, role, text"
TURN_AND_LOSS_DIGESTS = f"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' {_TURN_ORDER}) AS said,
        string_agg(if(role = 'assistant', text, ''), '' {_TURN_ORDER}) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256
FROM joined
"""


def _nearest_centroids_cte(round_no: int) -> str:
    return f"""
members_{round_no} AS MATERIALIZED (
    SELECT vec_id, point, cluster,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(point, centroid)])
            AS distance
    FROM points, centroids_{round_no}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _updated_centroids_cte(round_no: int) -> str:
    return f"""{_nearest_centroids_cte(round_no)}, centroids_{round_no + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(means, centroid) AS centroid
    FROM centroids_{round_no} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY place) AS means FROM (
            SELECT cluster, place, floor(sum(point[place]) / count(*))::BIGINT AS mean
            FROM members_{round_no}, range(1, 65) AS places(place) GROUP BY cluster, place
        ) GROUP BY cluster
    ) USING (cluster)
)"""


INTEGER_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster,
        point AS centroid
    FROM points QUALIFY cluster < 16
), {", ".join(map(_updated_centroids_cte, range(3)))}, {_nearest_centroids_cte(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members_3 JOIN centroids_3 USING (cluster)
"""
