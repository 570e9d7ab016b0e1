WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM vectors one JOIN vectors other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.v, other.v) >= 0.93
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT b, origin FROM reached JOIN links ON vec_id = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
