WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE label IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON reachable.other = links.vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reachable GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
