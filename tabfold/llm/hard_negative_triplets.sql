WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, other.label = anchor.label AS same_label,
           list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON other.vec_id <> anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON n.anchor_id = p.anchor_id AND NOT n.same_label
WHERE 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
