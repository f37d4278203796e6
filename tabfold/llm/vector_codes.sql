WITH RECURSIVE usable AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector, len(embedding) // 4 AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), parts AS (
    SELECT vec_id, label, part, vector[part * width + 1:(part + 1) * width] AS own FROM usable, range(4) AS t(part)
), codebooks AS (
    SELECT 0 AS rounds, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS number, own AS entry
    FROM parts
    QUALIFY number < 256
    UNION ALL
    SELECT rounds + 1, part, number,
           CASE WHEN members IS NULL THEN entry
                ELSE [floor(list_sum([x[i + 1] FOR x IN members]) / len(members)) FOR i IN range(len(entry))] END
    FROM (
        SELECT rounds, part, number, any_value(entry) AS entry, list(own) FILTER (WHERE place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id, part
                ORDER BY list_dot_product(entry, entry) - 2 * list_dot_product(own, entry), number
            ) AS place
            FROM codebooks JOIN parts USING (part)
            WHERE rounds < 4
        )
        GROUP BY rounds, part, number
    )
), assigned AS (
    SELECT vec_id, label, part, number,
           (list_dot_product(own, own) + list_dot_product(entry, entry) - 2 * list_dot_product(own, entry))::BIGINT
               AS distance
    FROM parts JOIN codebooks USING (part)
    WHERE rounds = 4
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, number) = 1
)
SELECT vec_id, string_agg(printf('%02x', number), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(entry::BIGINT[], ','), ',' ORDER BY part, number))
        FROM codebooks WHERE rounds = 4) AS codebooks_sha256
FROM assigned
GROUP BY vec_id, label
