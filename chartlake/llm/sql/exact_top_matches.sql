WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT queries.vec_id AS query_id, others.vec_id,
           list_dot_product(queries.weights, others.weights)::BIGINT AS score
    FROM vectors AS queries JOIN vectors AS others ON queries.vec_id <> others.vec_id
    WHERE queries.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
