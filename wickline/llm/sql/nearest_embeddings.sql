-- What nearest_embeddings returns, by scoring every pair in DuckDB. The vectors must be of one length.
WITH vectors AS (
    SELECT vec_id, [floor(1024 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
