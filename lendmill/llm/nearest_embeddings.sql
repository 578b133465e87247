-- uses: quantized_embeddings
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, held.vec_id, list_inner_product(asked.vector, held.vector)::BIGINT AS score
    FROM quantized_embeddings asked JOIN quantized_embeddings held ON asked.vec_id != held.vec_id
    WHERE asked.vec_id % 50 = 0
)
QUALIFY rank <= 5
