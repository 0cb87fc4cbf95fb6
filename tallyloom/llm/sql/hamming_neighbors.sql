WITH codes AS (
    SELECT DISTINCT vec_id, array_to_string(list_transform(embedding, lambda x: if(x > 0, '1', '0')), '')::BIT AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
), distances AS (
    SELECT query.vec_id AS query_id, other.vec_id AS neighbor_id,
        bit_count(xor(query.code, other.code))::INTEGER AS distance
    FROM codes query JOIN codes other ON bit_length(query.code) = bit_length(other.code)
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INTEGER AS rank,
    neighbor_id, distance
FROM distances
QUALIFY rank <= 10
