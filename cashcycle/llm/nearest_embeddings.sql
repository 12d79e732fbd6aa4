WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0, false)) AS signs
    FROM embeddings
    WHERE len(embedding) > 0
)
SELECT q.vec_id AS query_id,
       c.vec_id AS neighbour_id,
       len(list_filter(list_zip(q.signs, c.signs), lambda pair: pair[1] <> pair[2])) AS distance,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank
FROM codes q
JOIN codes c ON q.vec_id <> c.vec_id AND len(q.signs) = len(c.signs)
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 10
