WITH byte_steps AS (
    SELECT list_transform(
        range(256),
        lambda byte: list_reduce(range(8), lambda crc, _: xor(crc >> 1, (crc & 1) * 3988292384), byte)
    ) AS steps
),
words AS (
    SELECT doc_id, is_target,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        )) AS word
    FROM (
        SELECT doc_id, false AS is_target, text FROM documents
        UNION ALL
        SELECT NULL, true, text FROM benchmark
    )
),
buckets AS (
    SELECT word,
        xor(4294967295, list_reduce(
            list_transform(regexp_extract_all(hex(word), '..'), lambda pair: ('0x' || pair)::BIGINT),
            lambda crc, byte: xor(crc >> 8, steps[1 + xor(crc & 255, byte)]),
            4294967295
        )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words), byte_steps
),
gains AS (
    SELECT bucket,
        floor(1000 * ln(
            (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
        ))::BIGINT AS gain
    FROM (
        SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
        FROM words JOIN buckets USING (word)
        GROUP BY bucket
    )
),
weights AS (
    SELECT doc_id, count(*) AS n_words, sum(gain)::BIGINT AS total
    FROM words JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
),
scores AS (
    SELECT doc_id,
        coalesce(n_words, 0) AS n_features,
        coalesce(total, 0) AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
)
SELECT *,
    CASE
        WHEN n_features >= 20 AND row_number() OVER best_first <= count(*) OVER alike // 10
        THEN row_number() OVER best_first
    END AS rank
FROM scores
WINDOW alike AS (PARTITION BY n_features >= 20), best_first AS (alike ORDER BY score DESC, doc_id)
