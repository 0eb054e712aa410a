WITH tokens AS (
    SELECT doc_id, fold = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- CRC-32 of the id's digits, one bit at a time.
        SELECT *, xor(4294967295, list_reduce(
            flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next)), 4294967295)) % 7 AS fold
        FROM documents)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
