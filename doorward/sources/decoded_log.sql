-- Every message with its decoded fields.
WITH texts AS (
    SELECT *, TRY(decode(value)) AS text FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
), fields AS (
    SELECT msg_partition, msg_offset, value,
           make_timestamp(epoch_us(received_at)) AS received_at,
           body IS NOT NULL AS is_object,
           body ->> '/ip' AS ip,
           body ->> '/action' AS action,
           CASE WHEN json_type(body, '/port') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '/port' AS INTEGER) END AS port,
           CASE WHEN json_type(body, '/ts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR (body ->> '/ts') IN ('NaN', 'Infinity', '-Infinity')
                THEN (body ->> '/ts')::DOUBLE END AS ts
    FROM objects
)
SELECT *, CASE WHEN ts >= 0 AND ts < 4102444800
               THEN make_timestamp(trunc(ts * 1000000)::BIGINT) END AS event_time
FROM fields
