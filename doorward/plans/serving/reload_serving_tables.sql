SELECT table_name,
       count(*) FILTER (violations = '') AS row_count,
       count(*) FILTER (violations <> '') AS rejected_count,
       sum(count) FILTER (violations = '')::BIGINT AS count_sum,
       nullif(row_count, 0) AS max_id
FROM (SELECT unnest(['alerts', 'event_counts']) AS table_name)
LEFT JOIN $check_staged_constraints USING (table_name)
GROUP BY table_name
