SELECT
    feed.received_at::DATE AS day,
    hour(feed.received_at)::INT AS hour,
    count(*) AS processed,
    count(*) - count(records.record_id) AS unreadable,
    count(*) FILTER (price < 0) AS errors,
    count(records.record_id) - count(price) AS missing_price
FROM transaction_feed feed LEFT JOIN records USING (record_id)
GROUP BY ALL
