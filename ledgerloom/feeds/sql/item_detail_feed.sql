SELECT *, (position - 1) // 100 + 1 AS page, ceil(count(*) OVER () / 100)::BIGINT AS total_pages
FROM (SELECT ${item_columns}, row_number() OVER (ORDER BY item_id NULLS FIRST, inv_mast_uid) AS position FROM inv_mast)
