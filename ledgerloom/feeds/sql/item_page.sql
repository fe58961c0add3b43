SELECT ${item_columns}, row_number() OVER (ORDER BY item_id NULLS FIRST, inv_mast_uid) AS position,
       count(*) OVER () AS total, ceil(total / 100)::BIGINT AS total_pages, total_pages <= 1 AS last_page
FROM inv_mast WHERE inactive = 'N' QUALIFY position <= 100
