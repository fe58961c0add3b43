SELECT terms_id, 'C2;' || terms_id AS external_system_id, coalesce(nullif(max(terms_desc), ''), terms_id) AS name,
       coalesce(max(net_days), 0) AS net_days, max(date_last_modified) AS updated_at,
       coalesce(list((discount_pct * 100)::DECIMAL(23, 4) ORDER BY discount_days NULLS LAST, discount_pct)
                FILTER (discount_pct > 0), []) AS discount_percents
FROM (SELECT * REPLACE (trim(terms_id, ${white_space}) AS terms_id) FROM erp_setup)
WHERE kind = 'terms' AND terms_id <> '' AND date_last_modified >= '2024-07-01' GROUP BY terms_id
