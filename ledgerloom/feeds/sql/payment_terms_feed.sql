WITH tiers AS (
    SELECT * REPLACE (trim(terms_id, ${white_space}) AS terms_id),
           {percent: (discount_pct * 100)::DECIMAL(23, 4), end_of_month: coalesce(day_of_month, 0) <> 0,
            days: coalesce(discount_days, 0), months: coalesce(months, 0)} AS entry
    FROM erp_setup WHERE kind = 'terms'
), terms AS (
    SELECT terms_id, max(terms_desc) AS terms_desc, coalesce(max(net_days), 0) AS net_days,
           max(terms_day_of_month) AS net_day, max(terms_months) AS net_months, max(date_last_modified) AS modified,
           coalesce(list(entry ORDER BY discount_days NULLS LAST, entry) FILTER (discount_pct > 0), []) AS discounts
    FROM tiers WHERE terms_id <> '' GROUP BY ALL
)
SELECT terms_id, coalesce(nullif(terms_desc, ''), terms_id) AS name, strftime(modified, ${iso}) AS updated_at,
       coalesce(net_months, CASE WHEN net_day IS NOT NULL THEN 0 END) AS start_months,
       CASE WHEN net_days <> 0 OR net_months <> 0
            THEN list_append(discounts, {percent: 0, end_of_month: coalesce(net_day, 0) <> 0, days: net_days,
                                         months: coalesce(net_months, 0)})
            WHEN len(discounts) > 0 THEN discounts
            ELSE [{percent: 0, end_of_month: false, days: 0, months: 0}] END AS schedule
FROM terms
