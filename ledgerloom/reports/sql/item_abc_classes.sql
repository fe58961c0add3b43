WITH items AS (
    SELECT currency_id, inv_mast_uid, sum(extended_cost) AS spend FROM receipt_line
    WHERE delete_flag = 'N' AND date_created >= '2020-01-01' AND inv_mast_uid IS NOT NULL GROUP BY ALL HAVING spend > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(spend) OVER ranking AS cumulative_spend,
           sum(spend) OVER (PARTITION BY currency_id) AS whole
    FROM items WINDOW ranking AS (PARTITION BY currency_id ORDER BY spend DESC, inv_mast_uid)
)
SELECT * EXCLUDE (whole), CASE WHEN (cumulative_spend - spend) * 100 < whole * 80 THEN 'A'
                               WHEN (cumulative_spend - spend) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
