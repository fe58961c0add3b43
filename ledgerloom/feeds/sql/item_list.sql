SELECT row_number() OVER (ORDER BY item_id DESC NULLS LAST, inv_mast_uid) AS position, item_id, item_desc
FROM inv_mast WHERE inactive = 'N' QUALIFY position <= 100
