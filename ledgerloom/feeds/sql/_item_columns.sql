item_id, inv_mast_uid, item_desc, delete_flag, weight, net_weight, inactive, default_sales_discount_group,
extended_desc, keywords, base_unit, commodity_code, length, width, height
