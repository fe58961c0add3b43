(((coalesce(qty_ordered, 0)::DOUBLE * coalesce(unit_size, unit_quantity, 1)::DOUBLE)
  / coalesce(nullif(pricing_unit_size, 0), 1)::DOUBLE) * coalesce(unit_price, 0)::DOUBLE)
