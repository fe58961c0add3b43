SELECT import_set_no AS import_set_number, place::DECIMAL(18, 2) AS line_no, text['itemId'] AS item_id,
       number['unitQuantity'] AS unit_quantity, text['unitOfMeasure'] AS unit_of_measure,
       text['unitPrice'] AS unit_price, text['extendedDescription'] AS extended_description,
       number['sourceLocationId'] AS source_location_id, number['shipLocationId'] AS ship_location_id,
       text['productGroupId'] AS product_group_id, number['supplierId'] AS supplier_id,
       text['supplierName'] AS supplier_name, text['requiredDate'] AS required_date,
       text['expediteDate'] AS expedite_date, text['willCall'] AS will_call, text['taxItem'] AS tax_item,
       text['okToInterchange'] AS ok_to_interchange, text['pricingUnit'] AS pricing_unit,
       text['commissionCost'] AS commission_cost, text['otherCost'] AS other_cost, text['poCost'] AS po_cost,
       text['disposition'] AS disposition, text['scheduled'] AS scheduled,
       text['manualPriceOverride'] AS manual_price_override, text['commissionCostEdited'] AS commission_cost_edited,
       text['otherCostEdited'] AS other_cost_edited, text['captureUsage'] AS capture_usage,
       text['tagAndHoldClassId'] AS tag_and_hold_class_id, NULL::VARCHAR AS contract_bin_id,
       text['contractNo'] AS contract_no, number['allocationQty'] AS allocation_qty, text['promiseDate'] AS promise_date
FROM (SELECT *, ${record_texts} AS text, ${record_numbers} AS number
      FROM (SELECT import_set_no, unnest(json_extract(sent, '$.lines[*]')) AS record,
                   generate_subscripts(json_extract(sent, '$.lines[*]'), 1) AS place
            FROM ${acknowledgements} a JOIN ${sent_orders} s ON s.id = a.payload_id AND s.order_pos = a.order_pos))
