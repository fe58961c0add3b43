SELECT import_set_no, number['customerId'] AS customer_id, text['customerName'] AS customer_name,
       text['companyId'] AS company_id, number['salesLocationId'] AS sales_location_id,
       text['customerPoNumber'] AS customer_po_number, text['contactId'] AS contact_id,
       text['contactName'] AS contact_name, coalesce(text['taker'], 'API') AS taker, text['jobName'] AS job_name,
       text['orderDate'] AS order_date, text['requiredDate'] AS requested_date, text['quote'] AS quote,
       coalesce(text['approved'], 'N') AS approved, number['shipToId'] AS ship_to_id,
       text['shipToName'] AS ship_to_name, text['shipToAddress1'] AS ship_to_address_1,
       text['shipToAddress2'] AS ship_to_address_2, text['shipToCity'] AS ship_to_city,
       text['shipToState'] AS ship_to_state, text['shipToZipCode'] AS ship_to_zip_code,
       text['shipToCountry'] AS ship_to_country, number['sourceLocationId'] AS source_location_id,
       number['carrierId'] AS carrier_id, text['carrierName'] AS carrier_name, text['route'] AS route,
       text['packingBasis'] AS packing_basis, text['deliveryInstructions'] AS delivery_instructions,
       text['terms'] AS terms, text['termsDesc'] AS terms_desc, text['willCall'] AS will_call,
       text['class1'] AS class_1, text['class2'] AS class_2, text['class3'] AS class_3, text['class4'] AS class_4,
       text['class5'] AS class_5, text['rmaFlag'] AS rma_flag, text['freightCode'] AS freight_code,
       text['thirdPartyBillingFlagDesc'] AS third_party_billing_flag_desc,
       text['captureUsageDefault'] AS capture_usage_default, text['allocate'] AS allocate,
       text['contractNumber'] AS contract_number, text['invoiceBatchNumber'] AS invoice_batch_number,
       text['shipToEmailAddress'] AS ship_to_email_address,
       text['setInvoiceExchangeRateSourceDesc'] AS set_invoice_exchange_rate_source_desc,
       text['shipToPhone'] AS ship_to_phone, text['currencyId'] AS currency_id,
       text['applyBuilderAllowanceFlag'] AS apply_builder_allowance_flag,
       text['quoteExpirationDate'] AS quote_expiration_date, text['promiseDate'] AS promise_date
FROM (SELECT *, ${record_texts} AS text, ${record_numbers} AS number
      FROM (SELECT import_set_no, json_extract(sent, '$.header') AS record
            FROM ${acknowledgements} a JOIN ${sent_orders} s ON s.id = a.payload_id AND s.order_pos = a.order_pos))
