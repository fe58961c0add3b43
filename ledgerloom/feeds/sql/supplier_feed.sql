SELECT vendor_id, company_id, nullif(vendor_name, '') AS vendor_name,
       address.delete_flag IS DISTINCT FROM 'Y' AS is_active,
       CASE currency_id ${currency_codes} ELSE 'UNKNOWN' END AS currency,
       CASE WHEN company_id <> '' THEN nullif(ap_account_no, '') END AS ap_account_no,
       CASE WHEN company_id <> '' THEN nullif(default_purch_acct_no, '') END AS default_purch_acct_no,
       nullif(trim(concat_ws(' ', address.mail_address1, address.mail_address2), ${white_space}), '') AS street_address,
       nullif(address.mail_city, '') AS mail_city, nullif(address.mail_postal_code, '') AS mail_postal_code,
       nullif(address.mail_country, '') AS mail_country, nullif(address.email_address, '') AS email_address,
       nullif(terms_id, '') AS terms_id, nullif(terms_desc, '') AS terms_desc, discount_pct, discount_days, net_days,
       strftime(greatest(v.date_last_modified, t.date_last_modified), ${iso}) AS updated_at
FROM vendor_master v JOIN erp_setup t ON t.kind = 'terms' AND t.terms_id = v.default_terms_id
WHERE address IS NOT NULL
