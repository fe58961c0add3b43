WITH RECURSIVE holders AS (
    SELECT vendor_id AS node,
           unnest([CASE WHEN regexp_matches(address.central_phone_number, '[1-9]')
                        THEN 'phone ' || regexp_replace(address.central_phone_number, '[^0-9]', '', 'g') END,
                   'mailbox ' || lower(nullif(trim(address.email_address, ${white_space}), ''))]) AS shared
    FROM vendor_master
),
${lowest_linked}
SELECT node AS vendor_id, lowest AS cluster_id, count(*) OVER (PARTITION BY lowest) AS cluster_size FROM lowest_linked
