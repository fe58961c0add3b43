WITH RECURSIVE parents AS (
    SELECT c.voucher_no, c.invoice_amount, min(p.voucher_no) AS parent_voucher_no
    FROM apinv_hdr c LEFT JOIN apinv_hdr p
        ON p.company_no = c.company_no AND p.vendor_id = c.vendor_id AND p.voucher_no < c.voucher_no
       AND trim(p.invoice_no, ${white_space}) = nullif(trim(c.voucher_ref_inv_no, ${white_space}), '')
    GROUP BY ALL
), family AS (
    SELECT *, voucher_no AS root_voucher_no, 0 AS depth FROM parents WHERE parent_voucher_no IS NULL
    UNION ALL
    SELECT c.*, root_voucher_no, depth + 1 FROM parents c JOIN family p ON p.voucher_no = c.parent_voucher_no
)
SELECT voucher_no, parent_voucher_no, root_voucher_no, depth,
       coalesce(sum(invoice_amount) OVER (PARTITION BY root_voucher_no), 0) AS family_amount
FROM family
