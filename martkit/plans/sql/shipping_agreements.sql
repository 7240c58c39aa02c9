WITH p AS (SELECT *,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 1)::BIGINT END AS agreement_id,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 2) END AS agreement_number,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 3)::DOUBLE END AS agreement_rate,
       CASE WHEN regexp_full_match(agreement_info, '([0-9]+):([^:]+):([0-9]+(\.[0-9]+)?):([0-9]+(\.[0-9]+)?)') THEN split_part(agreement_info, ':', 4)::DOUBLE END AS agreement_commission,
       CASE WHEN length(transfer_info) - length(replace(transfer_info, ':', '')) = 1 THEN lower(trim(split_part(transfer_info, ':', 1))) END AS transfer_type,
       CASE WHEN length(transfer_info) - length(replace(transfer_info, ':', '')) = 1 THEN lower(trim(split_part(transfer_info, ':', 2))) END AS transfer_model
FROM shipping_wide)
SELECT DISTINCT agreement_id, agreement_number, agreement_rate, agreement_commission FROM p WHERE agreement_id IS NOT NULL
