WITH d AS (
    SELECT shopper_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM shoppers
), n AS (
    SELECT *, CASE WHEN length(digits) = 11 AND digits LIKE '8%' THEN '7' || substr(digits, 2) ELSE digits END AS n FROM d
)
SELECT shopper_id, phone, CASE WHEN length(n) = 11 AND n LIKE '7%' THEN '+' || n END AS phone_norm FROM n WHERE phone IS NOT NULL
