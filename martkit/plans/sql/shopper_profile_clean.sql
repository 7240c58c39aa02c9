WITH d AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM shoppers
), n AS (
    SELECT *, CASE WHEN length(digits) = 11 AND digits LIKE '8%' THEN '7' || substr(digits, 2) ELSE digits END AS n FROM d
)
, b AS (
    SELECT *, regexp_replace(birth_date_raw, '^\s+|\s+$', '', 'g') AS raw,
           lower(regexp_replace(birth_date_raw, '^\s+|\s+$', '', 'g')) IN ('', 'n/a', '0000-00-00') AS token
    FROM n
), p AS (
    SELECT *, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(raw, '%Y-%m-%d')::DATE
                   WHEN regexp_full_match(raw, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(raw, '%d.%m.%Y')::DATE END AS parsed
    FROM b
)
SELECT shopper_id,
       nullif(lower(regexp_replace(login, '^\s+|\s+$', '', 'g')), '') AS login,
       nullif(regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS full_name,
       nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
       CASE WHEN length(n) = 11 AND n LIKE '7%' THEN '+' || n END AS phone_norm, city_id, registered_at,
       CASE WHEN NOT token THEN parsed END AS birth_date,
       CASE WHEN birth_date_raw IS NOT NULL AND NOT token AND parsed IS NULL THEN ['birth_date_raw'] ELSE []::VARCHAR[] END AS failed_columns
FROM p
