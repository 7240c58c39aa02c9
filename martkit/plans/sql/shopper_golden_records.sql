WITH RECURSIVE phones AS (
    SELECT shopper_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, email FROM shoppers
), norm AS (
    SELECT shopper_id, email,
           CASE WHEN length(digits) = 11 AND digits LIKE '8%' THEN '7' || substr(digits, 2) ELSE digits END AS n
    FROM phones
), keys AS (
    SELECT shopper_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM norm WHERE email IS NOT NULL
    UNION ALL
    SELECT shopper_id, 'p:+' || n FROM norm WHERE length(n) = 11 AND n LIKE '7%'
), edges AS (
    SELECT DISTINCT a.shopper_id AS src, b.shopper_id AS dst FROM keys a JOIN keys b USING (k)
), reach(src, dst) AS (
    SELECT shopper_id, shopper_id FROM shoppers
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
), clusters AS (
    SELECT src AS shopper_id, min(dst) AS cluster_id FROM reach GROUP BY src
),
d AS (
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
), profiles AS (
SELECT shopper_id,nullif(lower(regexp_replace(login, '^\s+|\s+$', '', 'g')), '') AS login,
       nullif(regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS full_name,
       nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
       CASE WHEN length(n) = 11 AND n LIKE '7%' THEN '+' || n END AS phone_norm, city_id, registered_at,
       CASE WHEN NOT token THEN parsed END AS birth_date,
       CASE WHEN birth_date_raw IS NOT NULL AND NOT token AND parsed IS NULL THEN ['birth_date_raw'] ELSE []::VARCHAR[] END AS failed_columns
FROM p
), people AS (
    SELECT cluster_id, count(*) AS profiles,
           arg_max(login, ROW(registered_at, shopper_id)) FILTER (WHERE login IS NOT NULL) AS login,
           arg_max(full_name, ROW(registered_at, shopper_id)) FILTER (WHERE full_name IS NOT NULL) AS full_name,
           arg_max(email, ROW(registered_at, shopper_id)) FILTER (WHERE email IS NOT NULL) AS email,
           arg_max(phone_norm, ROW(registered_at, shopper_id)) FILTER (WHERE phone_norm IS NOT NULL) AS phone_norm,
           arg_max(city_id, ROW(registered_at, shopper_id)) FILTER (WHERE city_id IS NOT NULL) AS city_id,
           arg_max(birth_date, ROW(registered_at, shopper_id)) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
           min(registered_at) AS registered_at
    FROM profiles JOIN clusters USING (shopper_id) GROUP BY cluster_id
), placed AS (
    SELECT cluster_id, count(*) AS orders, max(order_ts) AS last_order_at FROM shop_orders JOIN clusters USING (shopper_id) GROUP BY cluster_id
)
SELECT cluster_id AS shopper_id, profiles, login, full_name, email, phone_norm, city_id, birth_date, registered_at,
       coalesce(orders, 0) AS orders, last_order_at
FROM people LEFT JOIN placed USING (cluster_id)
