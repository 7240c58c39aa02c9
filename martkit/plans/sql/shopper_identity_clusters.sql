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
)
SELECT shopper_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
