SELECT shipping_id, state, status, state_at FROM (
    SELECT *, row_number() OVER (PARTITION BY shipping_id ORDER BY state_at DESC, row_id DESC) AS rn FROM shipping_wide
) WHERE rn = 1
