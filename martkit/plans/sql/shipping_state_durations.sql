WITH once AS (
    SELECT shipping_id, state, state_at, min(row_id) AS row_id FROM shipping_wide GROUP BY ALL
)
SELECT shipping_id, state, state_at AS entered_at,
       lead(state_at) OVER w AS left_at,
       (epoch_us(lead(state_at) OVER w) - epoch_us(state_at)) / 3.6e9 AS hours_in_state
FROM once
WINDOW w AS (PARTITION BY shipping_id ORDER BY state_at, row_id)
