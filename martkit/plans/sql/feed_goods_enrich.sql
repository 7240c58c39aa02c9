SELECT f.uniq_id, f.report_date, f.item_id, f.quantity, f.payment_amount,
       regexp_replace(g.product_name, '^\s+|\s+$', '', 'g') AS product_name, g.category, g.list_price, g.vendor_id
FROM order_feed f LEFT JOIN goods g ON g.product_id = f.item_id
