-- Whole order lines whose product or customer is unknown, one row per line and missing dimension.
select *, 'product' as missing from purchases where product_id not in (select id from product_catalog)
union all
select *, 'customer' as missing from purchases where customer_id not in (select id from shoppers)
