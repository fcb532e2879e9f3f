-- Valid and orphan line counts and both grand totals.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers))
select cast((select count(*) from valid) as bigint) as valid_lines,
       cast((select count(*) from purchases) - (select count(*) from valid) as bigint) as orphan_lines,
       (select cast(coalesce(sum(quantity * price), 0) as double) from valid) as total_spent,
       (select cast(coalesce(sum(quantity * price), 0) as double) from valid) as total_revenue
