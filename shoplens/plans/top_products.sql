-- The five products with the most revenue; ties go to the earlier first line.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers)),
revenue as (
  select product_id, sum(quantity * price) as total, min(seq) as first_seq
  from valid group by product_id)
select cast(row_number() over (order by total desc, first_seq) as integer) as position,
       cast(r.product_id as varchar) as product_id, cur.name as product_name,
       cast(total as double) as total_revenue
from revenue r join cur on cur.id = r.product_id
order by total desc, first_seq
limit 5
