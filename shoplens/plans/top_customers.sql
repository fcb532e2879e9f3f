-- The five biggest spenders; ties go to the earlier first valid line.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers)),
spend as (
  select customer_id, sum(quantity * price) as total, min(seq) as first_seq
  from valid group by customer_id),
names as (
  select id, name from shoppers
  qualify row_number() over (partition by id order by seq desc) = 1)
select cast(row_number() over (order by total desc, first_seq) as integer) as position,
       s.customer_id, n.name as customer_name, cast(total as double) as total_spent
from spend s left join names n on n.id = s.customer_id
order by total desc, first_seq
limit 5
