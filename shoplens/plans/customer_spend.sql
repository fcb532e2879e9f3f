-- Exact spend and first valid line per customer.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers))
select customer_id, cast(sum(quantity * price) as double) as total_spent,
       min(seq) as first_seq
from valid group by customer_id
