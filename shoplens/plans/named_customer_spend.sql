-- Customer spend with the current customer name.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers)),
names as (
  select id, name from shoppers
  qualify row_number() over (partition by id order by seq desc) = 1)
select v.customer_id, n.name as customer_name,
       cast(sum(quantity * price) as double) as total_spent, min(seq) as first_seq
from valid v left join names n on n.id = v.customer_id
group by v.customer_id, n.name
