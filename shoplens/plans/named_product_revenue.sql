-- Product revenue with the current listing name.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers))
select v.product_id, any_value(cur.name) as product_name,
       cast(sum(quantity * v.price) as double) as total_revenue, min(v.seq) as first_seq
from valid v join cur on cur.id = v.product_id
group by v.product_id
