-- Valid order lines with the current price and the exact amount.
with cur as (
  select * from product_catalog
  qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.price from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers))
select seq, id, customer_id, product_id, quantity, price,
       cast(quantity * price as decimal(38, 2)) as amount
from valid
