-- Current stock against the units sold in the 28 days up to the latest valid line.
with cur as (select * from product_catalog qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select * from purchases
  where date is not null and product_id in (select id from product_catalog) and customer_id in (select id from shoppers)),
sold as (
  select product_id, sum(quantity) as units from valid
  where date > (select max(date) from valid) - 28 group by product_id)
select cur.id as product_id, cur.name as product_name, cur.stock, cast(coalesce(units, 0) as bigint) as units_sold,
       case when units > 0 then cast(cur.stock * 28 as double) / cast(units as double) end as days_left
from cur left join sold on sold.product_id = cur.id
