-- Revenue, returns and refunds of every product that was sold or returned.
with cur as (
  select * from product_catalog qualify row_number() over (partition by id order by seq desc) = 1),
sold as (
  select p.product_id, sum(p.quantity * cur.price) as total from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers) group by p.product_id),
back as (select product_id, count(*) as n, sum(refund) as refund from refunds group by product_id),
ids as (select product_id from sold union select product_id from back)
select ids.product_id, cur.name as product_name, cast(coalesce(total, 0) as double) as total_revenue,
       coalesce(n, 0) as total_returns, cast(coalesce(refund, 0) as double) as total_refund_amount,
       cast(coalesce(total, 0) - coalesce(refund, 0) as double) as net_revenue
from ids left join sold using (product_id) left join back using (product_id) left join cur on cur.id = ids.product_id
