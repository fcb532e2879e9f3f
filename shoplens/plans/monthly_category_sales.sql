-- Valid lines, customers and exact revenue per month and current category, and the change from the month before.
with cur as (
  select * from product_catalog qualify row_number() over (partition by id order by seq desc) = 1),
m as (
  select date_trunc('month', p.date)::date as month, cur.category, count(*) as lines,
         count(distinct p.customer_id) as customers, sum(p.quantity * cur.price) as total
  from purchases p join cur on p.product_id = cur.id
  where p.customer_id in (select id from shoppers) group by all)
select m.month, m.category, m.lines, m.customers, cast(m.total as double) as total_revenue,
       cast(m.total - b.total as double) as revenue_change
from m left join m b on b.category is not distinct from m.category and b.month = (m.month - interval 1 month)::date
