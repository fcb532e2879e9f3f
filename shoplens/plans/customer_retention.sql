-- Customers of each first month who ordered in each later month.
with active as (
  select distinct customer_id, date_trunc('month', date)::date as month from purchases
  where date is not null and product_id in (select id from product_catalog) and customer_id in (select id from shoppers)),
c as (select *, min(month) over (partition by customer_id) as cohort from active),
n as (select cohort, month, count(*) as customers from c group by cohort, month)
select n.cohort, n.month, s.customers as cohort_size, n.customers, n.customers / s.customers as retention
from n join n s on s.cohort = n.cohort and s.month = n.cohort
