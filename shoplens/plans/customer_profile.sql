-- Orders, spend, best category, shipments and refunds of every customer id.
with cur as (select * from product_catalog qualify row_number() over (partition by id order by seq desc) = 1),
people as (select * from shoppers qualify row_number() over (partition by id order by seq desc) = 1),
valid as (
  select p.*, cur.category, p.quantity * cur.price as amount from purchases p join cur on cur.id = p.product_id
  where p.customer_id in (select id from shoppers)),
sums as (
  select customer_id, count(*) as lines, min(date) as first_order, max(date) as last_order, sum(amount) as total
  from valid group by customer_id),
categories as (
  select customer_id, category, sum(amount) as total, min(seq) as first_seq from valid group by customer_id, category
  qualify row_number() over (partition by customer_id order by sum(amount) desc, min(seq)) = 1),
orders as (select distinct id, customer_id from valid),
shipped as (
  select customer_id, count(*) as n, count_if(status is distinct from 'delivered' and case
       when late is null or trim(late, ' '||chr(9)||chr(10)||chr(13)) = '' then false
       when json_valid(late) is distinct from true then true
       when json_type(late) = 'NULL' then false
       when json_type(late) = 'BOOLEAN' then cast(json(late) as varchar) = 'true'
       when json_type(late) in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(late as double) <> 0
       when json_type(late) = 'VARCHAR' then json_extract_string(late, '$') <> ''
       when json_type(late) = 'ARRAY' then json_array_length(late) > 0
       when json_type(late) = 'OBJECT' then len(json_keys(late)) > 0
       else true
     end) as delayed
  from fulfilments f join orders on orders.id = f.order_id group by customer_id),
returned as (select customer_id, sum(refund) as refund from refunds r join orders on orders.id = r.order_id group by customer_id)
select people.id as customer_id, people.name as customer_name, coalesce(lines, 0) as lines, first_order, last_order,
       cast(coalesce(sums.total, 0) as double) as total_spent, category as top_category, coalesce(n, 0) as shipments,
       cast(coalesce(delayed, 0) as bigint) as delayed_shipments, cast(coalesce(refund, 0) as double) as total_refund_amount
from people left join sums on sums.customer_id = people.id left join categories on categories.customer_id = people.id
left join shipped on shipped.customer_id = people.id left join returned on returned.customer_id = people.id
