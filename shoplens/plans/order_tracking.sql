-- Per order id: its newest line, its shipments with the latest one's carrier and class, and its returns.
with o as (
  select * from purchases qualify row_number() over (partition by id order by seq desc) = 1),
s as (
  select order_id, count(*) as shipments, min(shipped_at) as first_shipped_at from fulfilments group by order_id),
latest as (
  select * from fulfilments qualify row_number() over (partition by order_id order by seq desc, id desc) = 1),
r as (
  select order_id, count(*) as returns, sum(refund) as refund from refunds group by order_id)
select o.id as order_id, o.customer_id, o.product_id, o.quantity, o.date,
       coalesce(s.shipments, 0) as shipments, s.first_shipped_at, latest.carrier as last_carrier,
       case when latest.order_id is null then null
            when latest.status = 'delivered' then 'on_time'
            when case
       when late is null or trim(late, ' '||chr(9)||chr(10)||chr(13)) = '' then false
       when json_valid(late) is distinct from true then true
       when json_type(late) = 'NULL' then false
       when json_type(late) = 'BOOLEAN' then cast(json(late) as varchar) = 'true'
       when json_type(late) in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(late as double) <> 0
       when json_type(late) = 'VARCHAR' then json_extract_string(late, '$') <> ''
       when json_type(late) = 'ARRAY' then json_array_length(late) > 0
       when json_type(late) = 'OBJECT' then len(json_keys(late)) > 0
       else true
     end then 'delayed' else 'undelivered' end as last_class,
       coalesce(r.returns, 0) as returns, cast(coalesce(r.refund, 0) as decimal(38, 2)) as total_refund_amount
from o left join s on s.order_id = o.id left join latest on latest.order_id = o.id left join r on r.order_id = o.id
