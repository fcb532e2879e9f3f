-- One strict report per order date; the lists of a stopped date are null.
with cur as (
  select * from product_catalog qualify row_number() over (partition by id order by seq desc) = 1),
people as (
  select * from shoppers qualify row_number() over (partition by id order by seq desc) = 1),
lines as (
  select p.*, cur.price, cur.name as product_name, people.id as known, people.name as customer_name
  from purchases p left join cur on cur.id = p.product_id left join people on people.id = p.customer_id),
runs as (
  select date, min(seq) filter (price is null) as no_price, min(seq) filter (known is null) as no_customer
  from lines group by date),
customers as (
  select date, list({'customer_id': customer_id, 'customer_name': customer_name, 'total_spent': cast(total as double)}
                    order by total desc, first_seq) as best
  from (select date, customer_id, customer_name, sum(quantity * price) as total, min(seq) as first_seq from lines group by date, customer_id, customer_name
        qualify row_number() over (partition by date order by total desc, first_seq) <= 5) group by date),
products as (
  select date, list({'product_id': cast(product_id as varchar), 'product_name': product_name, 'total_revenue': cast(total as double)}
                    order by total desc, first_seq) as best
  from (select date, product_id, product_name, sum(quantity * price) as total, min(seq) as first_seq from lines group by date, product_id, product_name
        qualify row_number() over (partition by date order by total desc, first_seq) <= 5) group by date),
orders as (select distinct id, date from purchases),
shipped as (
  select date, carrier, f.seq, case when status = 'delivered' then 'on_time' when case
       when late is null or trim(late, ' '||chr(9)||chr(10)||chr(13)) = '' then false
       when json_valid(late) is distinct from true then true
       when json_type(late) = 'NULL' then false
       when json_type(late) = 'BOOLEAN' then cast(json(late) as varchar) = 'true'
       when json_type(late) in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(late as double) <> 0
       when json_type(late) = 'VARCHAR' then json_extract_string(late, '$') <> ''
       when json_type(late) = 'ARRAY' then json_array_length(late) > 0
       when json_type(late) = 'OBJECT' then len(json_keys(late)) > 0
       else true
     end then 'delayed' else 'undelivered' end as cls
  from fulfilments f join orders on orders.id = f.order_id),
carriers as (
  select date, list({'total_shipments': n, 'on_time_deliveries': on_time, 'delayed_shipments': delayed, 'carrier': carrier,
                     'undelivered_shipments': n - on_time - delayed} order by first_seq) as seen
  from (select date, carrier, count(*) as n, cast(count_if(cls = 'on_time') as bigint) as on_time,
               cast(count_if(cls = 'delayed') as bigint) as delayed, min(seq) as first_seq from shipped group by date, carrier)
  group by date),
reasons as (
  select date, list({'reason': reason, 'total_returns': n, 'total_refund_amount': cast(refund as double)} order by first_seq) as seen
  from (select date, reason, count(*) as n, sum(refund) as refund, min(r.seq) as first_seq
        from refunds r join orders on orders.id = r.order_id group by date, reason) group by date),
judged as (select date, coalesce(no_price, no_customer) as stopped_at, no_price is not null as unpriced from runs)
select j.date,
       case when stopped_at is null then 'success' else 'failed: order line ' || stopped_at || ' names '
         || case when unpriced then 'a product without a current price' else 'an unknown customer' end end as status,
       stopped_at,
       case when stopped_at is null then coalesce(customers.best, []) end as top_5_customers_by_total_spend,
       case when stopped_at is null then coalesce(products.best, []) end as top_5_products_by_revenue,
       case when stopped_at is null then coalesce(carriers.seen, []) end as shipping_performance_by_carrier,
       case when stopped_at is null then coalesce(reasons.seen, []) end as return_reason_analysis
from judged j
left join customers on customers.date is not distinct from j.date
left join products on products.date is not distinct from j.date
left join carriers on carriers.date is not distinct from j.date
left join reasons on reasons.date is not distinct from j.date
