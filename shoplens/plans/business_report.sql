-- The batch report: one row of four lists, each its section's rows in order.
select
  coalesce((select list({'customer_id': customer_id, 'customer_name': customer_name, 'total_spent': total_spent} order by position) from (
    with cur as (
      select * from product_catalog
      qualify row_number() over (partition by id order by seq desc) = 1),
    valid as (
      select p.*, cur.price from purchases p join cur on p.product_id = cur.id
      where p.customer_id in (select id from shoppers)),
    spend as (
      select customer_id, sum(quantity * price) as total, min(seq) as first_seq
      from valid group by customer_id),
    names as (
      select id, name from shoppers
      qualify row_number() over (partition by id order by seq desc) = 1)
    select cast(row_number() over (order by total desc, first_seq) as integer) as position,
           s.customer_id, n.name as customer_name, cast(total as double) as total_spent
    from spend s left join names n on n.id = s.customer_id
    order by total desc, first_seq
    limit 5
  )), []) as top_5_customers_by_total_spend,
  coalesce((select list({'product_id': product_id, 'product_name': product_name, 'total_revenue': total_revenue} order by position) from (
    with cur as (
      select * from product_catalog
      qualify row_number() over (partition by id order by seq desc) = 1),
    valid as (
      select p.*, cur.price from purchases p join cur on p.product_id = cur.id
      where p.customer_id in (select id from shoppers)),
    revenue as (
      select product_id, sum(quantity * price) as total, min(seq) as first_seq
      from valid group by product_id)
    select cast(row_number() over (order by total desc, first_seq) as integer) as position,
           cast(r.product_id as varchar) as product_id, cur.name as product_name,
           cast(total as double) as total_revenue
    from revenue r join cur on cur.id = r.product_id
    order by total desc, first_seq
    limit 5
  )), []) as top_5_products_by_revenue,
  coalesce((select list({'total_shipments': total_shipments, 'on_time_deliveries': on_time_deliveries, 'delayed_shipments': delayed_shipments, 'carrier': carrier, 'undelivered_shipments': undelivered_shipments} order by position) from (
    with classed as (
      select carrier, seq,
        case when status = 'delivered' then 'on_time'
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
      end then 'delayed'
             else 'undelivered' end as cls
      from fulfilments),
    counts as (
      select carrier, count(*) as total, count_if(cls = 'on_time') as on_time,
             count_if(cls = 'delayed') as delayed, min(seq) as first_seq
      from classed group by carrier)
    select cast(row_number() over (order by first_seq) as integer) as position,
           cast(total as bigint) as total_shipments, cast(on_time as bigint) as on_time_deliveries,
           cast(delayed as bigint) as delayed_shipments, carrier,
           cast(total - on_time - delayed as bigint) as undelivered_shipments
    from counts order by first_seq
  )), []) as shipping_performance_by_carrier,
  coalesce((select list({'reason': reason, 'total_returns': total_returns, 'total_refund_amount': total_refund_amount} order by position) from (
    select cast(row_number() over (order by min(seq)) as integer) as position, reason,
           cast(count(*) as bigint) as total_returns, cast(sum(refund) as double) as total_refund_amount
    from refunds group by reason order by min(seq)
  )), []) as return_reason_analysis
