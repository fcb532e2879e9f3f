-- Shipment counts by class per carrier, in first-seen order.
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
