-- Whether each shipment's optional late flag is set (JSON truthiness).
select id, late, case
    when late is null or trim(late, ' '||chr(9)||chr(10)||chr(13)) = '' then false
    when json_valid(late) is distinct from true then true
    when json_type(late) = 'NULL' then false
    when json_type(late) = 'BOOLEAN' then cast(json(late) as varchar) = 'true'
    when json_type(late) in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(late as double) <> 0
    when json_type(late) = 'VARCHAR' then json_extract_string(late, '$') <> ''
    when json_type(late) = 'ARRAY' then json_array_length(late) > 0
    when json_type(late) = 'OBJECT' then len(json_keys(late)) > 0
    else true
  end as is_late
from fulfilments
