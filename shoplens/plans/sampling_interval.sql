-- Adaptive sampling interval of each distinct sample.
with s as (select distinct run_id, seq, elapsed_us, mem_mib from resource_samples),
p as (select *, lag(mem_mib) over (partition by run_id order by elapsed_us, seq) as prev from s),
c as (select run_id, seq, elapsed_us,
             case when prev is null or prev = 0 then cast('inf' as double)
                  else abs(mem_mib - prev) / prev end as change,
             case when elapsed_us < 10000000 then 100000
                  when elapsed_us < 60000000 then 1000000 else 10000000 end as base
      from p)
select run_id, seq, elapsed_us, change,
       cast(case when change > 0.1 then greatest(base // 2, 100000) else base end as bigint) as interval_us
from c
