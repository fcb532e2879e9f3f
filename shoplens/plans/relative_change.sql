-- Memory change of each distinct sample from the previous one of its run.
with s as (select distinct run_id, seq, elapsed_us, mem_mib from resource_samples),
p as (select *, lag(mem_mib) over (partition by run_id order by elapsed_us, seq) as prev from s)
select run_id, seq, elapsed_us, mem_mib,
       case when prev is null or prev = 0 then cast('inf' as double)
            else abs(mem_mib - prev) / prev end as change
from p
