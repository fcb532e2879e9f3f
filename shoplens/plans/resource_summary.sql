-- Per run: exact mean and peak CPU and memory, half-even to 2 places, and the
-- sample count over distinct samples. Means are done in integer units of
-- 1e-18 so that the half-even step is exact.
with s as (select distinct * from resource_samples),
sums as (
  select run_id,
         cast(replace(cast(sum(cast(cast(cpu_pct as varchar) as decimal(38, 18))) as varchar), '.', '') as hugeint) as cpu_units,
         count(cpu_pct) as cpu_n,
         max(cpu_pct) as cpu_top,
         cast(replace(cast(sum(cast(cast(mem_mib as varchar) as decimal(38, 18))) as varchar), '.', '') as hugeint) as mem_units,
         count(mem_mib) as mem_n,
         max(mem_mib) as mem_top,
         count(*) as sample_count
  from s group by run_id),
q as (
  select *,
         cpu_units // (cpu_n * cast(1e16 as hugeint)) as cpu_q,
         cpu_units % (cpu_n * cast(1e16 as hugeint)) as cpu_r,
         mem_units // (mem_n * cast(1e16 as hugeint)) as mem_q,
         mem_units % (mem_n * cast(1e16 as hugeint)) as mem_r
  from sums)
select run_id,
       case when cpu_n = 0 then null else
         cast(cpu_q + case when 2 * cpu_r > cpu_n * cast(1e16 as hugeint)
                             or (2 * cpu_r = cpu_n * cast(1e16 as hugeint) and cpu_q % 2 = 1)
                           then 1 else 0 end as double) / 100 end as cpu_avg,
       cast(round_even(cast(cast(cpu_top as varchar) as decimal(38, 18)), 2) as double) as cpu_max,
       case when mem_n = 0 then null else
         cast(mem_q + case when 2 * mem_r > mem_n * cast(1e16 as hugeint)
                             or (2 * mem_r = mem_n * cast(1e16 as hugeint) and mem_q % 2 = 1)
                           then 1 else 0 end as double) / 100 end as memory_avg,
       cast(round_even(cast(cast(mem_top as varchar) as decimal(38, 18)), 2) as double) as memory_max,
       cast(sample_count as bigint) as sample_count
from q
