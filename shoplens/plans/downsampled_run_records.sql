-- Run records whose figures come from the kept samples only.
with recursive s as (
  select run_id, seq, ts, elapsed_us, cpu_pct, mem_mib,
         row_number() over (partition by run_id order by elapsed_us, seq) as rn
  from (select distinct * from resource_samples)),
walk as (
  select run_id, rn, elapsed_us as kept_e, mem_mib as kept_m, true as kept
  from s where rn = 1
  union all
  select s.run_id, s.rn,
         case when s.elapsed_us - w.kept_e >= (
                case when (case when w.kept_m = 0 then cast('inf' as double)
                                else abs(s.mem_mib - w.kept_m) / w.kept_m end) > 0.1
                     then greatest((case when s.elapsed_us < 10000000 then 100000
                                         when s.elapsed_us < 60000000 then 1000000 else 10000000 end) // 2, 100000)
                     else (case when s.elapsed_us < 10000000 then 100000
                                when s.elapsed_us < 60000000 then 1000000 else 10000000 end) end)
              then s.elapsed_us else w.kept_e end,
         case when s.elapsed_us - w.kept_e >= (
                case when (case when w.kept_m = 0 then cast('inf' as double)
                                else abs(s.mem_mib - w.kept_m) / w.kept_m end) > 0.1
                     then greatest((case when s.elapsed_us < 10000000 then 100000
                                         when s.elapsed_us < 60000000 then 1000000 else 10000000 end) // 2, 100000)
                     else (case when s.elapsed_us < 10000000 then 100000
                                when s.elapsed_us < 60000000 then 1000000 else 10000000 end) end)
              then s.mem_mib else w.kept_m end,
         s.elapsed_us - w.kept_e >= (
                case when (case when w.kept_m = 0 then cast('inf' as double)
                                else abs(s.mem_mib - w.kept_m) / w.kept_m end) > 0.1
                     then greatest((case when s.elapsed_us < 10000000 then 100000
                                         when s.elapsed_us < 60000000 then 1000000 else 10000000 end) // 2, 100000)
                     else (case when s.elapsed_us < 10000000 then 100000
                                when s.elapsed_us < 60000000 then 1000000 else 10000000 end) end)
  from walk w join s on s.run_id = w.run_id and s.rn = w.rn + 1),
kept as (
  select s.run_id, s.seq, s.ts, s.elapsed_us, s.cpu_pct, s.mem_mib
  from s join walk w on w.run_id = s.run_id and w.rn = s.rn
  where w.kept),
sums as (
  select run_id,
         cast(replace(cast(sum(cast(cast(cpu_pct as varchar) as decimal(38, 18))) as varchar), '.', '') as hugeint) as cpu_units,
         count(cpu_pct) as cpu_n,
         max(cpu_pct) as cpu_top,
         cast(replace(cast(sum(cast(cast(mem_mib as varchar) as decimal(38, 18))) as varchar), '.', '') as hugeint) as mem_units,
         count(mem_mib) as mem_n,
         max(mem_mib) as mem_top,
         count(*) as sample_count
  from kept group by run_id),
q as (
  select *,
         cpu_units // (cpu_n * cast(1e16 as hugeint)) as cpu_q,
         cpu_units % (cpu_n * cast(1e16 as hugeint)) as cpu_r,
         mem_units // (mem_n * cast(1e16 as hugeint)) as mem_q,
         mem_units % (mem_n * cast(1e16 as hugeint)) as mem_r
  from sums),
summary as (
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
from q),
r as (select distinct * from job_runs)
select r.run_id,
       case when microsecond(r.ended_at) % 1000000 = 0 then strftime(r.ended_at, '%Y-%m-%dT%H:%M:%S')
            else strftime(r.ended_at, '%Y-%m-%dT%H:%M:%S.%f') end as timestamp,
       r.function,
       cast(r.elapsed_us // 100 + case when r.elapsed_us % 100 > 50
                 or (r.elapsed_us % 100 = 50 and (r.elapsed_us // 100) % 2 = 1) then 1 else 0 end
            as double) / 10000 as duration_sec,
       m.cpu_avg, m.cpu_max, m.memory_avg, m.memory_max,
       cast(coalesce(m.sample_count, 0) as bigint) as sample_count,
       case when r.error is null then 'success' else 'failed: ' || r.error end as status
from r left join summary m on m.run_id = r.run_id
