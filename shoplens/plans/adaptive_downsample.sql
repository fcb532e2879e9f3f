-- Samples kept by the adaptive sampling rule, walked row by row per run.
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
  where w.kept)
select * from kept
