-- Runs, failures, exact nearest-rank durations and memory peak per month and job.
with runs as (
  select distinct on (run_id) *, date_trunc('month', ended_at)::date as month from job_runs),
peaks as (select run_id, max(mem_mib) as peak from resource_samples group by run_id),
ranked as (
  select *, row_number() over g as place, count(*) over (partition by month, function) as n
  from runs left join peaks using (run_id) window g as (partition by month, function order by elapsed_us))
select month, function, count(*) as runs, count(error) as failed_runs,
       cast(round_even(cast(min(elapsed_us) filter (100 * place >= 50 * n) as decimal(20, 6)) / 1000000, 4) as double) as duration_p50,
       cast(round_even(cast(min(elapsed_us) filter (100 * place >= 95 * n) as decimal(20, 6)) / 1000000, 4) as double) as duration_p95,
       cast(round_even(cast(cast(max(peak) as varchar) as decimal(38, 18)), 2) as double) as memory_peak
from ranked group by month, function
