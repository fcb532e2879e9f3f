-- Runs and memory at every moment at which something changes, and at the start of every day, by plain comparison.
with s as (select distinct run_id, seq, ts, cast(cast(mem_mib as varchar) as decimal(38, 18)) as mem from resource_samples),
held as (
  select run_id, ts, mem, lead(ts) over r as next from s window r as (partition by run_id order by ts, seq)),
runs as (select run_id, min(ts) as first, max(ts) as last from s group by run_id),
days as (select distinct unnest(generate_series(date_trunc('day', first), date_trunc('day', last), interval 1 day)) as day from runs),
moments as (select ts as t from s union select day from days),
busy as (
  select t, count(*) as runs from moments join runs on t between first and last group by t),
memory as (
  select t, sum(mem) as mem from moments join held on ts <= t and (t < next or (next is null and t = ts)) group by t)
select cast(t as date) as day, max(runs) as peak_runs, cast(max(mem) as double) as peak_memory
from busy join memory using (t) group by 1
