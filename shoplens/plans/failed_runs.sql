-- Logged runs that failed, with their status text.
with r as (select distinct * from job_runs)
select run_id,
       case when microsecond(ended_at) % 1000000 = 0 then strftime(ended_at, '%Y-%m-%dT%H:%M:%S')
            else strftime(ended_at, '%Y-%m-%dT%H:%M:%S.%f') end as timestamp,
       function, 'failed: ' || error as status
from r where error is not null
