-- Distinct carriers by first appearance.
select cast(row_number() over (order by min(seq)) as integer) as position, carrier,
       min(seq) as first_seq
from fulfilments group by carrier order by first_seq
