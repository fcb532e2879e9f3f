-- Distinct return reasons by first appearance.
select cast(row_number() over (order by min(seq)) as integer) as position, reason,
       min(seq) as first_seq
from refunds group by reason order by first_seq
