-- Return counts and exact refund totals per reason, in first-seen order.
select cast(row_number() over (order by min(seq)) as integer) as position, reason,
       cast(count(*) as bigint) as total_returns, cast(sum(refund) as double) as total_refund_amount
from refunds group by reason order by min(seq)
