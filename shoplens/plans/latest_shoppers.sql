-- Current customer list: per customer id, the row with the largest seq.
select id, name, email, address, phone, seq
from shoppers
qualify row_number() over (partition by id order by seq desc) = 1
