-- Order lines naming an unknown product or customer, one row per miss.
select seq, id, customer_id, product_id, 'product' as missing
from purchases where product_id not in (select id from product_catalog)
union all
select seq, id, customer_id, product_id, 'customer' as missing
from purchases where customer_id not in (select id from shoppers)
