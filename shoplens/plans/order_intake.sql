-- Every order line with its validation problem.
select id, customer_id, product_id, quantity, date, seq,
       case when product_id not in (select id from product_catalog) then 'unknown_product'
            when customer_id not in (select id from shoppers) then 'unknown_customer'
       end as problem
from purchases
