-- Current catalogue: per product id, the row with the largest seq.
select id, name, category, price, stock, seq
from product_catalog
qualify row_number() over (partition by id order by seq desc) = 1
