-- Every return beside the newest line of the order it names.
with o as (select * from purchases qualify row_number() over (partition by id order by seq desc) = 1),
cur as (select * from product_catalog qualify row_number() over (partition by id order by seq desc) = 1),
r as (
  select *, cast(sum(refund) over (partition by order_id order by seq) as decimal(38, 2)) as refunded_to_date from refunds)
select r.id, r.order_id, r.product_id, r.refund, o.id is not null as order_known,
       case when o.id is not null then o.product_id is not distinct from r.product_id end as same_product,
       cast(o.quantity * cur.price as decimal(38, 2)) as order_amount, r.refunded_to_date,
       r.refunded_to_date > o.quantity * cur.price as over_refunded
from r left join o on o.id = r.order_id left join cur on cur.id = o.product_id
