-- Every order line with the output that holds it.
with lines as (
  select *, case when product_id not in (select id from product_catalog) then 'unknown_product'
                 when customer_id not in (select id from shoppers) then 'unknown_customer' end as problem
  from purchases)
select case when problem is null then 'curated' else 'quarantine' end as output, * from lines
