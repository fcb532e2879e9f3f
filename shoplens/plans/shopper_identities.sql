-- The smallest account id that can be reached over shared email addresses and phone numbers.
with recursive details as (
  select distinct id, 'e' || lower(trim(email)) as detail from shoppers where trim(email) <> ''
  union select distinct id, 'p' || trim(phone) from shoppers where trim(phone) <> ''),
links as (
  select distinct a.id as a, b.id as b from details a join details b using (detail) where a.id <> b.id),
reach as (
  select distinct id as a, id as b from shoppers
  union select reach.a, links.b from reach join links on links.a = reach.b),
people as (select a as customer_id, min(b) as person_id from reach group by a)
select customer_id, person_id, count(*) over (partition by person_id) as accounts from people
