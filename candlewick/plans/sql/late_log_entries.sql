-- Entries stamped on a different UTC day than they arrived.
with p as (select service, timezone('UTC', received_at) as received_at, case when regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?') then regexp_replace(timestamp, '(Z|\+00:00)$', '')::timestamp end as stamped_at from log_entries)
select service, received_at, stamped_at, (received_at::date - stamped_at::date)::int as days_apart from p where stamped_at is not null and received_at::date <> stamped_at::date
