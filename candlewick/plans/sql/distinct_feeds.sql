-- First valid request per stream accepted, the rest rejected.
with v0 as (
  select request_id, client_id, status, timezone('UTC', requested_at) as requested_at, upper(symbol) as symbol,
    coalesce(interval, '1m') as interval, coalesce("limit", 100) as "limit",
    coalesce(regexp_full_match(symbol, '[\p{L}\p{N}]+'), false) as sym_ok
  from feed_requests
), v as (
  select *, list_filter([case when not sym_ok then 'symbol' end,
      case when interval not in ('1m','3m','5m','15m','30m','1h','2h','4h','6h','8h','12h','1d','3d','1w','1M') then 'interval' end,
      case when "limit" not between 1 and 1000 then 'limit' end], lambda x: x is not null) as errors
  from v0
), vf as (
  select *, len(errors) = 0 as valid, case when len(errors) = 0 then 'kestrel-' || lower(symbol) || '-' || interval end as stream_id from v
), reg as (
  select * from vf where valid qualify row_number() over (partition by stream_id order by requested_at, request_id) = 1
)
select request_id, stream_id, request_id = first_value(request_id) over (partition by stream_id order by requested_at, request_id) as accepted, first_value(request_id) over (partition by stream_id order by requested_at, request_id) as first_request_id from vf where valid
