-- Candles re-sent with changed values.
with raw as (
  select topic, "partition", "offset", timezone('UTC', "timestamp") as ts, decode(value) as v from topic_records
), typed as (
  select *, coalesce(case when json_valid(v) then json_type(v) = 'OBJECT' end, false) as is_obj, case when coalesce(case when json_valid(v) then json_type(v) = 'OBJECT' end, false) then v end as vj from raw
), dec as (
  select topic as stream_id, "partition", "offset", ts, v,
    case when is_obj and json_type(vj, '$.open_time') = 'VARCHAR' and regexp_full_match(vj->>'$.open_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?') then regexp_replace(vj->>'$.open_time', 'Z$', '')::timestamp end as open_time,
    case when is_obj and json_type(vj, '$.open') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.open')::double end as open,
    case when is_obj and json_type(vj, '$.high') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.high')::double end as high,
    case when is_obj and json_type(vj, '$.low') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.low')::double end as low,
    case when is_obj and json_type(vj, '$.close') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.close')::double end as close,
    case when is_obj and json_type(vj, '$.volume') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.volume')::double end as volume,
    case when is_obj and json_type(vj, '$.close_time') = 'VARCHAR' and regexp_full_match(vj->>'$.close_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?') then regexp_replace(vj->>'$.close_time', 'Z$', '')::timestamp end as close_time,
    case when is_obj and json_type(vj, '$.quote_volume') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.quote_volume')::double end as quote_volume,
    case when is_obj and json_type(vj, '$.trades') in ('BIGINT', 'UBIGINT') then (vj->>'$.trades')::bigint end as trades,
    case when is_obj and json_type(vj, '$.taker_buy_base') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.taker_buy_base')::double end as taker_buy_base,
    case when is_obj and json_type(vj, '$.taker_buy_quote') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (vj->>'$.taker_buy_quote')::double end as taker_buy_quote,
    v is not null and (not is_obj
      or coalesce(json_type(vj, '$.open_time') not in ('VARCHAR', 'NULL') or (json_type(vj, '$.open_time') = 'VARCHAR' and not regexp_full_match(vj->>'$.open_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')), false)
      or coalesce(json_type(vj, '$.close_time') not in ('VARCHAR', 'NULL') or (json_type(vj, '$.close_time') = 'VARCHAR' and not regexp_full_match(vj->>'$.close_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')), false)
      or coalesce(json_type(vj, '$.trades') not in ('BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.open') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.high') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.low') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.close') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.volume') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.quote_volume') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.taker_buy_base') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
      or coalesce(json_type(vj, '$.taker_buy_quote') not in ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)) as corrupt
  from typed
), decoded as (
  select *, not corrupt and open_time is not null as valid from dec
), final as (
  select * from decoded where valid
  qualify row_number() over (partition by stream_id, open_time order by "offset" desc) = 1
)
select stream_id, open_time, count(distinct (open, high, low, close, volume, quote_volume, trades, taker_buy_base, taker_buy_quote)) as versions, count(*) as records, arg_min(close, "offset") as first_close, arg_max(close, "offset") as final_close, arg_max(volume, "offset") - arg_min(volume, "offset") as volume_added from decoded where valid group by all having count(distinct (open, high, low, close, volume, quote_volume, trades, taker_buy_base, taker_buy_quote)) > 1
