-- Posted trading signals with the last traded price then and 24 hours later.
-- DuckDB's JSON reader accepts trailing commas, which strict JSON rejects, so they are excluded here.
with objects as (
  select message_id, published_at, content from topic_messages
  where case when json_valid(content) and not regexp_matches(content, ',\s*[}\]]') then json_type(content) end = 'OBJECT'
), signals as (
  select message_id, content ->> '$.symbol' as symbol, content ->> '$.side' as side, published_at,
    case when json_type(content, '$.score') in ('DOUBLE', 'BIGINT', 'UBIGINT') then (content ->> '$.score')::double end as score
  from objects
  where json_type(content, '$.type') = 'VARCHAR' and content ->> '$.type' = 'signal' and json_type(content, '$.symbol') = 'VARCHAR'
    and json_type(content, '$.side') = 'VARCHAR' and content ->> '$.side' in ('buy', 'sell')
), prices as (
  select symbol, ts, arg_max(price, trade_id) as price from trades where price is not null group by all
), priced as (
  select s.*, e.price as entry_price, case when s.published_at + interval 24 hours <= (select max(ts) from trades) then x.price end as exit_price
  from signals s asof left join prices e on s.symbol = e.symbol and s.published_at >= e.ts
  asof left join prices x on s.symbol = x.symbol and s.published_at + interval 24 hours >= x.ts
)
select message_id, symbol, side, score, timezone('UTC', published_at) as published_at, entry_price, exit_price,
  case side when 'sell' then -1 else 1 end * 100 * (exit_price - entry_price) / entry_price as gain_pct
from priced
