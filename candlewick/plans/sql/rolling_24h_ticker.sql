-- Prices and volumes of each symbol over the 24 hours before every whole hour.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
), priced as (
  select * from t where price is not null
), hours as (
  select distinct symbol, unnest(generate_series(date_trunc('hour', ts) + interval 1 hour, date_trunc('hour', ts) + interval 24 hours, interval 1 hour)) as as_of from priced
)
select h.symbol, h.as_of, arg_min(price, (ts, trade_id)) as open, arg_max(price, (ts, trade_id)) as "last",
  100 * (arg_max(price, (ts, trade_id)) - arg_min(price, (ts, trade_id))) / arg_min(price, (ts, trade_id)) as change_pct,
  max(price) as high, min(price) as low, sum(qty) as volume, sum(price * qty) as quote_volume, count(*) as trades
from hours h join priced p on p.symbol = h.symbol and p.ts >= h.as_of - interval 24 hours and p.ts < h.as_of
where h.as_of <= (select max(ts) from priced) group by all
