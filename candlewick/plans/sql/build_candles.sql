-- Hourly OHLCV candles per symbol from distinct, priced trades.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty, taker_buy, timezone('UTC', received_at) as received_at from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
)
select 'kestrel-' || lower(symbol) || '-1h' as stream_id, symbol, date_trunc('hour', ts) as open_time, arg_min(price, (ts, trade_id)) as open, max(price) as high, min(price) as low, arg_max(price, (ts, trade_id)) as close, sum(qty) as volume, date_trunc('hour', ts) + interval 1 hour - interval 1 millisecond as close_time, sum(price * qty) as quote_volume, count(*) as trades, coalesce(sum(qty) filter (where taker_buy), 0) as taker_buy_base, coalesce(sum(price * qty) filter (where taker_buy), 0) as taker_buy_quote from t where price is not null group by all
