-- Five-candle moving average of each symbol's hourly close.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty, taker_buy, timezone('UTC', received_at) as received_at from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
), h as (
  select symbol, date_trunc('hour', ts) as open_time, arg_max(price, (ts, trade_id)) as close
  from t where price is not null group by all
)
select symbol, open_time, close, avg(close) over w as ma, count(close) over w::int as count from h window w as (partition by symbol order by open_time rows between 4 preceding and current row)
