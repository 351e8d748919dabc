-- Daily VWAP per symbol.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty, taker_buy, timezone('UTC', received_at) as received_at from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
)
select symbol, ts::date as day, sum(price * qty) / sum(qty) as vwap, sum(qty) as volume, count(*) as trades from t where price is not null group by all
