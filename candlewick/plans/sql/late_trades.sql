-- Late trades per symbol (threshold 60 s).
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty, taker_buy, timezone('UTC', received_at) as received_at from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
)
select symbol, count(*) as trades, count(*) filter (where epoch(received_at - ts) > 60) as late, max(epoch(received_at - ts))::double as max_delay_seconds from t group by symbol
