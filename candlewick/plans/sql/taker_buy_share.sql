-- Daily taker-buy share of quantity per symbol.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty, taker_buy, timezone('UTC', received_at) as received_at from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
)
select symbol, ts::date as day, sum(case when taker_buy then qty when taker_buy is not null then 0 end) as buy_qty, sum(qty) filter (where taker_buy is not null) as total_qty, sum(case when taker_buy then qty when taker_buy is not null then 0 end) / sum(qty) filter (where taker_buy is not null) as share, count(*) filter (where taker_buy is null) as null_side from t group by all
