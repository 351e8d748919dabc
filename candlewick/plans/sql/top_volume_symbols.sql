-- Top five symbols by daily quote volume.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty, taker_buy, timezone('UTC', received_at) as received_at from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
)
select day, rank::int as rank, symbol, quote_volume from (select day, symbol, quote_volume, row_number() over (partition by day order by quote_volume desc, symbol) as rank from (select ts::date as day, symbol, sum(price * qty) as quote_volume from t where price is not null group by all)) where rank <= 5
