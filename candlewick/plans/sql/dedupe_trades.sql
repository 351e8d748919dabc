-- One row per trade id with its delivery count.
select trade_id, any_value(symbol) as symbol, timezone('UTC', any_value(ts)) as ts, any_value(price) as price, any_value(qty) as qty, any_value(taker_buy) as taker_buy, timezone('UTC', any_value(received_at)) as received_at, count(*) as copies from trades group by trade_id
