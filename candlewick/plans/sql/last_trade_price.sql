-- Latest priced trade per symbol.
select symbol, arg_max(price, (ts, trade_id)) as price, timezone('UTC', max(ts)) as ts, arg_max(trade_id, (ts, trade_id)) as trade_id from trades where price is not null group by symbol
