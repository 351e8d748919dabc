-- Beta and correlation of hourly returns with those of ORVEXUSDT.
with t as (
  select trade_id, symbol, timezone('UTC', ts) as ts, price, qty from trades
  qualify row_number() over (partition by trade_id order by received_at) = 1
), priced as (
  select * from t where price is not null
), closes as (
  select symbol, date_trunc('hour', ts) as h, arg_max(price, (ts, trade_id)) as close from priced group by all
), returns as (
  select c.symbol, c.h, ln(c.close / b.close) as r from closes c left join closes b on b.symbol = c.symbol and b.h = c.h - interval 1 hour
), pairs as (
  select s.symbol, case when m.r is not null then s.r end as y, case when s.r is not null then m.r end as x
  from returns s left join returns m on m.h = s.h and m.symbol = 'ORVEXUSDT' where s.symbol <> 'ORVEXUSDT'
)
select symbol, count(x) as n, case when min(x) < max(x) then covar_pop(y, x) / var_pop(x) end as beta,
  case when min(x) < max(x) and min(y) < max(y) then corr(y, x) end as correlation
from pairs group by symbol
