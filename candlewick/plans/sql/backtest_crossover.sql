-- Moving-average crossover on day candles, every pair of windows, equity as a running product.
with days as (
  select distinct stream_id, open_time, close from daily_candles
), closes as (
  select *, row_number() over w as nth, lead(close) over w as next from days window w as (partition by stream_id order by open_time)
), windows as (
  select f.n as fast, s.n as slow from (values (5), (10), (20)) f(n), (values (50), (100), (200)) s(n)
), means as (
  select a.stream_id, a.nth, w.n, avg(b.close) as mean from closes a, (values (5), (10), (20), (50), (100), (200)) w(n), closes b
  where b.stream_id = a.stream_id and b.nth between a.nth - w.n + 1 and a.nth and a.nth >= 50 group by all
), steps as (
  select c.stream_id, fast, slow, c.nth, close, next, f.mean - s.mean > 1e-9 * greatest(f.mean, s.mean) as hold
  from closes c, windows, means f, means s
  where next is not null and c.nth >= slow and f.stream_id = c.stream_id and f.nth = c.nth and f.n = fast and s.stream_id = c.stream_id and s.nth = c.nth and s.n = slow
), equity as (
  select *, product(case when hold then next / close else 1 end) over w as equity, hold and not coalesce(lag(hold) over w, false) as entered
  from steps window w as (partition by stream_id, fast, slow order by nth)
), peaks as (
  select *, greatest(1, max(equity) over (partition by stream_id, fast, slow order by nth)) as peak from equity
)
select stream_id, fast, slow, count(*) as steps, count(*) filter (where hold) as held, count(*) filter (where entered) as entries,
  arg_max(equity, nth) - 1 as total_return, max(1 - equity / peak) as max_drawdown, arg_max(next, nth) / arg_min(close, nth) - 1 as hold_return
from peaks group by all
