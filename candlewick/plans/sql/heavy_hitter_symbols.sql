-- Symbols above a tenth of each day's trade rows, with exact counts.
with c as (select timezone('UTC', ts)::date as day, symbol, count(*) as est_count from trades group by all)
select day, symbol, est_count from c qualify est_count > 0.1 * sum(est_count) over (partition by day)
