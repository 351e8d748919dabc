-- Log entries per service, arrival day and severity.
select service, strftime(timezone('UTC', received_at), '%Y%m%d') as log_date, (case upper(level) when 'DEBUG' then 10 when 'INFO' then 20 when 'WARNING' then 30 when 'WARN' then 30 when 'ERROR' then 40 when 'CRITICAL' then 50 when 'FATAL' then 50 when 'NOTSET' then 0 else 20 end)::int as severity, count(*) as entries from log_entries group by all
