-- Hourly error share per service.
select service, date_trunc('hour', timezone('UTC', received_at)) as hour, count(*) as entries, count(*) filter (where (case upper(level) when 'DEBUG' then 10 when 'INFO' then 20 when 'WARNING' then 30 when 'WARN' then 30 when 'ERROR' then 40 when 'CRITICAL' then 50 when 'FATAL' then 50 when 'NOTSET' then 0 else 20 end) >= 40) as errors, (count(*) filter (where (case upper(level) when 'DEBUG' then 10 when 'INFO' then 20 when 'WARNING' then 30 when 'WARN' then 30 when 'ERROR' then 40 when 'CRITICAL' then 50 when 'FATAL' then 50 when 'NOTSET' then 0 else 20 end) >= 40)) / count(*) as error_share from log_entries group by all
