-- Log entries with defaults, severity and display line.
select service, level, (case upper(level) when 'DEBUG' then 10 when 'INFO' then 20 when 'WARNING' then 30 when 'WARN' then 30 when 'ERROR' then 40 when 'CRITICAL' then 50 when 'FATAL' then 50 when 'NOTSET' then 0 else 20 end)::int as severity, message, case when timestamp is null or timestamp = '' then case when microsecond(received_at) % 1000000 = 0 then strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S') else strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f') end else timestamp end as timestamp, coalesce(metadata, '{}') as metadata, timezone('UTC', received_at) as received_at, strftime(timezone('UTC', received_at), '%Y%m%d') as log_date, '[' || service || '] ' || message as display from log_entries
