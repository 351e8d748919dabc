-- Errors by the last line of their message that holds a word, words with digits as '#'.
with lines as (
  select service, received_at, string_split(rtrim(coalesce(message, ''), chr(32) || chr(9) || chr(13) || chr(10)), chr(10))[-1] as line
  from log_entries where upper(level) in ('ERROR', 'CRITICAL', 'FATAL')
), kinds as (
  select service, received_at, array_to_string([case when regexp_matches(w, '[0-9]') then '#' else w end for w in regexp_split_to_array(line, '[ \t\r]+') if w <> ''], ' ') as kind from lines
)
select kind, count(*) as entries, count(distinct service) as services, timezone('UTC', min(received_at)) as first_seen, timezone('UTC', max(received_at)) as last_seen,
  min(received_at) > (select max(received_at) from log_entries) - interval 24 hours as is_new
from kinds group by kind
