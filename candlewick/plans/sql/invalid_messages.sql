-- DuckDB's JSON reader accepts trailing commas, which strict JSON rejects, so they are excluded here.
-- Messages whose content is not a JSON object, with the reason.
with k as (
  select message_id, topic, case when content is null then 'null' when content = '' or not (json_valid(content) and not regexp_matches(content, ',\s*[}\]]')) then 'bad_json' when case when (json_valid(content) and not regexp_matches(content, ',\s*[}\]]')) then json_type(content) end = 'OBJECT' then 'object' else 'not_object' end as reason
  from topic_messages
)
select message_id, topic, reason from k where reason <> 'object'
