-- DuckDB's JSON reader accepts trailing commas, which strict JSON rejects, so they are excluded here.
-- Messages per topic that are JSON objects, rejected, and the largest in bytes.
with k as (
  select topic, content, coalesce(case when (json_valid(content) and not regexp_matches(content, ',\s*[}\]]')) then json_type(content) end = 'OBJECT', false) as is_obj from topic_messages
)
select topic, count(*) as messages, count(*) filter (where is_obj) as objects, count(*) filter (where not is_obj) as rejected, max(coalesce(octet_length(encode(content)), 0))::bigint as max_bytes from k group by topic
