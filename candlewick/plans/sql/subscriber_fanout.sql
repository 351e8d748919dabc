-- Subscribers, connections and open connections per stream id.
select stream_id, count(distinct subscriber_id) as subscribers, count(*) as connections, count(distinct subscriber_id) filter (where disconnected_at is null) as open_now from subscriptions group by stream_id
