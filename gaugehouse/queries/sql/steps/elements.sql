SELECT
    response_id, batch_id, requested, fetched_at,
    (generate_subscripts(items, 1) - 1)::INT AS pos,
    coalesce(unnest(items), 'null'::JSON) AS element
FROM envelopes
