SELECT coalesce(sum(value), 0)::BIGINT AS total, count(value) AS n FROM keyed_values
