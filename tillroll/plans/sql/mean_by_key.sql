SELECT key, avg(value) AS mean_value FROM keyed_values GROUP BY key
