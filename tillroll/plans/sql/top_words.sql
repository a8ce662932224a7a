SELECT word, count(*) AS count FROM words GROUP BY word ORDER BY count(*) DESC, word LIMIT 10
