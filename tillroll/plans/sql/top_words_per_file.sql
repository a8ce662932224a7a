SELECT
    file_name,
    (row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word))::INT AS position,
    word,
    count(*) AS count
FROM words
GROUP BY file_name, word
QUALIFY position <= 10
