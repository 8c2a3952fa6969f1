-- Distinct lower-cased stop-word lines, untrimmed.
SELECT DISTINCT lower(word) AS word FROM stopword_lines WHERE word IS NOT NULL
