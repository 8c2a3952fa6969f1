-- Title and text with everything but letters, numbers and white space deleted, tabs as spaces.
SELECT line_id,
       replace(regexp_replace(line->>'$.title', '[^\p{L}\p{N}\p{Z}\t\n\x0B\f\r\x{85}]+', '', 'g'), chr(9), ' ') AS title,
       replace(regexp_replace(line->>'$.text', '[^\p{L}\p{N}\p{Z}\t\n\x0B\f\r\x{85}]+', '', 'g'), chr(9), ' ') AS text
FROM abstract_lines
WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
