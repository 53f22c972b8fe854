-- Trimmed code to trimmed name; blanks dropped; the largest line_no wins.
WITH t AS (SELECT regexp_replace(contest_code, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') AS contest_code, regexp_replace(contest_name, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') AS contest_name, line_no
           FROM contests)
SELECT contest_code, arg_max(contest_name, line_no) AS contest_name
FROM t WHERE contest_code <> '' AND contest_name <> '' GROUP BY contest_code
