-- Candidates numbered per contest by candidate code compared as text.
SELECT contest_code, candidate_code, candidate_name,
       CAST(row_number() OVER (PARTITION BY contest_code ORDER BY candidate_code COLLATE "C", candidate_name COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT contest_code, candidate_code, candidate_name, parties_code FROM candidates)
