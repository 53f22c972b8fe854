-- With no area: every contest of the national level, with name and category.
WITH joined AS (
  SELECT f.contest_code, f.candidate_name, f.party_code, f.votes_amount, f.over_votes, f.under_votes,
         d.reg_name, d.prv_name, d.mun_name, d.brgy_name, d.pollplace
  FROM (SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS pc, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
               candidate_name, party_code, votes_amount, over_votes, under_votes
        FROM vote_returns) f
  LEFT JOIN (SELECT CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS cp, reg_name, prv_name, mun_name, brgy_name, pollplace
             FROM precincts) d ON f.pc = d.cp
),
names AS (
  SELECT contest_code, arg_max(contest_name, line_no) AS contest_name
  FROM (SELECT regexp_replace(contest_code, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') AS contest_code, regexp_replace(contest_name, '^[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+|[\s\x{0B}\x{85}\p{Z}\x{FEFF}]+$', '', 'g') AS contest_name, line_no FROM contests)
  WHERE contest_code <> '' AND contest_name <> '' GROUP BY contest_code
),
c AS (SELECT DISTINCT contest_code FROM joined)
SELECT c.contest_code, coalesce(n.contest_name, c.contest_code) AS contest_name,
       CASE substr(c.contest_code, 1, 3) WHEN '003' THEN 'Senator' WHEN '011' THEN 'Party List' WHEN '004' THEN 'Governor' WHEN '005' THEN 'Vice Governor' WHEN '007' THEN 'House of Reps' WHEN '006' THEN 'Provincial Board' WHEN '008' THEN 'Mayor' WHEN '009' THEN 'Vice Mayor' WHEN '010' THEN 'Councilor' WHEN '012' THEN 'BARMM Party Rep' WHEN '014' THEN 'BARMM Parliament' ELSE 'Unknown' END AS category
FROM c LEFT JOIN names n ON n.contest_code = c.contest_code
