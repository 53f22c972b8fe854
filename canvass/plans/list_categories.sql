-- Categories present among the contests of the national level, in display order.
WITH joined AS (
  SELECT f.contest_code, f.candidate_name, f.party_code, f.votes_amount, f.over_votes, f.under_votes,
         d.reg_name, d.prv_name, d.mun_name, d.brgy_name, d.pollplace
  FROM (SELECT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS pc, CASE WHEN length(contest_code) < 8 THEN lpad(contest_code, 8, '0') ELSE contest_code END AS contest_code,
               candidate_name, party_code, votes_amount, over_votes, under_votes
        FROM vote_returns) f
  LEFT JOIN (SELECT CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS cp, reg_name, prv_name, mun_name, brgy_name, pollplace
             FROM precincts) d ON f.pc = d.cp
),
c AS (SELECT DISTINCT contest_code FROM joined)
SELECT DISTINCT CASE substr(contest_code, 1, 3) WHEN '003' THEN 'Senator' WHEN '011' THEN 'Party List' WHEN '004' THEN 'Governor' WHEN '005' THEN 'Vice Governor' WHEN '007' THEN 'House of Reps' WHEN '006' THEN 'Provincial Board' WHEN '008' THEN 'Mayor' WHEN '009' THEN 'Vice Mayor' WHEN '010' THEN 'Councilor' WHEN '012' THEN 'BARMM Party Rep' WHEN '014' THEN 'BARMM Parliament' ELSE 'Unknown' END AS category, CAST(CASE substr(contest_code, 1, 3) WHEN '003' THEN 1 WHEN '011' THEN 2 WHEN '004' THEN 3 WHEN '005' THEN 4 WHEN '007' THEN 5 WHEN '006' THEN 6 WHEN '008' THEN 7 WHEN '009' THEN 8 WHEN '010' THEN 9 WHEN '012' THEN 10 WHEN '014' THEN 11 ELSE NULL END AS INTEGER) AS display_order
FROM c WHERE CASE substr(contest_code, 1, 3) WHEN '003' THEN 1 WHEN '011' THEN 2 WHEN '004' THEN 3 WHEN '005' THEN 4 WHEN '007' THEN 5 WHEN '006' THEN 6 WHEN '008' THEN 7 WHEN '009' THEN 8 WHEN '010' THEN 9 WHEN '012' THEN 10 WHEN '014' THEN 11 ELSE NULL END IS NOT NULL
