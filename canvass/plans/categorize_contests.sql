-- Category and display order of each distinct contest code, as given.
SELECT contest_code, CASE substr(contest_code, 1, 3) WHEN '003' THEN 'Senator' WHEN '011' THEN 'Party List' WHEN '004' THEN 'Governor' WHEN '005' THEN 'Vice Governor' WHEN '007' THEN 'House of Reps' WHEN '006' THEN 'Provincial Board' WHEN '008' THEN 'Mayor' WHEN '009' THEN 'Vice Mayor' WHEN '010' THEN 'Councilor' WHEN '012' THEN 'BARMM Party Rep' WHEN '014' THEN 'BARMM Parliament' ELSE 'Unknown' END AS category,
       CAST(CASE substr(contest_code, 1, 3) WHEN '003' THEN 1 WHEN '011' THEN 2 WHEN '004' THEN 3 WHEN '005' THEN 4 WHEN '007' THEN 5 WHEN '006' THEN 6 WHEN '008' THEN 7 WHEN '009' THEN 8 WHEN '010' THEN 9 WHEN '012' THEN 10 WHEN '014' THEN 11 ELSE NULL END AS INTEGER) AS display_order
FROM (SELECT DISTINCT contest_code FROM contests WHERE contest_code IS NOT NULL)
