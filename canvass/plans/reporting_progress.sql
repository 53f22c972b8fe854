-- Machines reported out of the directory, nationwide.
WITH codes AS (SELECT DISTINCT CASE WHEN length(precinct_code) < 8 THEN lpad(precinct_code, 8, '0') ELSE precinct_code END AS code FROM vote_returns),
marked AS (
  SELECT p.*, c.code IS NOT NULL AS hit
  FROM (SELECT *, CASE WHEN length(clustered_prec) < 8 THEN lpad(clustered_prec, 8, '0') ELSE clustered_prec END AS cp FROM precincts) p LEFT JOIN codes c ON p.cp = c.code
)
SELECT CAST(NULL AS VARCHAR) AS reg_name, CAST(NULL AS VARCHAR) AS prv_name, CAST(NULL AS VARCHAR) AS mun_name,
       CAST(NULL AS VARCHAR) AS brgy_name, CAST(NULL AS VARCHAR) AS pollplace,
       CAST(count(*) AS BIGINT) AS expected, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS reported,
       CASE WHEN count(*) FILTER (WHERE hit) = count(*) THEN 'complete' ELSE 'partial' END AS status
FROM marked
