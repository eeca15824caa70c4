-- Annual amounts (10-K and 10-K/A) reported with at least two distinct values.
WITH f AS (
  SELECT DISTINCT accession, cik, form, filed FROM filings WHERE form IN ('10-K', '10-K/A')
), cells AS (
  UNPIVOT (SELECT * EXCLUDE (form) FROM statement_lines)
  ON COLUMNS('^p_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME header VALUE cell
), facts AS (
  SELECT c.cik, c.statement_type,
         regexp_replace(c.label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS concept_id,
         strptime(substr(header, 3), '%Y_%m_%d')::DATE AS end_date,
         CAST(cell AS DOUBLE) AS value, c.line_no, f.filed, f.accession
  FROM cells c JOIN f USING (accession)
  WHERE regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), per_filing AS (
  SELECT * FROM facts
  QUALIFY row_number() OVER (PARTITION BY cik, statement_type, concept_id, end_date, accession
                             ORDER BY line_no DESC) = 1
)
SELECT cik, statement_type, concept_id, end_date,
       count(*) AS n_filings, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value,
       arg_max(value, (filed, accession)) AS latest_value
FROM per_filing
GROUP BY ALL
HAVING count(DISTINCT value) >= 2
