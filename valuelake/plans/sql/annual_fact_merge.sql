-- Annual facts filed on or after 2022-01-01 merged over a store of earlier ones.
WITH f AS (
  SELECT DISTINCT accession, cik, form, filed FROM filings WHERE form = '10-K'
), cells AS (
  UNPIVOT (SELECT * EXCLUDE (form) FROM statement_lines)
  ON COLUMNS('^p_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME header VALUE cell
), facts AS (
  SELECT c.cik, f.form, c.statement_type,
         regexp_replace(c.label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS concept_id,
         strptime(substr(header, 3), '%Y_%m_%d')::DATE AS end_date,
         CAST(cell AS DOUBLE) AS value, c.line_no, f.filed, f.accession
  FROM cells c JOIN f USING (accession)
  WHERE regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
), store AS (
  SELECT * FROM facts WHERE filed < DATE '2022-01-01'
  QUALIFY row_number() OVER (PARTITION BY cik, form, statement_type, concept_id, end_date
                             ORDER BY filed DESC, accession DESC, line_no DESC) = 1
), batch AS (
  SELECT * FROM facts WHERE filed >= DATE '2022-01-01'
  QUALIFY row_number() OVER (PARTITION BY cik, form, statement_type, concept_id, end_date
                             ORDER BY filed DESC, accession DESC, line_no DESC) = 1
)
SELECT cik, form, statement_type, concept_id, end_date, value, line_no FROM batch
UNION ALL
SELECT cik, form, statement_type, concept_id, end_date, value, line_no FROM store s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.cik = s.cik AND b.form = s.form
                  AND b.statement_type = s.statement_type AND b.concept_id = s.concept_id
                  AND b.end_date = s.end_date)
