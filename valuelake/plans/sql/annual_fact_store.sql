-- Annual fact store: five newest 10-K filings per company, one row per fact key,
-- newest filing (filed, accession) then largest line_no wins.
WITH f AS (
  SELECT DISTINCT accession, cik, form, filed FROM filings WHERE form = '10-K'
), chosen AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY cik, form ORDER BY filed DESC, accession DESC) <= 5
), cells AS (
  UNPIVOT (SELECT * EXCLUDE (form) FROM statement_lines)
  ON COLUMNS('^p_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME header VALUE cell
), facts AS (
  SELECT c.cik, ch.form, c.statement_type,
         regexp_replace(c.label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS concept_id,
         strptime(substr(header, 3), '%Y_%m_%d')::DATE AS end_date,
         CAST(cell AS DOUBLE) AS value, c.line_no, ch.filed, ch.accession
  FROM cells c JOIN chosen ch USING (accession)
  WHERE regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT cik, form, statement_type, concept_id, end_date, value, line_no
FROM facts
QUALIFY row_number() OVER (PARTITION BY cik, form, statement_type, concept_id, end_date
                           ORDER BY filed DESC, accession DESC, line_no DESC) = 1
