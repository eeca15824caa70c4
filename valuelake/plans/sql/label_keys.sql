-- Exact-match key of every distinct label of the annual fact store.
WITH f AS (
  SELECT DISTINCT accession, cik, form, filed FROM filings WHERE form = '10-K'
), chosen AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY cik, form ORDER BY filed DESC, accession DESC) <= 5
), cells AS (
  UNPIVOT (SELECT * EXCLUDE (form) FROM statement_lines)
  ON COLUMNS('^p_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME header VALUE cell
), labels AS (
  SELECT DISTINCT regexp_replace(c.label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS concept_id
  FROM cells c JOIN chosen ch USING (accession)
  WHERE regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT concept_id, replace(replace(replace(concept_id, '''', ''), '’', ''), '-', '') AS match_key
FROM labels
