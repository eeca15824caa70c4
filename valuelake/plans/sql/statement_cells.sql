-- Every non-null cell under a p_YYYY_MM_DD column, raw text kept.
WITH cells AS (
  UNPIVOT statement_lines
  ON COLUMNS('^p_[0-9]{4}_[0-9]{2}_[0-9]{2}$') INTO NAME header VALUE cell
)
SELECT cik, accession, form, statement_type, line_no,
       regexp_replace(label, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS concept_id,
       strptime(substr(header, 3), '%Y_%m_%d')::DATE AS end_date,
       cell
FROM cells
