-- Non-null cells that do not parse as plain numbers or sit under a non-period column.
WITH cells AS (
  UNPIVOT statement_lines
  ON COLUMNS(* EXCLUDE (cik, ticker, accession, form, statement_type, line_no, label, concept))
  INTO NAME header VALUE cell
)
SELECT accession, statement_type, line_no, header, cell,
       CASE WHEN NOT regexp_full_match(header, 'p_[0-9]{4}_[0-9]{2}_[0-9]{2}') THEN 'bad_header'
            ELSE 'not_a_number' END AS reason
FROM cells
WHERE NOT regexp_full_match(header, 'p_[0-9]{4}_[0-9]{2}_[0-9]{2}')
   OR NOT regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
