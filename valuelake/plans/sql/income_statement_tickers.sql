-- Distinct trimmed, upper-cased tickers on income statements.
SELECT DISTINCT upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker
FROM statement_lines
WHERE statement_type = 'Income Statement' AND ticker IS NOT NULL
  AND upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) <> ''
