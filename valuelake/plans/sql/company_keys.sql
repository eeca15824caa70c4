-- Company ids padded to 10 characters and tickers trimmed and upper-cased.
SELECT CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END AS cik,
       upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker,
       name
FROM companies
