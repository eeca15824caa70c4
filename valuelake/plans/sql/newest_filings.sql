-- Each company's five newest filings of every form.
SELECT cik, form, accession, filed,
       CAST(row_number() OVER (PARTITION BY cik, form ORDER BY filed DESC, accession DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT accession, cik, form, filed FROM filings)
QUALIFY rank <= 5
