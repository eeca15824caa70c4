-- Items, links and rows per ticker and UTC publication day.
SELECT upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker,
       CAST(DATE '1970-01-01' + CAST(floor(providerPublishTime / 86400) AS INTEGER) AS DATE) AS publish_date,
       count(DISTINCT uuid) AS n_items, count(DISTINCT link) AS n_links, count(*) AS n_rows
FROM news_items
GROUP BY ALL
