-- Feed items with a thumbnail; ticker cleaned; publish time as a UTC date.
SELECT uuid, title, publisher, link,
       CAST(DATE '1970-01-01' + CAST(floor(providerPublishTime / 86400) AS INTEGER) AS DATE) AS providerPublishTime,
       upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker
FROM news_items
WHERE thumbnail IS NOT NULL
