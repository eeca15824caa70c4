-- Headlines of the week to 2024-12-31 with newswire links, first per (ticker, link),
-- with an id hashed from (ticker, link).
WITH h AS (
  SELECT *, upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS t
  FROM headlines
  WHERE CAST("Date" AS DATE) >= DATE '2024-12-31' - INTERVAL 7 DAY
    AND starts_with("Link", 'https://finance.newswire.example/news/')
), first AS (
  SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY t, "Link" ORDER BY seq) = 1
), hashed AS (
  SELECT *, md5(concat(length(t), ':', t, length("Link"), ':', "Link")) AS hx FROM first
)
SELECT concat_ws('-', substr(hx, 1, 8), substr(hx, 9, 4), substr(hx, 13, 4),
                 substr(hx, 17, 4), substr(hx, 21, 12)) AS uuid,
       "Title" AS title, CAST(NULL AS VARCHAR) AS publisher, "Link" AS link,
       CAST("Date" AS DATE) AS providerPublishTime, t AS ticker
FROM hashed
