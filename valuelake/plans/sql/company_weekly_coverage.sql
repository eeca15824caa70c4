-- Per company of the company table and UTC week: distinct feed items, distinct
-- headline links, and distinct posts (latest fetch) with the ticker as a token.
WITH companies_clean AS (
  SELECT CASE WHEN length(cik) >= 10 THEN cik ELSE lpad(cik, 10, '0') END AS cik,
         upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker
  FROM companies
), c AS (
  SELECT * FROM companies_clean WHERE ticker IS NOT NULL AND ticker <> ''
), items AS (
  SELECT upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker,
         CAST(date_trunc('week', CAST(DATE '1970-01-01' + CAST(floor(providerPublishTime / 86400) AS INTEGER) AS DATE)) AS DATE) AS week_start,
         count(DISTINCT uuid) AS n_news_items
  FROM news_items GROUP BY ALL
), heads AS (
  SELECT upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker,
         CAST(date_trunc('week', CAST("Date" AS DATE)) AS DATE) AS week_start,
         count(DISTINCT "Link") AS n_headlines
  FROM headlines GROUP BY ALL
), posts AS (
  SELECT * FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), toks AS (
  SELECT DISTINCT id, upper(regexp_replace(tok, '^[.\-]+|[.\-]+$', '', 'g')) AS token
  FROM posts, unnest(regexp_split_to_array(concat_ws(' ', title, selftext), '[^\p{L}\p{Nd}.\-]+')) AS u(tok)
), mentions AS (
  SELECT t.token AS ticker,
         CAST(date_trunc('week', CAST(DATE '1970-01-01' + CAST(floor(epoch(p.created) / 86400) AS INTEGER) AS DATE)) AS DATE) AS week_start,
         count(*) AS n_posts
  FROM toks t JOIN (SELECT DISTINCT ticker FROM c) k ON t.token = k.ticker JOIN posts p ON p.id = t.id
  GROUP BY ALL
), weekly AS (
  SELECT coalesce(i.ticker, h.ticker) AS ticker, coalesce(i.week_start, h.week_start) AS week_start,
         i.n_news_items, h.n_headlines
  FROM items i FULL JOIN heads h ON i.ticker = h.ticker AND i.week_start = h.week_start
), all_weekly AS (
  SELECT coalesce(w.ticker, m.ticker) AS ticker, coalesce(w.week_start, m.week_start) AS week_start,
         w.n_news_items, w.n_headlines, m.n_posts
  FROM weekly w FULL JOIN mentions m ON w.ticker = m.ticker AND w.week_start = m.week_start
)
SELECT c.cik, c.ticker, a.week_start,
       coalesce(a.n_news_items, 0) AS n_news_items, coalesce(a.n_headlines, 0) AS n_headlines,
       coalesce(a.n_posts, 0) AS n_posts
FROM c JOIN all_weekly a ON a.ticker = c.ticker
