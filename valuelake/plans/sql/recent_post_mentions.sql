-- Finance-forum posts of the week to 2025-01-01T00:00Z (latest fetch per post)
-- whose title or body has a tracked ticker as a token.
WITH tracked AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker
  FROM statement_lines
  WHERE statement_type = 'Income Statement' AND ticker IS NOT NULL
), posts AS (
  SELECT * FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), recent AS (
  SELECT * FROM posts
  WHERE lower(subreddit) IN ('stockmarket', 'finance', 'stocks', 'valueinvesting')
    AND epoch(created) > epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - 7 * 86400
    AND epoch(created) <= epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00')
), toks AS (
  SELECT DISTINCT id,
         upper(regexp_replace(tok, '^[.\-]+|[.\-]+$', '', 'g')) AS token
  FROM recent, unnest(regexp_split_to_array(concat_ws(' ', title, selftext), '[^\p{L}\p{Nd}.\-]+')) AS u(tok)
)
SELECT t.token AS ticker, r.id, r.subreddit, r.created
FROM toks t JOIN tracked k ON t.token = k.ticker JOIN recent r ON r.id = t.id
