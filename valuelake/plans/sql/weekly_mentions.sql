-- Distinct posts mentioning each tracked ticker and their upvotes per UTC week, all forums.
WITH tracked AS (
  SELECT DISTINCT upper(regexp_replace(ticker, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS ticker
  FROM statement_lines
  WHERE statement_type = 'Income Statement' AND ticker IS NOT NULL
), posts AS (
  SELECT * FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), toks AS (
  SELECT DISTINCT id, upper(regexp_replace(tok, '^[.\-]+|[.\-]+$', '', 'g')) AS token
  FROM posts, unnest(regexp_split_to_array(concat_ws(' ', title, selftext), '[^\p{L}\p{Nd}.\-]+')) AS u(tok)
), m AS (
  SELECT k.ticker, p.id, p.score,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(p.created) / 86400) AS INTEGER) AS DATE) AS d
  FROM toks t JOIN tracked k ON t.token = k.ticker JOIN posts p ON p.id = t.id
)
SELECT ticker, CAST(date_trunc('week', d) AS DATE) AS week_start,
       count(*) AS n_posts, sum(score) AS total_upvotes
FROM m GROUP BY ALL
