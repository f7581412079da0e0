-- Five best-selling raw titles by units; NULL and empty titles are separate groups.
WITH g AS (
  SELECT title, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue, max(image_url) AS image_url
  FROM order_lines GROUP BY title
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, revenue DESC NULLS LAST,
                coalesce(nullif(title, ''), 'Untitled product'), (title IS NULL) DESC) AS INTEGER) AS rank,
         coalesce(nullif(title, ''), 'Untitled product') AS title, units, revenue, image_url
  FROM g
)
SELECT * FROM r WHERE rank <= 5
