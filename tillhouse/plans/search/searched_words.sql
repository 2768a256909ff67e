-- The distinct words of every search.
SELECT ts, keyword
FROM page_views JOIN search_keyword_split ON phrase = item
WHERE item_type = 'keyword' AND last_page_id IN ('search', 'home')
