-- Displayed SKUs against the device's next view.
WITH shown AS (
    SELECT mid, ts, page_id, unnest(doc -> '$.displays[*]') AS element FROM page_views
), instants AS (
    SELECT mid, ts, page_id, item FROM page_views QUALIFY msg_id = min(msg_id) OVER (PARTITION BY mid, ts)
)
SELECT s.page_id, $whole(element ->> 'pos_id') AS pos_id, count(*) AS display_ct,
    count(*) FILTER (f.page_id = 'good_detail' AND f.item = (element ->> 'item')) AS click_ct,
    click_ct / display_ct AS click_rate
FROM shown s ASOF LEFT JOIN instants f ON f.mid = s.mid AND s.ts < f.ts
WHERE (element ->> 'item_type') = 'sku_id' AND (element ->> 'item') IS NOT NULL
GROUP BY s.page_id, pos_id
