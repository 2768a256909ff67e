-- The valid log records with their fields.
SELECT msg_id, arrival_ms, doc, mid, ts, $day(ts) AS day,
    doc ->> '$.common.uid' AS uid, doc ->> '$.common.vc' AS vc, doc ->> '$.common.ch' AS ch,
    doc ->> '$.common.ar' AS ar, doc ->> '$.common.is_new' AS sent_is_new,
    doc ->> '$.page.page_id' AS page_id, doc ->> '$.page.last_page_id' AS last_page_id,
    doc ->> '$.page.item' AS item, doc ->> '$.page.item_type' AS item_type,
    $whole(doc ->> '$.page.during_time') AS during_time,
    (doc ->> 'start') IS NOT NULL AS is_launch, (doc ->> 'err') IS NOT NULL AS has_error
FROM log_messages
WHERE verdict = 'ok'
