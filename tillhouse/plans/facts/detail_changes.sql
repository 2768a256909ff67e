-- The order_detail changes other than deletes, typed.
SELECT msg_id, id, ts_ms, image['order_id'] AS order_id, image['sku_id'] AS sku_id, image['sku_name'] AS sku_name,
    image['create_time'] AS create_time, $whole(image['sku_num']) AS sku_num,
    TRY_CAST(sku_num::DECIMAL(20,0) * $amount(image['order_price']) AS DECIMAL(33,4)) AS split_original_amount,
    $amount(image['split_activity_amount']) AS split_activity_amount,
    $amount(image['split_coupon_amount']) AS split_coupon_amount,
    $amount(image['split_total_amount']) AS split_total_amount
FROM changes
WHERE source_table = 'order_detail' AND op <> 'd'
