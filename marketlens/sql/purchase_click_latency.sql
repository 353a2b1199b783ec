WITH {{staging}}
SELECT p.purchase_key,
       (SELECT c.click_key FROM stg_clicks c
         WHERE c.user_id = p.buyer_id AND c.item_key = p.item_key AND c.item_id IS NOT NULL
           AND p.item_id IS NOT NULL AND c.click_timestamp <= p.purchase_timestamp
         ORDER BY c.click_timestamp DESC, c.click_key DESC LIMIT 1) AS click_key,
       CAST(epoch(p.purchase_timestamp) - epoch(
           (SELECT max(c.click_timestamp) FROM stg_clicks c
             WHERE c.user_id = p.buyer_id AND c.item_key = p.item_key AND c.item_id IS NOT NULL
               AND p.item_id IS NOT NULL AND c.click_timestamp <= p.purchase_timestamp)) AS BIGINT)
         AS seconds_since_click
FROM stg_purchases p
