select
    bought.conversion_id, bought.uid, order_timestamp, revenue, impression_id, campaign,
    order_timestamp - timestamp as delay_seconds
from conversion_orders as bought
left join (from impressions where cost > 0 and click = 1) as clicked
    on clicked.uid = bought.uid and order_timestamp - timestamp between 1 and 2592000
qualify row_number() over (
    partition by bought.conversion_id order by timestamp desc, impression_id desc
) = 1
