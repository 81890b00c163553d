with next_orders as (
    select
        shown.impression_id,
        shown.uid,
        shown.timestamp,
        nullif(shown.conversion_id, '-1') as logged_conversion_id,
        bought.conversion_id as expected_conversion_id,
        bought.order_timestamp as expected_timestamp
    from impressions as shown
    left join conversion_orders as bought
        on bought.uid = shown.uid
        and bought.order_timestamp between shown.timestamp + 1 and shown.timestamp + 2592000
    where shown.uid is not null
    qualify row_number() over (
        partition by shown.impression_id order by bought.order_timestamp, bought.conversion_id
    ) = 1
)
select
    *,
    case
        when logged_conversion_id is null then 'missing_label'
        when expected_conversion_id is null then 'no_order'
        else 'other_order'
    end as finding
from next_orders
where logged_conversion_id is distinct from expected_conversion_id
