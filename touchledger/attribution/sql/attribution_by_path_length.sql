select
    ['1', '2', '3', '4-5', '6-10', '10+'][sort_order] as touchpoint_bucket,
    sort_order,
    count(*) as conversion_count,
    count(*) filter (path_attributed) as attributed_count,
    100 * attributed_count / conversion_count as attribution_rate
from (
    select *, 1 + len([edge for edge in [1, 2, 3, 5, 10] if path_length > edge])::int as sort_order
    from (${path_touches})
    where place = 1
)
group by sort_order
