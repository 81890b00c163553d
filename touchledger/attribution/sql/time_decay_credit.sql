with weighted as (
    select
        *,
        pow(0.5, (max(timestamp) over (partition by conversion_id) - timestamp) / 604800) as weight
    from (${path_touches})
)
select campaign, count(distinct conversion_id) as paths, sum(share) as credit
from (select *, weight / sum(weight) over (partition by conversion_id) as share from weighted)
group by campaign
