with touches as (
    select
        *,
        row_number() over (path order by click desc, place desc) = 1 as wins,
        1 / count(distinct [campaign]) over path
            / count(*) over (partition by conversion_id, campaign) as share
    from (${path_touches})
    where path_attributed
    window path as (partition by conversion_id)
)
select
    campaign,
    count(*) filter (wins) as baseline_conversions,
    sum(share) as shapley_conversions,
    shapley_conversions - baseline_conversions as credit_gap,
    count(*) as touches,
    avg((place not in (1, path_length))::int) as middle_share
from touches
group by campaign
having round(credit_gap, 6) > 0
