-- The rank-sum form of the area under the curve, with tied values sharing their mean rank.
with ranked as (
    select
        campaign,
        conversion,
        (rank() over by_cpo + count(*) over by_cpo) / 2 as cpo_rank,
        (rank() over by_cost + count(*) over by_cost) / 2 as cost_rank
    from impressions
    where cost > 0
    window
        by_cpo as (partition by campaign order by cpo),
        by_cost as (partition by campaign order by cost)
)
select
    campaign,
    count(*) filter (conversion = 1) as converting_rows,
    count(*) filter (conversion = 0) as other_rows,
    (avg(cpo_rank) filter (conversion = 1) - (converting_rows + 1) / 2) / nullif(other_rows, 0)
        as cpo_auc,
    (avg(cost_rank) filter (conversion = 1) - (converting_rows + 1) / 2) / nullif(other_rows, 0)
        as cost_auc
from ranked
group by campaign
