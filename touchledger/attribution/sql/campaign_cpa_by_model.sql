with credits as (
    select campaign as earner, sum(columns('_credit'))
    from (${gold_attributed_conversions})
    group by campaign
),
models as (
    select
        campaign,
        total_cost as spend,
        avg_attributed_cpo,
        unnest(['first_touch', 'last_touch', 'linear', 'shapley']) as model,
        unnest([first_touch_credit, last_touch_credit, linear_credit, shapley_credit]) as credit
    from (${campaign_totals}) left join credits on campaign is not distinct from earner
)
select
    campaign,
    model,
    spend,
    coalesce(credit, 0) as credited_conversions,
    spend / nullif(credit, 0) as cpa,
    avg_attributed_cpo,
    100 * (avg_attributed_cpo - cpa) / cpa as gap_pct
from models
