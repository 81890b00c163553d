with steps as (
    select
        uid,
        campaign as from_campaign,
        lead(campaign) over journey as to_campaign,
        lead(timestamp) over journey - timestamp as gap,
        lead(conversion) over journey = 1 as converts
    from impressions
    where cost > 0 and uid is not null and campaign is not null
    window journey as (partition by uid order by timestamp, impression_id)
)
select
    from_campaign,
    to_campaign,
    count(*) as transitions,
    count(distinct uid) as users,
    transitions / sum(transitions) over (partition by from_campaign) as probability,
    avg(gap) as avg_gap_seconds,
    count(*) filter (converts) as converting_transitions
from steps
where to_campaign is not null
group by from_campaign, to_campaign
